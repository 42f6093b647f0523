"""Distinct suggestions over spans of snapshots, against sets of the same made-up rows."""

import random

from cratedigger.plans.suggestion_history import add_summary, suggested_over_spans, suggestions_over_cycles
from tests.conftest import tables


def test_spans_are_near_the_exact_numbers(spark, tmp_path):
    rnd, snapshots = random.Random(9), []
    for version in range(5):
        rows = [(f"f{rnd.randrange(version * 500, version * 500 + 2000)}", rnd.randrange(900)) for _ in range(3000)] + [(None, None)] * 9
        snapshots.append(rows if version != 2 else [(None, None)])
        users = spark.createDataFrame(snapshots[-1], "recommended_user STRING, recommended_release BIGINT")
        add_summary(users, version, str(tmp_path))
        add_summary(users, version, str(tmp_path))
    got = suggested_over_spans(spark.read.parquet(str(tmp_path)), (1, 3, 24)).collect()
    assert len(got) == 15
    for row in got:
        span = snapshots[max(0, row.last_version - row.span + 1):row.last_version + 1]
        assert row.versions == len(span) and row.suggestions == sum(f is not None for f, _ in span[-1])
        for found, position in ((row.friends, 0), (row.releases, 1)):
            exact = len({r[position] for rows in span for r in rows} - {None})
            assert abs(found - exact) <= 0.05 * exact


def test_the_job_reports_every_cycle(spark):
    rows = suggestions_over_cycles(spark, tables("sf0.001")).collect()
    assert sorted((r.last_version, r.span) for r in rows) == [(v, s) for v in range(3) for s in (1, 24, 168)]
    assert all(r.friends > 0 for r in rows)
