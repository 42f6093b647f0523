"""Copies that arrive within the delay are staged once, and the state forgets them afterwards."""

import json
import time

from cratedigger.functions.messages import FEED_SCHEMA
from cratedigger.streaming.ingest import feed_stream, read_staging, start_ingest


def deliver(spark, run, messages, delay):
    """Made-up messages ``(seq, user, ids)`` arrive in one file; returns the number of values in the state."""
    rows = [(seq, None, None, json.dumps({"0": user, "1": ids})) for seq, user, ids in messages]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/landing")
    stream = feed_stream(spark, f"{run}/landing", "activity")
    query = start_ingest([stream], f"{run}/staging", f"{run}/rejects", f"{run}/checkpoint", copies_within=delay)
    query.awaitTermination()
    return query.lastProgress["stateOperators"][0]["numRowsTotal"]


def staged(spark, run):
    return {r.user_id: (r.collection, r.seq) for r in read_staging(spark, f"{run}/staging").collect()}


def test_a_late_copy_does_not_undo_a_newer_message(spark, tmp_path):
    run = str(tmp_path)
    deliver(spark, run, [(1, "a", [1]), (2, "b", [7])], "1 hour")
    deliver(spark, run, [(3, "a", [1, 2])], "1 hour")
    # The first message again, after a restart of the stream.
    assert deliver(spark, run, [(4, "a", [1]), (5, "c", [])], "1 hour") == 4
    assert staged(spark, run) == {"a": ([1, 2], 3), "b": ([7], 2), "c": ([], 5)}


def test_the_state_forgets_values_after_the_delay(spark, tmp_path):
    run, sizes = str(tmp_path), []
    for batch in range(4):
        sizes.append(deliver(spark, run, [(100 * batch + i, f"u{i}", [batch]) for i in range(50)], "1 second"))
        time.sleep(1.5)
    assert max(sizes) <= 100
    deliver(spark, run, [(900, "u1", [0])], "1 second")
    assert staged(spark, run)["u1"] == ([0], 900)
