"""The catalog-dump jobs against an independent parse with Python's standard XML parser."""

import json
import re
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from cratedigger.plans.catalog import catalog_dump_merge, dump_catalog_diff, dump_csv_rows, release_dump_parse, release_dump_rejects
from tests.conftest import tables


def _text(el):
    if el is None:
        return None
    t = "".join(el.itertext()).strip()
    return t or None


def _joined(els):
    texts = [t for t in (_text(e) for e in els) if t]
    return "; ".join(texts) if texts else None


def parse_dump(folder):
    dump = pd.read_parquet(f"{folder}/release_dump.parquet")
    accepted, rejects = {}, {}
    for entry_no, xml in zip(dump.entry_no, dump.release_xml):
        try:
            root = ET.fromstring(xml.strip())
        except ET.ParseError:
            rejects[int(entry_no)] = "malformed"
            continue
        rid = root.get("id")
        if root.tag != "release":
            rejects[int(entry_no)] = "malformed"
        elif rid is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", rid):
            rejects[int(entry_no)] = "no_id"
        else:
            row = (int(rid), _text(root.find("title")), _joined(root.findall("artists/artist/name")),
                   _joined(root.findall("genres/genre")), int(entry_no))
            if row[0] not in accepted or accepted[row[0]][4] < row[4]:
                accepted[row[0]] = row
    return accepted, rejects


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_rejects_merge_diff(spark, scale):
    folder = tables(scale)
    accepted, rejects = parse_dump(folder)
    got = {r.release_id: tuple(r) for r in release_dump_parse(spark, folder).collect()}
    assert got == accepted
    assert {r.entry_no: r.reason for r in release_dump_rejects(spark, folder).collect()} == rejects

    catalog = pd.read_parquet(f"{folder}/releases.parquet")
    merged = {int(r.release_id): (int(r.release_id), r.title, r.artist, r.genre)
              for r in catalog.astype(object).where(catalog.notna(), None).itertuples()}
    old = dict(merged)
    for rid, row in accepted.items():
        merged[rid] = row[:4]
    assert {r.release_id: tuple(r) for r in catalog_dump_merge(spark, folder).collect()} == merged

    want = {rid: "new" if rid not in old else ("unchanged" if old[rid] == row[:4] else "changed")
            for rid, row in accepted.items()}
    assert {r.release_id: r.change for r in dump_catalog_diff(spark, folder).collect()} == want


def test_csv_export_reads_back_the_same_rows(spark):
    from cratedigger.plans.catalog import dump_csv_export, dump_csv_rows
    folder = tables("sf0.01")
    back = dump_csv_export(spark, folder)
    rows = dump_csv_rows(spark.read.parquet(f"{folder}/release_dump.parquet"))
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_export_keeps_every_name(spark):
    """Against the standard XML parser, with a made-up release whose artist element has two names."""
    two = "<release id='7'><artists><artist><name>A</name><name>B &amp; C</name></artist><artist><name>D</name></artist></artists></release>"
    rows = [(r.entry_no, r.release_xml) for r in spark.read.parquet(tables("sf0.001") + "/release_dump.parquet").collect()] + [(-1, two)]
    out = dump_csv_rows(spark.createDataFrame(rows, "entry_no long, release_xml string")).collect()
    want = []
    for _, xml in rows:
        try:
            root = ET.fromstring(xml.strip())
        except ET.ParseError:
            continue
        if re.fullmatch(r"\s*[+-]?[0-9]+\s*", root.get("id") or ""):
            names = [name.text for name in root.findall("artists/artist/name")]
            want.append((int(root.get("id")), names if root.find("artists") is not None else None))
    got = [(r._id, None if r.artists is None else [a.get("name") for a in json.loads(r.artists).get("artist", [])]) for r in out]
    assert sorted(got, key=repr) == sorted(want, key=repr) and (7, ["A", "B & C", "D"]) in got
