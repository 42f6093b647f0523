"""Decoding release elements, including malformed and id-less entries."""

from cratedigger.plans.catalog import accepted_releases, dump_csv_rows, dump_rejects, parsed_dump

# Made-up dump entries covering the dirty cases of a real dump.
ENTRIES = [
    (1, '<release id="1"><artists><artist><name>A</name></artist></artists>'
        '<title>One</title><genres><genre>Rock</genre></genres></release>'),
    (2, '<release id="4"><artists><artist><name>B</name></artist><artist><name>Zoë &amp; C</name></artist>'
        '</artists><title>Four, "live"</title><genres><genre>Jazz</genre><genre>Funk / Soul</genre></genres></release>'),
    (3, '<release id="7"><title>Seven</title></release>'),
    (4, '<release id="8"><title>Truncated</title><genres><genre>Ro'),
    (5, '<release id="9"><title>Mismatched</titel></release>'),
    (6, '<release status="Accepted"><title>No id</title></release>'),
    (7, '\n  <release id="10">\n  <title/>\n  <genres/>\n  <artists><artist><name>  Q  </name></artist></artists>\n</release>  '),
    (8, '<release id="1"><title><![CDATA[One <again>]]></title><genres><genre>Pop</genre></genres></release>'),
    (9, '<release id="12"><title> a &quot;b&quot; &lt;c&gt; </title><tracklist><track><title>T</title></track></tracklist></release>'),
]


def _dump(spark):
    return spark.createDataFrame(ENTRIES, "entry_no BIGINT, release_xml STRING")


def test_accepted_rows(spark):
    rows = {r.release_id: r for r in accepted_releases(parsed_dump(_dump(spark))).collect()}
    assert set(rows) == {1, 4, 7, 10, 12}
    assert (rows[1].title, rows[1].genre, rows[1].artist, rows[1].entry_no) == ("One <again>", "Pop", None, 8)
    assert (rows[4].title, rows[4].artist, rows[4].genre) == ('Four, "live"', "B; Zoë & C", "Jazz; Funk / Soul")
    assert (rows[7].title, rows[7].artist, rows[7].genre) == ("Seven", None, None)
    assert (rows[10].title, rows[10].artist, rows[10].genre) == (None, "Q", None)
    assert rows[12].title == 'a "b" <c>'


def test_rejects(spark):
    got = {(r.entry_no, r.reason) for r in dump_rejects(parsed_dump(_dump(spark))).collect()}
    assert got == {(4, "malformed"), (5, "malformed"), (6, "no_id")}


def test_csv_rows_keep_repeated_ids(spark):
    rows = dump_csv_rows(_dump(spark)).collect()
    assert sorted(r._id for r in rows) == [1, 1, 4, 7, 10, 12]
    four = [r for r in rows if r._id == 4][0]
    assert four.artists == '{"artist":[{"name":"B"},{"name":"Zoë & C"}]}'
    assert four.genres == '{"genre":["Jazz","Funk / Soul"]}'
