"""XML files, the genre vocabulary file, SQL over views, lookups and generators."""

from pyspark.sql import functions as F

from cratedigger.functions.genres import SLUGS, genre_vocabulary
from cratedigger.operators.lookups import nonempty_collections, release_lookup, score_in, user_score_lookup, users_above_score
from cratedigger.operators.scoring import flag_releases
from cratedigger.sources.tables import sql_over_views
from cratedigger.sources.xml_dump import flatten_releases, read_release_xml

# A made-up dump file.
DUMP = """<releases>
  <release id="1"><artists><artist><name>A</name></artist></artists>
    <title>One</title><genres><genre>Rock</genre></genres></release>
  <release id="4"><artists><artist><name>B</name></artist><artist><name>Zoë &amp; C</name></artist></artists>
    <title>Four, "live"</title><genres><genre>Jazz</genre><genre>Funk / Soul</genre></genres></release>
  <release id="7"><title>Seven</title></release>
</releases>
"""


def test_xml_file(spark, tmp_path):
    path = tmp_path / "dump.xml"
    path.write_text(DUMP, encoding="utf-8")
    rows = {r.release_id: r for r in flatten_releases(read_release_xml(spark, str(path))).collect()}
    assert (rows[1].title, rows[1].artist, rows[1].genre) == ("One", "A", "Rock")
    assert (rows[4].title, rows[4].artist, rows[4].genre) == ('Four, "live"', "B; Zoë & C", "Jazz; Funk / Soul")
    assert (rows[7].title, rows[7].artist, rows[7].genre) == ("Seven", None, None)


def test_vocabulary_file_keeps_order(spark, tmp_path):
    path = tmp_path / "genres.txt"
    path.write_text("\n".join(SLUGS) + "\n")
    assert [r.slug for r in genre_vocabulary(spark, str(path)).orderBy("gi").collect()] == SLUGS


def test_sql_over_views_and_lookups(spark):
    users = spark.createDataFrame([("u1", [1, 2], 3, None), ("u2", [], None, 1)],
                                  "user_id STRING, collection ARRAY<BIGINT>, rock_score INT, pop_score INT")
    for c in [f"{s}_score" for s in SLUGS if s not in ("rock", "pop")]:
        users = users.withColumn(c, F.lit(None).cast("int"))
    got = sql_over_views(spark, {"u": users}, "SELECT user_id FROM u WHERE rock_score > :v", {"v": 2}).collect()
    assert [r.user_id for r in got] == ["u1"]
    assert [r.user_id for r in users_above_score(users, "pop", 0).collect()] == ["u2"]
    assert [r.user_id for r in nonempty_collections(users).collect()] == ["u1"]
    picked = users.select("user_id", score_in(F.lit("rock")).alias("s")).orderBy("user_id").collect()
    assert [r.s for r in picked] == [3, 0]
    assert [tuple(r) for r in user_score_lookup(users, "u2", "rock").collect()] == [("u2", 0)]
    assert user_score_lookup(users, "nobody", "rock").count() == 0


def test_flags_of_chosen_releases(spark):
    releases = spark.createDataFrame([(1, "a", "x", "Rock; Jazz"), (2, "b", "y", None), (3, "c", "z", "Rock")],
                                     "release_id BIGINT, title STRING, artist STRING, genre STRING")
    found = {r.release_id: (r.rock_score, r.jazz_score) for r in release_lookup(flag_releases(releases), [1, 2, 9]).collect()}
    assert found == {1: (1, 1), 2: (None, None)}
