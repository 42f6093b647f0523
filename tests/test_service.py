"""Lasting catalogs, the rollout of a new catalog, and the service built from nothing."""

from cratedigger.functions.genres import SCORE_COLUMNS
from cratedigger.plans.catalog import catalog_refresh, load_catalog
from cratedigger.plans.service import catalog_rollout, service_bootstrap
from cratedigger.sources.tables import read_latest, read_table
from cratedigger.sources.xml_dump import read_dump_file
from tests.conftest import tables
from tests.sqlcheck import duck


def test_dump_files_replace_the_catalog(spark, tmp_path):
    # Made up for the test, the third element deliberately broken.
    first = ('<?xml version="1.0"?>\n<releases>\n<release id="1"><title>A</title><genres><genre>Rock</genre></genres></release>\n'
             '<release id="2"><title>B</title></release><release id="3"><title>C</release>\n</releases>\n')
    second = '<releases><release id="2"><title>B2</title><genres><genre>Jazz</genre></genres></release></releases>'
    catalog = str(tmp_path / "catalog")
    for name, text in (("a.xml", first), ("b.xml", second)):
        (tmp_path / name).write_text(text)
        out = load_catalog(spark, read_dump_file(spark, str(tmp_path / name)), catalog)
        if name == "a.xml":
            assert [tuple(r) for r in spark.read.parquet(out["rejects"]).collect()] == [(2, "malformed")]
    got = read_latest(spark, f"{catalog}/releases_scored").select("release_id", "title", "rock_score", "jazz_score")
    assert sorted(map(tuple, got.collect())) == [(1, "A", 1, None), (2, "B2", None, 1)]


def _scores(con, users: str) -> dict:
    flags = ", ".join(f"nullif(sum(coalesce(c.{s}, 0)), 0)::INT" for s in SCORE_COLUMNS)
    rows = con.execute(f"""SELECT u.user_id, {flags} FROM {users} u LEFT JOIN (SELECT user_id, unnest(collection) AS release_id
        FROM {users}) e USING (user_id) LEFT JOIN catalog c USING (release_id) GROUP BY u.user_id""").fetchall()
    return {r[0]: tuple(r[1:]) for r in rows}


def test_rollout_rescores_everyone(spark):
    folder = tables("sf0.001")
    con = duck(folder)
    catalog = catalog_refresh(spark, folder).toPandas()
    con.register("catalog", catalog)
    want = _scores(con, "users_scored")
    old = {r.user_id: r for r in read_table(spark, folder, "users_scored").collect()}
    got = catalog_rollout(spark, folder).collect()
    assert {r.user_id: tuple(r[c] for c in SCORE_COLUMNS) for r in got} == want
    for r in got:
        assert r.changed == any(r[c] != old[r.user_id][c] for c in SCORE_COLUMNS)
        if not r.changed and old[r.user_id].recommended_user:
            assert r.recommended_user == old[r.user_id].recommended_user


def test_bootstrap_from_an_xml_file(spark, tmp_path):
    folder = tables("sf0.001")
    texts = [r.release_xml for r in read_table(spark, folder, "release_dump").orderBy("entry_no").collect()]
    whole = [t for t in texts if t.rstrip().endswith("</release>")]
    (tmp_path / "dump.xml").write_text('<?xml version="1.0"?>\n<releases>\n' + "\n".join(whole) + "\n</releases>\n")
    table = spark.createDataFrame(list(enumerate(whole)), "entry_no long, release_xml string")
    table.write.parquet(f"{tmp_path}/tables/release_dump.parquet")
    for feed in ("collection_msgs", "activity_msgs"):
        read_table(spark, folder, feed).write.parquet(f"{tmp_path}/tables/{feed}.parquet")
    a = service_bootstrap(spark, f"{tmp_path}/tables", dump_file=str(tmp_path / "dump.xml"))
    b = service_bootstrap(spark, f"{tmp_path}/tables")
    assert a.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
