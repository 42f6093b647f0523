"""Message validation, and the replace and toggle ingest modes."""
from cratedigger.sources.feeds import decode_feed, latest_per_user

# Made-up feed rows: valid messages, junk and each kind of invalid message.
ROWS = [
    (1, "collection", '{"0":"user1","1":[1,2]}'),
    (2, "collection", '{"0":"user2","1":[1,2,5]}'),
    (3, "activity", '{"0":"user1","1":[2,3]}'),
    (4, "activity", "junk"),
    (5, "activity", '{"1":[3]}'),
    (6, "activity", '{"0":"user2","1":["x"]}'),
    (7, "collection", '{"0":"user7","1":[]}'),
    (8, "collection", '{"0":"usér","1":[1]}'),
    (9, "activity", '{"0": 12, "1": [1]}'),
    (10, "activity", '{"0": "us\\u00e9r", "1": [1]}'),
    (11, "activity", '{"0": "user9 ", "1": [4], "op": "add"}'),
    (12, "activity", '{"1": [4], "0": null}'),
    (13, "activity", '{"0": "user9", "1": null}'),
    (14, "activity", '{"0": "user9", "1": [1, 2.5]}'),
    (15, "activity", '{"0": "", "1": [1]}'),
    (16, "activity", '{"0": "user9", "1": [4, 4'),
    (17, "activity", '\x00\x01garbage'),
]


def _feed(spark):
    return spark.createDataFrame(ROWS, "seq BIGINT, feed STRING, value STRING")


def test_validity(spark):
    d = {r.seq: r for r in decode_feed(_feed(spark)).collect()}
    assert {s for s, r in d.items() if r.is_valid} == {1, 2, 3, 7, 11}
    assert d[11].user_id == "user9 " and d[11].collection == [4]
    assert d[7].collection == []
    assert all(d[s].user_id is None and d[s].collection is None for s in d if not d[s].is_valid)


def test_replace_mode_latest_wins(spark):
    valid = decode_feed(_feed(spark)).where("is_valid")
    got = {r.user_id: r.collection for r in latest_per_user(valid).collect()}
    assert got == {"user1": [2, 3], "user2": [1, 2, 5], "user7": [], "user9 ": [4]}


def test_plain_messages_are_read_like_any_other(spark):
    """Made-up lists, once as producers write them and once with a further field, which takes the longer way."""
    lists = ["", "1", "1,2", "-4, 0", "1,,2", "1 2", "01", "-", "1,", "9223372036854775807", "9223372036854775808", "- 1", " "]
    rows = [(i, "activity", f'{{"0": "u", "1": [{ids}]{more}}}') for i, ids in enumerate(lists) for more in ("", ', "2": 1')]
    found = {}
    for r in decode_feed(spark.createDataFrame(rows, "seq BIGINT, feed STRING, value STRING")).collect():
        found.setdefault(r.seq, []).append((r.is_valid, r.reason, r.user_id, r.collection))
    assert all(plain == longer for plain, longer in found.values())
    assert [seq for seq, (plain, _) in found.items() if plain[0]] == [0, 1, 2, 3, 9, 12]


def test_a_filter_on_validity_does_not_parse_again(spark, capsys):
    decode_feed(_feed(spark)).where("is_valid").explain("extended")
    assert capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].count("from_json") == 1
