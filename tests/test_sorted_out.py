"""Feed rows sorted out for staging and rejects in one parse."""

from cratedigger.sources.feeds import latest_of, rejects_of, sorted_out


def test_one_row_for_each_user_and_every_reject(spark):
    # Messages made up for the test, one of them broken and delivered twice under the same number.
    texts = [(n, '{"0": "ann", "1": [%d]}' % n) for n in range(50)] + [(50, "{broken"), (50, "{broken"), (51, None)]
    rows = spark.createDataFrame([(n, None, None, text, "activity") for n, text in texts],
                                 "seq long, sent_at timestamp, msg_key string, value string, feed string")
    kept = sorted_out(rows)
    assert kept.count() == 3
    assert [tuple(r) for r in latest_of(kept).collect()] == [("ann", [49], 49, "activity")]
    assert sorted((r.seq, r.reason) for r in rejects_of(kept).collect()) == [(50, "not_json"), (50, "not_json"), (51, "null_value")]
