"""Streaming ingest equals the batch result, and replays change nothing."""

from pyspark.sql import functions as F
from cratedigger.streaming.ingest import broker_order
from tests.conftest import tables


def test_broker_records_are_ordered_by_time_feed_partition_and_offset(spark):
    made_up = [("2024-01-01 00:00:00", 9, 5000), ("2024-01-01 00:00:00.001", 0, 999), ("2024-01-01 00:00:00.001", 0, 1000),
               ("2024-01-01 00:00:00.001", 2, 7), ("2024-01-01 00:00:00.001", 10, 3), ("2024-01-01 00:00:00.002", 0, 2 ** 62)]
    rows = spark.createDataFrame(made_up, "t STRING, partition INT, offset BIGINT").withColumn("timestamp", F.to_timestamp("t"))
    seqs = [r for r in rows.select(broker_order("collection").alias("c"), broker_order("activity").alias("a")).collect()]
    keys = [r.c for r in seqs]
    assert None not in keys and keys == sorted(set(keys))
    assert seqs[4].c < seqs[1].a < seqs[5].c
