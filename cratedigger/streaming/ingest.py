"""Feed ingest: message streams into a staging change log.

Staging is a folder of micro-batch outputs ``batch_id=<n>/`` holding each user's latest valid message
of that batch, plus a ``_batches`` log appended once a batch is fully written. Every batch overwrites
its own folder, so a batch replayed after a restart from the checkpoint leaves staging as it was, and
reading staging as "highest seq per user" makes redelivered or late messages harmless. Invalid
messages go to a rejects folder laid out the same way.

Sources: a folder of Parquet files in the feed envelope (producers append files; ``max_files``
caps files per micro-batch) or, where the Kafka connector is installed, a topic (``max_offsets`` caps
messages per micro-batch).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.functions.messages import FEED_SCHEMA
from cratedigger.sources.feeds import FEED_TABLES, latest_of, latest_per_user, rejects_of, sorted_out

# Micro-batch interval of a continuously running consumer.
BATCH_INTERVAL = "1 second"


def land_feed(feed_rows: DataFrame, landing_dir: str, rows_per_file: int = 500, least_files: int = 1) -> int:
    """Publish feed rows into a landing folder as files of at most about ``rows_per_file`` messages,
    in ``seq`` ranges, the way a producer appends files for the file-stream consumer. Returns the
    number of files, which is ``least_files`` or more."""
    n = feed_rows.count()
    files = max(least_files, -(-n // rows_per_file))
    (feed_rows.select("seq", "sent_at", "msg_key", "value").repartitionByRange(files, "seq")
     .sortWithinPartitions("seq").write.mode("append").parquet(landing_dir))
    return files


def broker_order(feed: str) -> Column:
    """One order over all broker records, from their ``timestamp``, ``partition`` and ``offset``: by time in
    milliseconds, then feed, partition and offset, each at a fixed width in one 38-digit number."""
    millis = F.greatest(F.unix_millis("timestamp"), F.lit(0))
    digits = F.concat(millis.cast("string"), F.lit(str(list(FEED_TABLES).index(feed))),
                      F.lpad(F.col("partition").cast("string"), 5, "0"), F.lpad(F.col("offset").cast("string"), 19, "0"))
    return digits.cast("decimal(38,0)")


def feed_stream(spark: SparkSession, source: str, feed: str, max_files: int | None = 1,
                kafka: dict | None = None, max_offsets: int | None = None) -> DataFrame:
    """A feed as a streaming DataFrame ``seq, sent_at, msg_key, value, feed``.

    ``source`` is a landing folder, or a topic when ``kafka`` holds the connector options; ``seq`` is
    then made by ``broker_order``.
    """
    if kafka is not None:
        reader = spark.readStream.format("kafka").options(**kafka).option("subscribe", source)
        if max_offsets:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets))
        raw = reader.load()
        seq = broker_order(feed)
        rows = raw.select(seq.alias("seq"), F.col("timestamp").alias("sent_at"),
                          F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"))
    else:
        reader = spark.readStream.schema(FEED_SCHEMA)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", str(max_files))
        rows = reader.parquet(source)
    return rows.withColumn("feed", F.lit(feed))


def _append_batch_log(spark: SparkSession, folder: str, batch_id: int) -> None:
    entry = spark.createDataFrame([(batch_id,)], "batch_id BIGINT")
    entry.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
        f"{folder}/_batches")


def staging_writer(staging_dir: str, rejects_dir: str):
    """``foreachBatch`` function writing one micro-batch of feed rows to staging and rejects."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = sorted_out(batch).persist()
        try:
            rejects_of(rows).write.mode("overwrite").parquet(f"{rejects_dir}/batch_id={batch_id}")
            latest_of(rows).write.mode("overwrite").parquet(f"{staging_dir}/batch_id={batch_id}")
            _append_batch_log(batch.sparkSession, staging_dir, batch_id)
        finally:
            rows.unpersist()
    return write


def stage_batches(feed_rows: DataFrame, staging_dir: str, rejects_dir: str) -> None:
    """Stage feed rows that name their ``batch_id``, many batches at once, into new folders.

    Leaves what ``staging_writer`` leaves when it is called for each batch.
    """
    rows = sorted_out(feed_rows, "batch_id").persist()
    try:
        rejects_of(rows, "batch_id").write.partitionBy("batch_id").parquet(rejects_dir)
        latest_of(rows, "batch_id").repartition("batch_id").write.partitionBy("batch_id").parquet(staging_dir)
        (feed_rows.select(F.col("batch_id").cast("long")).distinct().withColumn("committed_at", F.current_timestamp())
         .coalesce(1).write.mode("append").parquet(f"{staging_dir}/_batches"))
    finally:
        rows.unpersist()


def without_copies(stream: DataFrame, delay: str) -> DataFrame:
    """Drop messages whose value the same feed delivered before, less than ``delay`` ago.

    Without this, a late copy of an old message undoes the newer one that came in between. The delay counts
    from arrival, so no message is ever too late, and Spark forgets a value when it is over: the state holds
    one hash per message of that time. A user who returns to an earlier list within the delay looks like a
    copy too, so keep it near the time in which producers and brokers repeat themselves. Of copies in one
    micro-batch any can stay.
    """
    value = F.coalesce(F.sha2("value", 256), F.col("seq").cast("string"))
    return (stream.withColumns({"_arrived": F.current_timestamp(), "_value": value}).withWatermark("_arrived", delay)
            .dropDuplicatesWithinWatermark(["feed", "_value"]).drop("_arrived", "_value"))


def start_ingest(streams: list[DataFrame], staging_dir: str, rejects_dir: str, checkpoint: str,
                 available_now: bool = True, query_name: str | None = None, copies_within: str | None = None):
    """Start one streaming query that writes the union of ``streams`` into staging, without the copies
    that arrive within ``copies_within`` (see ``without_copies``) if it is given."""
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    if copies_within:
        union = without_copies(union, copies_within)
    writer = (union.writeStream.foreachBatch(staging_writer(staging_dir, rejects_dir))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=BATCH_INTERVAL)
    return writer.start()


def committed_batches(spark: SparkSession, staging_dir: str) -> int | None:
    """Highest batch id fully written to staging, or None before the first batch."""
    try:
        row = spark.read.parquet(f"{staging_dir}/_batches").agg(F.max("batch_id")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return row[0]


def read_staging(spark: SparkSession, staging_dir: str, after: int | None = None,
                 upto: int | None = None) -> DataFrame:
    """Staged users from batches ``after < batch_id <= upto``: ``user_id, collection, seq, feed``,
    the highest seq per user winning. Batch folders outside the range are pruned, not read."""
    try:
        staged = spark.read.parquet(staging_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], "user_id STRING, collection ARRAY<BIGINT>, seq BIGINT, feed STRING")
        raise
    if after is not None:
        staged = staged.where(F.col("batch_id") > after)
    if upto is not None:
        staged = staged.where(F.col("batch_id") <= upto)
    return latest_per_user(staged, "feed")


def ingest_feeds(spark: SparkSession, sources: dict[str, str], work_dir: str, max_files: int = 1) -> dict:
    """Run the ingest over the given ``{feed: landing folder}`` until all available files are
    consumed; returns the staging, rejects and checkpoint folders."""
    streams = [feed_stream(spark, path, feed, max_files) for feed, path in sources.items()]
    out = {"staging": f"{work_dir}/staging", "rejects": f"{work_dir}/rejects",
           "checkpoint": f"{work_dir}/checkpoints/ingest"}
    q = start_ingest(streams, out["staging"], out["rejects"], out["checkpoint"])
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return out
