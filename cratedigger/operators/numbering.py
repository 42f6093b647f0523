"""Numbering rows in sorted order without sending them all to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedigger.session import checkpointed

# ``monotonically_increasing_id`` keeps the row's position inside its partition in the low 33 bits.
_POSITION_BITS = 33


def numbered(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... by ``order``, which must be total for a repeatable result.

    Rows are range-partitioned and sorted, so a row's number is its position in its partition plus the
    sizes of the partitions before it. Only the table of partition sizes passes through one task. The
    sorted rows are written first: a second evaluation could cut the ranges elsewhere.
    """
    placed = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_at", _POSITION_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    position = F.col("_at").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (placed.join(F.broadcast(before), "_part").withColumn(out, F.col("_before") + position)
            .drop("_part", "_at", "_before"))
