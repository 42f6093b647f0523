"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast side is shipped whole to every executor; keep it well below executor memory.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024


def broadcast_if_measured(side: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``side`` for broadcast when its texts, lists and other values, added up, fit the limit."""
    size = F.lit(32)
    for field in side.schema.fields:
        kind = field.dataType.typeName()
        width = F.octet_length(field.name) if kind == "string" else 8 * F.size(field.name) if kind == "array" else F.lit(0)
        size = size + F.lit(16) + F.greatest(F.coalesce(width, F.lit(0)), F.lit(0))
    measured = side.agg(F.sum(size.cast("long"))).first()[0] or 0
    return F.broadcast(side) if measured <= limit_bytes else side


def broadcast_if_small(side: DataFrame, rows: int, row_bytes: int,
                       limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``side`` for broadcast when ``rows * row_bytes`` fits the limit.

    ``rows`` must be a proven bound (a count of the table the side is derived from). Above the limit
    the side is left to a shuffled join, where adaptive execution splits skewed partitions.
    """
    return F.broadcast(side) if rows * row_bytes <= limit_bytes else side
