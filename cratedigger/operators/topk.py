"""Top-k rows per group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    position: str = "position") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and number them 1..k in ``position``.

    Spark applies the limit inside each task before the shuffle, so a hot group arrives as at most
    ``k`` rows per task. ``order`` must be a total order within a group for a deterministic result.
    """
    ranked = df.withColumn(position, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(position) <= k).withColumn(position, F.col(position).cast("int"))
