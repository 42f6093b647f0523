"""Suggestions of many refresh cycles at once, as if the cycles had run one after another.

A user's row changes only in cycles that stage a new collection, so a user is a few versions, each
valid from one cycle up to another. What a cycle suggests depends on the versions valid in it:

- the level table of a cycle (see ``friends``) is the minimum over these versions. Every version is
  counted in the few blocks of 1, 2, 4, ... cycles that make up its validity, and a cycle reads the
  blocks that it lies in. A user who loses a score is just missing from the later blocks, so nothing has
  to be taken back, and users who never change are counted once;
- owner counts are running sums of the versions that begin and end.

Suggestions stay until their user is staged again, and no cycle reads the suggestions of an earlier one.
So only the last version of a user is searched for, in the first cycle that has a friend for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedigger.functions.genres import SLUGS, with_favorites
from cratedigger.operators.friends import best_above, best_by_level
from cratedigger.operators.recommend import candidates_of, is_target
from cratedigger.session import checkpointed


def covering_blocks(start: Column, end: Column, depth: int) -> Column:
    """The fewest aligned blocks ``(size, first)`` that make up the cycles ``start`` to ``end - 1``.

    Sizes are powers of two up to ``2 ** depth``; at most two blocks of each size are needed.
    """
    blocks = []
    for level in range(depth + 1):
        size = 1 << level
        low, high = F.ceil(start / F.lit(size)), F.floor(end / F.lit(size))
        blocks += [F.when((low < high) & (low % 2 == 1), F.struct(F.lit(size).alias("size"), (low * size).alias("first"))),
                   F.when((low < high) & (high % 2 == 1), F.struct(F.lit(size).alias("size"), ((high - 1) * size).alias("first")))]
    return F.array_compact(F.array(*blocks))


def levels_by_cycle(versions: DataFrame, cycles: int, strategy: str) -> DataFrame:
    """``(cycle, a, level, above)``: the level table of every cycle. Its size depends on the cycles and
    the distinct scores, not on the users."""
    depth = max(cycles - 1, 1).bit_length()
    end = F.coalesce("ends", F.lit(1 << depth))
    placed = (candidates_of(versions).withColumn("block", F.explode(covering_blocks(F.col("starts"), end, depth)))
              .where(F.col("block.first") < cycles))
    blocks = best_by_level(placed, ["block"])
    inside = F.sequence("block.first", F.least(F.col("block.first") + F.col("block.size"), F.lit(cycles)) - 1)
    best = [F.min(f"b{b}").alias(f"b{b}") for b in range(len(SLUGS))]
    levels = blocks.withColumn("cycle", F.explode(inside)).groupBy("cycle", "a", "level").agg(*best)
    return best_above(levels, strategy, ["cycle"])


def first_friends(versions: DataFrame, cycles: int, strategy: str) -> DataFrame:
    """``(user_id, friend, cycle)`` for last versions without a friend: the friend that the first cycle
    able to name one suggests."""
    later = Window.partitionBy("a", "level").orderBy("cycle").rowsBetween(0, Window.unboundedFollowing)
    named = [F.get("above", b) for b in range(len(SLUGS))]
    found = F.array(*[F.first(F.when(n.isNotNull(), F.struct(n["user_id"].alias("friend"), F.col("cycle"))), ignorenulls=True).over(later)
                      for n in named])
    levels = levels_by_cycle(versions, cycles, strategy).select("a", "level", F.col("cycle").alias("at"), found.alias("found"))
    targets = with_favorites(versions.where(F.col("ends").isNull() & is_target())).select("user_id", "starts", "g1", "g1_score", "g2")
    joined = targets.join(levels, (F.col("g1") == F.col("a")) & (F.col("g1_score") == F.col("level")) & (F.col("starts") == F.col("at")))
    return joined.select("user_id", F.get("found", F.col("g2")).alias("f")).where("f is not null").select("user_id", "f.friend", "f.cycle")


def picks_by_cycle(friends: DataFrame, versions: DataFrame) -> DataFrame:
    """``(friend, cycle, release_id)``: what ``friend_top_releases`` picks in that cycle."""
    pairs = friends.select("friend", "cycle").distinct()
    valid = (F.col("starts") <= F.col("cycle")) & (F.col("ends").isNull() | (F.col("cycle") < F.col("ends")))
    held = checkpointed(versions.select("user_id", "collection", "starts", "ends").join(pairs, (F.col("user_id") == F.col("friend")) & valid)
                        .select("friend", "cycle", F.explode(F.array_distinct("collection")).alias("release_id")))
    steps = F.array_compact(F.array(F.struct(F.col("starts").alias("at"), F.lit(1).alias("step")),
                                    F.when(F.col("ends").isNotNull(), F.struct(F.col("ends").alias("at"), F.lit(-1).alias("step")))))
    changes = (versions.select(F.explode(F.array_distinct("collection")).alias("release_id"), steps.alias("steps"))
               .join(held.select("release_id").distinct(), "release_id", "left_semi")
               .select("release_id", F.inline("steps")).groupBy("release_id", "at").agg(F.sum("step").alias("step")))
    asked = held.select("release_id", F.col("cycle").alias("at"), F.lit(0).cast("long").alias("step")).distinct()
    so_far = Window.partitionBy("release_id").orderBy("at")
    owners = (changes.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
              .withColumn("owners", F.sum("step").over(so_far)).where("asked").select("release_id", F.col("at").alias("cycle"), "owners"))
    best = F.min_by("release_id", F.struct(-F.col("owners"), F.col("release_id")))
    return held.join(owners, ["release_id", "cycle"]).groupBy("friend", "cycle").agg(best.alias("release_id"))


def suggest_over_cycles(versions: DataFrame, cycles: int, strategy: str) -> DataFrame:
    """The users after the last of ``cycles`` cycles, numbered from 0.

    ``versions`` has the user columns and the cycles at which a version ``starts`` and ``ends`` (NULL for
    the last one).
    """
    friends = checkpointed(first_friends(versions, cycles, strategy))
    picks = picks_by_cycle(friends, versions)
    found = friends.join(picks, ["friend", "cycle"], "left").select("user_id", "friend", F.col("release_id").alias("pick"))
    last = versions.where("ends is null").join(found, "user_id", "left")
    target = is_target()
    return last.select(*[c for c in versions.columns if c not in ("recommended_user", "recommended_release", "starts", "ends")],
                       F.when(target, F.col("pick")).otherwise(F.col("recommended_release")).alias("recommended_release"),
                       F.when(target, F.col("friend")).otherwise(F.col("recommended_user")).alias("recommended_user"))
