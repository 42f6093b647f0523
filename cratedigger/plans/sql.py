"""Pieces of plain SQL shared by the SQL that states job results."""

from cratedigger.functions.genres import SCORE_COLUMNS, SLUGS


def flag_sql(genre: str, slug: str) -> str:
    """SQL for one genre flag: 1 when the lower-cased text contains the slug's first three letters."""
    return f"CASE WHEN contains(lower({genre}), '{slug[:3]}') THEN 1 END"


FLAG_COLUMNS_SQL = ",\n  ".join(f"{flag_sql('genre', s)}::INT AS {c}" for s, c in zip(SLUGS, SCORE_COLUMNS))

# Stored scores in long form, one row per user and genre, NULL as 0.
SCORES_LONG_SQL = " UNION ALL ".join(
    f"SELECT user_id, {gi} AS gi, '{s}' AS genre, coalesce({c}, 0) AS score FROM users_scored"
    for gi, (s, c) in enumerate(zip(SLUGS, SCORE_COLUMNS)))

# Each user's genres ordered by score descending then slug order, positive scores only.
RANKED_GENRES_SQL = f"""
SELECT user_id, gi, genre, score,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, gi) AS pos
FROM ({SCORES_LONG_SQL}) WHERE score > 0"""

# Catalog flags in long form: one row per release and set flag.
RELEASE_FLAGS_LONG_SQL = " UNION ALL ".join(
    f"SELECT release_id, {gi} AS gi, '{s}' AS genre FROM releases WHERE contains(lower(genre), '{s[:3]}')"
    for gi, s in enumerate(SLUGS))

# Stored collections recomputed into scores: user_id, gi, recomputed (NULL for zero).
RECOMPUTED_LONG_SQL = f"""
WITH entries AS (SELECT user_id, unnest(collection) AS release_id FROM users_scored),
hits AS (SELECT e.user_id, f.gi FROM entries e JOIN ({RELEASE_FLAGS_LONG_SQL}) f USING (release_id))
SELECT user_id, gi, count(*) AS n FROM hits GROUP BY user_id, gi"""

RECOMPUTED_WIDE_SQL = f"""
SELECT u.user_id, {", ".join(f"(SELECT CASE WHEN n > 0 THEN n::INT END FROM r WHERE r.user_id = u.user_id AND r.gi = {gi}) AS {c}" for gi, c in enumerate(SCORE_COLUMNS))}
FROM users_scored u"""
