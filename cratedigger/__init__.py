"""Collection analytics and recommendations on Spark.

A record-collection service keeps a release catalog and every user's collection. This package turns
a catalog dump into genre-flagged releases, ingests users' collection messages with Structured
Streaming, keeps per-user genre scores current, ranks users within each genre, suggests a friend and
a release to each user, and reports on the suggestions. Every job is a DataFrame plan; Python runs
only as small per-row helpers where Spark has no built-in expression.
"""

from cratedigger.functions.genres import SLUGS, SCORE_COLUMNS

__all__ = ["SLUGS", "SCORE_COLUMNS"]
