"""Every job by name, and the SQL that states the result of the exact ones."""

from __future__ import annotations

from cratedigger.plans import (
    activity, catalog, change_cycle, cycle, erasure, explain_scores, feeds, friend_changes, history, ingest, recommend, reports, service, silent_users, similar, strategies,
    suggestion_history, unique_releases, users,
)

JOBS = {
    "release_dump_parse": catalog.release_dump_parse,
    "release_dump_rejects": catalog.release_dump_rejects,
    "catalog_dump_merge": catalog.catalog_dump_merge,
    "release_genre_flags": catalog.release_genre_flags,
    "catalog_refresh": catalog.catalog_refresh,
    "dump_csv_export": catalog.dump_csv_export,
    "dump_catalog_diff": catalog.dump_catalog_diff,
    "catalog_quality_report": catalog.catalog_quality_report,
    "genre_label_audit": catalog.genre_label_audit,
    "genre_catalog_profile": catalog.genre_catalog_profile,
    "user_genre_scores": users.user_genre_scores,
    "collection_entries": users.collection_entries,
    "score_drift": users.score_drift,
    "taste_vectors": users.taste_vectors,
    "favorite_genres": users.favorite_genres,
    "user_genre_ranks": users.user_genre_ranks,
    "genre_leaderboard": users.genre_leaderboard,
    "genre_leaders": users.genre_leaders,
    "genre_user_profile": users.genre_user_profile,
    "collection_size_histogram": users.collection_size_histogram,
    "release_owner_counts": users.release_owner_counts,
    "unknown_release_ids": users.unknown_release_ids,
    "release_popularity_by_genre": users.release_popularity_by_genre,
    "genre_score_quantiles": users.genre_score_quantiles,
    "users_enriched": users.users_enriched,
    "release_cooccurrence_top": users.release_cooccurrence_top,
    "implicit_release_recs": users.implicit_release_recs,
    "recommend_genre_rank": recommend.recommend_genre_rank,
    "recommend_next_rank": recommend.recommend_next_rank,
    "recommend_nearest": recommend.recommend_nearest,
    "recommend_nearest_blocked": recommend.recommend_nearest_blocked,
    "recommend_nearest_approx": recommend.recommend_nearest_approx,
    "strategy_comparison": recommend.strategy_comparison,
    "similar_users_top5": recommend.similar_users_top5,
    "taste_clusters": recommend.taste_clusters,
    "recommendation_stats_report": reports.recommendation_stats_report,
    "approx_recommendation_stats": reports.approx_recommendation_stats,
    "distinct_recommended_users": reports.distinct_recommended_users,
    "distinct_recommended_releases": reports.distinct_recommended_releases,
    "friend_in_degree": reports.friend_in_degree,
    "stale_recommendations": reports.stale_recommendations,
    "friend_top_release": reports.friend_top_release,
    "friend_collection_overlap": reports.friend_collection_overlap,
    "release_owner_heavy_hitters": reports.release_owner_heavy_hitters,
    "friend_reciprocity": reports.friend_reciprocity,
    "genre_pair_affinity": users.genre_pair_affinity,
    "feed_decode": feeds.feed_decode,
    "feed_rejects": feeds.feed_rejects,
    "feed_late_arrivals": feeds.feed_late_arrivals,
    "feed_top_senders": feeds.feed_top_senders,
    "feed_redeliveries": feeds.feed_redeliveries,
    "staged_collection_delta": feeds.staged_collection_delta,
    "activity_toggle_ingest": feeds.activity_toggle_ingest,
    "activity_toggle_stream": ingest.activity_toggle_stream,
    "collection_feed_ingest": ingest.collection_feed_ingest,
    "activity_feed_ingest": ingest.activity_feed_ingest,
    "merged_feed_ingest": ingest.merged_feed_ingest,
    "stream_staged_scores": ingest.stream_staged_scores,
    "feed_rate_per_minute": ingest.feed_rate_per_minute,
    "message_publish": ingest.message_publish,
    "incremental_rescore": cycle.incremental_rescore,
    "hourly_refresh_cycle": cycle.hourly_refresh_cycle,
    "refresh_cycles_repeated": cycle.refresh_cycles_repeated,
    "refresh_from_changes": change_cycle.refresh_from_changes,
    "staged_score_changes": feeds.staged_score_changes,
    "catalog_rollout": service.catalog_rollout,
    "service_bootstrap": service.service_bootstrap,
    "strategy_backtest": strategies.strategy_backtest,
    "friend_chain_lengths": strategies.friend_chain_lengths,
    "recommend_unique_friends": strategies.recommend_unique_friends,
    "similar_collections": similar.similar_collections,
    "recommend_unique_releases": unique_releases.recommend_unique_releases,
    "nearest_friend_changes": friend_changes.nearest_friend_changes,
    "staged_user_neighbors": friend_changes.staged_user_neighbors,
    "collection_history": history.collection_history,
    "erase_users": erasure.erase_users,
    "active_users_by_span": activity.active_users_by_span,
    "suggestions_over_cycles": suggestion_history.suggestions_over_cycles,
    "explain_user_scores": explain_scores.explain_user_scores,
    "silent_users": silent_users.silent_users,
}

RESULT_SQL = {
    "release_genre_flags": catalog.RELEASE_GENRE_FLAGS_SQL,
    "catalog_quality_report": catalog.CATALOG_QUALITY_REPORT_SQL,
    "genre_label_audit": catalog.GENRE_LABEL_AUDIT_SQL,
    "genre_catalog_profile": catalog.GENRE_CATALOG_PROFILE_SQL,
    "user_genre_scores": users.USER_GENRE_SCORES_SQL,
    "collection_entries": users.COLLECTION_ENTRIES_SQL,
    "score_drift": users.SCORE_DRIFT_SQL,
    "taste_vectors": users.TASTE_VECTORS_SQL,
    "favorite_genres": users.FAVORITE_GENRES_SQL,
    "user_genre_ranks": users.USER_GENRE_RANKS_SQL,
    "genre_leaderboard": users.GENRE_LEADERBOARD_SQL,
    "genre_leaders": users.GENRE_LEADERS_SQL,
    "genre_user_profile": users.GENRE_USER_PROFILE_SQL,
    "collection_size_histogram": users.COLLECTION_SIZE_HISTOGRAM_SQL,
    "release_owner_counts": users.RELEASE_OWNER_COUNTS_SQL,
    "unknown_release_ids": users.UNKNOWN_RELEASE_IDS_SQL,
    "release_popularity_by_genre": users.RELEASE_POPULARITY_BY_GENRE_SQL,
    "users_enriched": users.USERS_ENRICHED_SQL,
    "release_cooccurrence_top": users.RELEASE_COOCCURRENCE_TOP_SQL,
    "recommend_genre_rank": recommend.RECOMMEND_GENRE_RANK_SQL,
    "recommend_next_rank": recommend.RECOMMEND_NEXT_RANK_SQL,
    "recommend_nearest": recommend.RECOMMEND_NEAREST_SQL,
    "recommend_nearest_blocked": recommend.RECOMMEND_NEAREST_BLOCKED_SQL,
    "strategy_comparison": recommend.STRATEGY_COMPARISON_SQL,
    "similar_users_top5": recommend.SIMILAR_USERS_TOP5_SQL,
    "recommendation_stats_report": reports.RECOMMENDATION_STATS_REPORT_SQL,
    "distinct_recommended_users": reports.DISTINCT_RECOMMENDED_USERS_SQL,
    "distinct_recommended_releases": reports.DISTINCT_RECOMMENDED_RELEASES_SQL,
    "friend_in_degree": reports.FRIEND_IN_DEGREE_SQL,
    "stale_recommendations": reports.STALE_RECOMMENDATIONS_SQL,
    "friend_top_release": reports.FRIEND_TOP_RELEASE_SQL,
    "friend_collection_overlap": reports.FRIEND_COLLECTION_OVERLAP_SQL,
    "friend_reciprocity": reports.FRIEND_RECIPROCITY_SQL,
    "genre_pair_affinity": users.GENRE_PAIR_AFFINITY_SQL,
    "feed_decode": feeds.FEED_DECODE_SQL,
    "feed_late_arrivals": feeds.FEED_LATE_ARRIVALS_SQL,
    "feed_top_senders": feeds.FEED_TOP_SENDERS_SQL,
    "feed_redeliveries": feeds.FEED_REDELIVERIES_SQL,
    "staged_collection_delta": feeds.STAGED_COLLECTION_DELTA_SQL,
    "activity_toggle_ingest": feeds.ACTIVITY_TOGGLE_INGEST_SQL,
    "activity_toggle_stream": feeds.ACTIVITY_TOGGLE_INGEST_SQL,
    "collection_feed_ingest": ingest.COLLECTION_FEED_INGEST_SQL,
    "activity_feed_ingest": ingest.ACTIVITY_FEED_INGEST_SQL,
    "merged_feed_ingest": ingest.MERGED_FEED_INGEST_SQL,
    "stream_staged_scores": ingest.STREAM_STAGED_SCORES_SQL,
    "feed_rate_per_minute": ingest.FEED_RATE_PER_MINUTE_SQL,
    "incremental_rescore": cycle.INCREMENTAL_RESCORE_SQL,
    "hourly_refresh_cycle": cycle.HOURLY_REFRESH_CYCLE_SQL,
    "refresh_from_changes": change_cycle.REFRESH_FROM_CHANGES_SQL,
    "staged_score_changes": feeds.STAGED_SCORE_CHANGES_SQL,
    "strategy_backtest": strategies.STRATEGY_BACKTEST_SQL,
    "similar_collections": similar.SIMILAR_COLLECTIONS_SQL,
    "nearest_friend_changes": friend_changes.NEAREST_FRIEND_CHANGES_SQL,
    "staged_user_neighbors": friend_changes.STAGED_USER_NEIGHBORS_SQL,
    "collection_history": history.COLLECTION_HISTORY_SQL,
    "erase_users": erasure.ERASE_USERS_SQL,
    "explain_user_scores": explain_scores.EXPLAIN_USER_SCORES_SQL,
    "silent_users": silent_users.SILENT_USERS_SQL,
}
