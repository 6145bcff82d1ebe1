"""Every named query of the library, each a function of (spark, data_dir) returning a DataFrame.

``data_dir`` holds the raw input datasets as ``<name>.parquet``. The command
line's ``run`` command looks queries up here.
"""

from __future__ import annotations

from reelstream.plans import (analytics, archive, events, films, ingest, quality, recommend, shifts,
                              uncertainty)
from reelstream.streaming import archive as archive_stream
from reelstream.streaming import score, state, tables, trending

QUERIES = {
    "rating_shifts": shifts.rating_shifts,
    "model_error_by_genre": uncertainty.model_error_by_genre,
    "refresh_genre_dashboard": tables.refresh_genre_dashboard,
    "merge_duplicate_movies": films.merge_duplicate_movies,
    "recommendation_exposure": recommend.recommendation_exposure,
    "stream_trending_movies": trending.stream_trending_movies,
    "rating_stats_per_movie": analytics.rating_stats_per_movie,
    "rating_histogram": analytics.rating_histogram,
    "user_activity_summary": analytics.user_activity_summary,
    "genre_popularity": analytics.genre_popularity,
    "top_movies_per_genre": analytics.top_movies_per_genre,
    "tag_counts": analytics.tag_counts,
    "top_tags_per_movie": analytics.top_tags_per_movie,
    "daily_rating_counts": analytics.daily_rating_counts,
    "running_mean_per_movie": analytics.running_mean_per_movie,
    "genre_rating_by_sliding_window": analytics.genre_rating_by_sliding_window,
    "tag_trend": analytics.tag_trend,
    "genre_rating_by_window": analytics.genre_rating_by_window,
    "item_rating_trend": analytics.item_rating_trend,
    "enriched_activity": analytics.enriched_activity,
    "distinct_ids": analytics.distinct_ids,
    "approx_distinct_raters_per_genre": analytics.approx_distinct_raters_per_genre,
    "approx_rating_quantiles_per_movie": analytics.approx_rating_quantiles_per_movie,
    "load_catalogue": ingest.load_catalogue,
    "load_activity": ingest.load_activity,
    "typed_links": ingest.typed_links,
    "keyed_tags": ingest.keyed_tags_query,
    "rejected_activity_rows": ingest.rejected_activity_rows,
    "recommend_all_users": recommend.recommend_all_users,
    "recommend_all_items": recommend.recommend_all_items,
    "recommend_user_subset": recommend.recommend_user_subset,
    "recommend_item_subset": recommend.recommend_item_subset,
    "recommendations_with_titles": recommend.recommendations_with_titles,
    "top_item_per_user": recommend.top_item_per_user,
    "similar_movies": recommend.similar_movies,
    "score_pairs": recommend.score_pairs,
    "holdout_rmse": recommend.holdout_rmse,
    "score_tag_pairs": recommend.score_tag_pairs,
    "recommend_for_user": recommend.recommend_for_user,
    "approx_similar_movies": recommend.approx_similar_movies,
    "backfill_event_log": events.backfill_event_log,
    "decode_events": events.decode_events,
    "rejected_events": events.rejected_events,
    "late_event_report": events.late_event_report,
    "duplicate_event_report": events.duplicate_event_report,
    "daily_prediction_counts": archive.daily_prediction_counts,
    "genre_prediction_by_day": archive.genre_prediction_by_day,
    "orphan_references": quality.orphan_references,
    "data_quality_summary": quality.data_quality_summary,
    "links_coverage": quality.links_coverage,
    "rerating_history": quality.rerating_history,
    "live_prediction_error": quality.live_prediction_error,
    "approx_heavy_hitter_movies": quality.approx_heavy_hitter_movies,
    "stream_scoring_coverage": quality.stream_scoring_coverage,
    "user_taste_profile": analytics.user_taste_profile,
    "score_stream": score.score_stream,
    "archive_predictions": archive_stream.archive_predictions,
    "stream_to_tables": tables.stream_to_tables,
    "stream_recommendations_to_table": tables.stream_recommendations_to_table,
    "merge_stream_ratings_into_table": tables.merge_stream_ratings_into_table,
    "stream_event_dedup": state.stream_event_dedup,
    "stream_user_activity_counts": state.stream_user_activity_counts,
    "stream_arrival_counts": state.stream_arrival_counts,
    "stream_genre_rating_windows": state.stream_genre_rating_windows,
    "stream_recommend_active_users": state.stream_recommend_active_users,
}
