"""Every job with reference SQL agrees with it on the small and the odd tables."""

import os

import pytest

from playcf.plans import audience, daily, feeds, sql, store, usage

from tests.oracle import assert_same, connect

JOBS = [
    (audience.recommendation_uptake, sql.UPTAKE_SQL),
    (audience.popularity_baseline_evaluation, sql.POPULARITY_BASELINE_SQL),
    (audience.filled_recommendation_lists, sql.FILLED_LISTS_SQL),
    (audience.next_games, sql.NEXT_GAMES_SQL),
    (audience.because_you_played, sql.REASONS_SQL),
    (usage.usage_log, sql.READ_USAGE_LOG_SQL),
    (usage.usage_lookback, sql.LOOKBACK_ROWS_SQL),
    (usage.usage_in_playtime_bounds, sql.PLAYTIME_BOUNDED_ROWS_SQL),
    (usage.window_item_totals, sql.WINDOW_ITEM_TOTALS_SQL),
    (usage.window_user_totals, sql.WINDOW_USER_TOTALS_SQL),
    (usage.window_usage_shares, sql.WINDOW_SHARES_SQL),
    (usage.window_open_share_prefs, sql.OPEN_SHARE_PREFS_SQL),
    (usage.window_time_open_share_prefs, sql.TIME_OPEN_SHARE_PREFS_SQL),
    (usage.usage_log_quality, sql.USAGE_QUALITY_SQL),
    (usage.dedupe_usage_log, sql.DEDUPED_USAGE_SQL),
    (usage.device_id_variants, sql.DEVICE_SPELLINGS_SQL),
    (usage.load_usage_log, sql.VALID_USAGE_SQL),
    (daily.daily_recommend_job, sql.DAILY_RECOMMENDATIONS_SQL),
    (daily.daily_recommend_metrics, sql.DAILY_METRICS_SQL),
    (daily.daily_llr_recommend_job, sql.LLR_DAILY_RECOMMENDATIONS_SQL),
    (daily.method_comparison, sql.METHOD_COMPARISON_SQL),
    (daily.recommendation_coverage, sql.RECOMMENDATION_COVERAGE_SQL),
    (daily.neighbour_drift, sql.NEIGHBOUR_DRIFT_SQL),
    (daily.daily_unseen_job, sql.UNSEEN_DAILY_SQL),
    (daily.training_similarity, sql.TRAINING_SIMILARITY_SQL),
    (daily.training_neighbours, sql.TRAINING_NEIGHBOURS_SQL),
    (daily.users_without_recommendations, sql.USERS_WITHOUT_RECOMMENDATIONS_SQL),
    (daily.usage_shares_refresh, sql.SHARES_REFRESH_SQL),
    (daily.legacy_fixed_start_prefs_job, sql.LEGACY_PREFS_SQL),
    (daily.holdout_evaluation, sql.HOLDOUT_METRICS_SQL),
    (daily.neighbour_count_sweep, sql.SWEEP_METRICS_SQL),
    (feeds.feed_preferences, sql.CURRENT_PREFERENCES_SQL),
    (feeds.feed_item_stats, sql.ITEM_STATS_SQL),
    (feeds.feed_item_pair_stats, sql.ITEM_PAIR_STATS_SQL),
    (feeds.feed_sim_cooccurrence, sql.COOCCURRENCE_SQL),
    (feeds.feed_sim_cosine, sql.COSINE_SQL),
    (feeds.feed_sim_euclidean, sql.EUCLIDEAN_SQL),
    (feeds.feed_sim_log_likelihood, sql.LOG_LIKELIHOOD_SQL),
    (feeds.feed_similarity_all_measures, sql.ALL_MEASURES_SQL),
    (feeds.similarity_by_method, sql.SIMILARITY_BY_METHOD_SQL),
    (feeds.capped_user_cooccurrence, sql.CAPPED_COOCCURRENCE_SQL),
    (feeds.pair_contribution_profile, sql.PAIR_CONTRIBUTION_SQL),
    (feeds.feed_recommend_top_half, sql.FEED_TOP_HALF_SQL),
    (feeds.feed_recommend_unseen, sql.FEED_UNSEEN_SQL),
    (feeds.llr_scores, sql.LLR_SCORES_SQL),
    (feeds.stored_top_neighbours, sql.STORED_TOP_NEIGHBOURS_SQL),
    (feeds.similar_items_lists, sql.SIMILAR_ITEMS_LISTS_SQL),
    (feeds.stored_scores_exact, sql.STORED_SCORES_EXACT_SQL),
    (feeds.stored_scores_rounded, sql.STORED_SCORES_ROUNDED_SQL),
    (feeds.stored_unseen_candidates, sql.STORED_UNSEEN_SQL),
    (feeds.recommend_from_stored_links, sql.STORED_LINKS_TOP_HALF_SQL),
    (feeds.item_links_audit, sql.LINKS_AUDIT_SQL),
    (store.store_upsert, sql.STORE_UPSERT_SQL),
    (store.keyed_store_export, sql.STORE_EXPORT_SQL),
    (store.store_expire, sql.STORE_EXPIRE_SQL),
    (store.store_maintenance, sql.STORE_MAINTENANCE_SQL),
    (store.text_table_export, sql.TEXT_TABLE_SQL),
    (store.migrate_recommids, sql.MIGRATED_RECOMMIDS_SQL),
    (store.top_n_stored_recs, sql.TOP_N_STORED_SQL),
    (store.top_half_stored_recs, sql.TOP_HALF_STORED_SQL),
    (store.user_recommendation_lists, sql.USER_LISTS_SQL),
    (store.stored_user_hits, sql.USER_HITS_SQL),
    (store.stored_precision_recall, sql.STORED_METRICS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    return path, connect(path)


@pytest.mark.parametrize("job,reference", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, source, job, reference):
    path, con = source
    assert_same(job(spark, path), con, reference)
