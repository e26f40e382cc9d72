"""Jobs over the preference feed, the stored item links and the 2x2 count table.

Preferences come from ``user_prefs`` reduced to one current value per user and
game; stored links from ``item_links`` reduced to clean, ranked neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcf.operators import quality, similarity
from playcf.operators.recommend import (
    exclude_seen,
    neighbour_lists,
    recommend_from_neighbours,
    recommend_unseen,
    score_candidates,
    top_neighbours,
)
from playcf.session import stage_table
from playcf.sources.feeds import clean_links, current_preferences
from playcf.sources.tables import read_table

# Run stamp of the feed-driven recommenders: 2019-01-01 00:00 UTC.
FEED_RUN_TS = 1546300800
# Names tried by ``similarity_by_method``; the last is not a known measure.
METHOD_NAMES = ("cooccurrence", "cosine", "euclidean", "logLikelihoodSimilar", "pearson")


def feed_preferences(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current preference per user and game from ``user_prefs``."""
    return current_preferences(read_table(spark, source_dir, "user_prefs"))


def feed_item_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return similarity.item_stats(feed_preferences(spark, source_dir))


def feed_item_pair_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return similarity.item_pair_stats(feed_preferences(spark, source_dir))


def feed_sim_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return similarity.sim_cooccurrence(feed_preferences(spark, source_dir))


def feed_sim_cosine(spark: SparkSession, source_dir: str) -> DataFrame:
    return similarity.sim_cosine(feed_preferences(spark, source_dir))


def feed_sim_euclidean(spark: SparkSession, source_dir: str) -> DataFrame:
    return similarity.sim_euclidean(feed_preferences(spark, source_dir))


def feed_sim_log_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    return similarity.sim_log_likelihood(feed_preferences(spark, source_dir))


def feed_similarity_all_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return similarity.similarity_all_measures(feed_preferences(spark, source_dir))


def similarity_by_method(
    spark: SparkSession, source_dir: str, methods: tuple[str, ...] = METHOD_NAMES
) -> DataFrame:
    """The similarity table for each method name, tagged with the name asked for.

    Unknown names fall back to co-occurrence with a warning.
    """
    return similarity.similarity_by_methods(feed_preferences(spark, source_dir), methods)


def capped_user_cooccurrence(
    spark: SparkSession, source_dir: str, max_items: int = 50
) -> DataFrame:
    """Co-occurrence with each user capped to its ``max_items`` best games."""
    prefs = similarity.cap_items_per_user(feed_preferences(spark, source_dir), max_items)
    return similarity.sim_cooccurrence(prefs)


def pair_contribution_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair work each user adds to similarity, to spot skew before a large run."""
    return similarity.pair_contribution_profile(feed_preferences(spark, source_dir))


def feed_recommend_top_half(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """The live recommender over the feed: better half of k-neighbour candidates."""
    prefs = feed_preferences(spark, source_dir)
    neighbours = stage_table(top_neighbours(similarity.sim_cooccurrence(prefs), k), "neighbours")
    return recommend_from_neighbours(neighbours, prefs, FEED_RUN_TS)


def feed_recommend_unseen(spark: SparkSession, source_dir: str, n: int = 8) -> DataFrame:
    """Top ``n`` unseen games per user over all co-occurrence neighbours."""
    prefs = feed_preferences(spark, source_dir)
    return recommend_unseen(stage_table(similarity.sim_cooccurrence(prefs), "similarity"), prefs, n, FEED_RUN_TS)


def llr_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """G-squared and its squashed similarity for every row of ``llr_counts``."""
    return quality.llr_score(read_table(spark, source_dir, "llr_counts"))


# Stored links


def stored_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean stored links: no NULL values or self pairs, one value per ordered pair."""
    return clean_links(read_table(spark, source_dir, "item_links"))


def stored_top_neighbours(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """Each game's ``k`` most similar stored neighbours, ranked."""
    return top_neighbours(stored_links(spark, source_dir), k)


def similar_items_lists(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """A ranked 'similar games' list per game, for serving."""
    return neighbour_lists(stored_top_neighbours(spark, source_dir, k))


def stored_scores_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate scores through all stored links, unrounded."""
    return score_candidates(feed_preferences(spark, source_dir), stored_links(spark, source_dir))


def stored_scores_rounded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate scores through all stored links, each term rounded to 4 places."""
    return score_candidates(feed_preferences(spark, source_dir), stored_links(spark, source_dir), 4)


def stored_unseen_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact candidate scores without the games each user already has."""
    prefs = feed_preferences(spark, source_dir)
    return exclude_seen(score_candidates(prefs, stored_links(spark, source_dir)), prefs)


def recommend_from_stored_links(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """The top-half recommender driven by the stored links instead of fresh similarity."""
    prefs = feed_preferences(spark, source_dir)
    neighbours = stage_table(stored_top_neighbours(spark, source_dir, k), "neighbours")
    return recommend_from_neighbours(neighbours, prefs, FEED_RUN_TS)


def item_links_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issues found in the stored similarity table."""
    return quality.item_links_audit(read_table(spark, source_dir, "item_links"))
