"""DataFrame -> DataFrame building blocks of the recommender."""

from playcf.operators.evaluation import precision_recall, user_hits
from playcf.operators.filters import filter_lookback, filter_playtime
from playcf.operators.preferences import (
    prefs_open_share,
    prefs_time_open_share,
    usage_shares,
    user_item_totals,
    user_totals,
)
from playcf.operators.recommend import (
    exclude_seen,
    recommend_top_half,
    recommend_unseen,
    score_candidates,
    stamp_recommendations,
    top_fraction_per_user,
    top_n_per_user,
    top_neighbours,
)
from playcf.operators.similarity import (
    item_pair_stats,
    item_similarity,
    item_stats,
    sim_cooccurrence,
    sim_cosine,
    sim_euclidean,
    sim_log_likelihood,
    similarity_all_measures,
)

__all__ = [
    "exclude_seen",
    "filter_lookback",
    "filter_playtime",
    "item_pair_stats",
    "item_similarity",
    "item_stats",
    "precision_recall",
    "prefs_open_share",
    "prefs_time_open_share",
    "recommend_top_half",
    "recommend_unseen",
    "score_candidates",
    "sim_cooccurrence",
    "sim_cosine",
    "sim_euclidean",
    "sim_log_likelihood",
    "similarity_all_measures",
    "stamp_recommendations",
    "top_fraction_per_user",
    "top_n_per_user",
    "top_neighbours",
    "usage_shares",
    "user_hits",
    "user_item_totals",
    "user_totals",
]
