"""Generic DataFrame operators composed by the queries."""

from reelstats.operators.aggregate import mean_of, pivot_means, rating_sums, rollup_sums, with_mean
from reelstats.operators.joins import salted_join, tasks_for
from reelstats.operators.dedup import kept_movies, kept_users, one_row_per_key, versions_per_key
from reelstats.operators.ranking import best_per_group, positive_score, top_k, top_k_per_group

__all__ = [
    "best_per_group",
    "kept_movies",
    "kept_users",
    "mean_of",
    "one_row_per_key",
    "pivot_means",
    "positive_score",
    "rating_sums",
    "rollup_sums",
    "salted_join",
    "tasks_for",
    "top_k",
    "top_k_per_group",
    "versions_per_key",
    "with_mean",
]
