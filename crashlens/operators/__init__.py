"""Reusable DataFrame operators: deduplication, pre-aggregated joins and rankings."""

from crashlens.operators.dedup import distinct_in_full, distinct_rows, split_repeated, versions_per_key
from crashlens.operators.joins import distinct_keys, joined_count_per_group, keyed_counts
from crashlens.operators.ranking import (
    most_frequent_values,
    positions,
    positions_within,
    rank_band,
    rows_at_group_max,
    top_k,
)

__all__ = [
    "distinct_in_full",
    "distinct_keys",
    "distinct_rows",
    "joined_count_per_group",
    "keyed_counts",
    "most_frequent_values",
    "positions",
    "positions_within",
    "rank_band",
    "rows_at_group_max",
    "split_repeated",
    "top_k",
    "versions_per_key",
]
