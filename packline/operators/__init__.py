"""Generic DataFrame operators used by the jobs."""

from packline.operators.rows import first_per_key, latest_per_key, sorted_distinct_list
from packline.operators.trees import ancestor_paths
from packline.operators.asof import latest_before
from packline.operators.graphs import reachable_from, source_shares, transitive_closure

__all__ = ["first_per_key", "latest_per_key", "sorted_distinct_list", "ancestor_paths", "transitive_closure", "reachable_from", "source_shares", "latest_before"]
