"""Domain-free DataFrame operators.

They know nothing about regions or schools; the model build and the reports in
``regiostat.plans`` compose them.
"""

from regiostat.operators.aggregates import (
    above_group_average,
    band_sum,
    box_outliers,
    box_stats,
    global_mean,
    group_median,
    sum_where,
)
from regiostat.operators.filters import (
    fill_from_overrides,
    project_rename,
    recode,
)
from regiostat.operators.joins import (
    join_aggregates,
    join_normalized,
)
from regiostat.operators.keys import duplicate_keys, orphan_keys, orphan_rows
from regiostat.operators.ordering import bottom_k, sort_rows, top_k
from regiostat.operators.ranges import running_totals, weighted_quantiles
from regiostat.operators.reshape import union_all, unpivot_flags, unpivot_pairs
from regiostat.operators.sections import data_line, flatten_sections, section_rows
from regiostat.operators.similar_names import closest_names
from regiostat.operators.windows import argmax_with_ties, rank_groups

__all__ = [
    "above_group_average",
    "argmax_with_ties",
    "band_sum",
    "bottom_k",
    "box_outliers",
    "box_stats",
    "closest_names",
    "duplicate_keys",
    "fill_from_overrides",
    "data_line",
    "flatten_sections",
    "section_rows",
    "global_mean",
    "group_median",
    "join_aggregates",
    "join_normalized",
    "orphan_keys",
    "orphan_rows",
    "project_rename",
    "rank_groups",
    "recode",
    "running_totals",
    "sort_rows",
    "sum_where",
    "top_k",
    "union_all",
    "unpivot_flags",
    "unpivot_pairs",
    "weighted_quantiles",
]
