"""Reusable DataFrame operators: dedupe, dimensions, running totals, graphs, signals."""

from kilnflow.operators.components import connected_components
from kilnflow.operators.dedupe import (
    earliest_batch_rows,
    extract_dimension,
    keep_first,
    order_nulls_last,
)
from kilnflow.operators.running import running_sum
from kilnflow.operators.signal import disproportionality
from kilnflow.operators.topk import top_n, top_n_per_group

__all__ = [
    "connected_components",
    "disproportionality",
    "earliest_batch_rows",
    "extract_dimension",
    "keep_first",
    "order_nulls_last",
    "running_sum",
    "top_n",
    "top_n_per_group",
]
