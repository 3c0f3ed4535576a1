"""Column expressions shared by the operators: strict integer parsing and rank hashing."""

from ccpivot.functions.parsing import (
    edge_line_ends,
    long_or_null,
    strip_one_cr,
    trial_line_fields,
)
from ccpivot.functions.hashing import rank_hash

__all__ = ["edge_line_ends", "long_or_null", "strip_one_cr", "trial_line_fields", "rank_hash"]
