"""Relational building blocks shared by the analyses."""

from tavola.operators.relational import (delete_where, expand_bag, first_by, rows_at_max,
                                         sequence_moments, top_k, trend_slope)

__all__ = ["delete_where", "expand_bag", "first_by", "rows_at_max", "sequence_moments", "top_k",
           "trend_slope"]
