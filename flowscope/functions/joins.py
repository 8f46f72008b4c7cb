"""Joins against small side tables (registries, rules, grids) with a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side table with at most this many rows is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 1_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is proven small.

    The row count of ``small`` is measured first; above ``max_rows`` the join falls back
    to a shuffle join and adaptive execution picks the strategy from runtime sizes.
    """
    n = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on=on, how=how)


def collect_small(df: DataFrame, max_rows: int = 100_000) -> list:
    """Collect a configuration table (rules, registry) after checking it is bounded."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected a small configuration table, got more than {max_rows} rows")
    return rows
