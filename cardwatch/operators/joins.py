"""Joining payments to the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension up to this many rows is shipped to every executor; the card
# dimension is four narrow columns (about 100 bytes a row in the hash
# relation), so this caps a broadcast near 100 MB.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Beyond it both sides are shuffled on the key, except for cards with more
# than one in this many payments. There are fewer of those than this number.
BUSY_SHARE = 500


def join_dimension(facts: DataFrame, dim: DataFrame, on: str, how: str = "inner",
                   max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                   dim_rows: int | None = None) -> DataFrame:
    """Equi-join facts to a dimension with one row per key, by inner or left join.

    The dimension's row count is measured (or passed in as ``dim_rows``)
    before it is broadcast; ``max_broadcast_rows=None`` never broadcasts it
    whole. A larger one is joined by :func:`join_busy_keys`, or by a plain
    join if the facts are a stream, whose keys cannot be counted first.
    """
    if max_broadcast_rows is not None:
        if dim_rows is None:
            dim_rows = dim.count()
        if dim_rows <= max_broadcast_rows:
            return facts.join(F.broadcast(dim), on, how)
    return facts.join(dim, on, how) if facts.isStreaming else join_busy_keys(facts, dim, on, how)


def join_busy_keys(facts: DataFrame, dim: DataFrame, on: str, how: str = "inner", share: int = BUSY_SHARE) -> DataFrame:
    """Join the few very frequent keys by broadcast, and the rest by a shuffle that they can no longer unbalance.

    Keys are counted first, in a pass over the key column alone. NULL keys
    match nothing and stay out of the shuffle too. ``facts`` is read twice,
    so it should be a stored or cached table.
    """
    counts = facts.groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    busy = [r[0] for r in counts.filter(F.col("_n") * share > total).collect() if r[0] is not None]
    often = F.col(on).isNull() | F.col(on).isin(busy)
    return (facts.filter(often).join(F.broadcast(dim.filter(F.col(on).isin(busy))), on, how)
            .unionByName(facts.filter(~often).join(dim, on, how)))
