"""Join and union helpers: a skew-tolerant lookup join, a Bloom pre-filter and union by name."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FILTER_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to ``lookup_df``, which has few rows per key.

    Null keys never match, and ``where`` is an additional join condition. No broadcast hint is
    used: Spark broadcasts ``lookup_df`` if its measured size is small, and otherwise shuffles both
    sides and splits the skewed partitions of ``rows`` (AQE skew join).

    Spark only applies skew handling when both sides were shuffled for that join alone. With plain
    equality it is skipped whenever ``lookup_df`` was just grouped by the join key, or the next
    step groups by it. Null-safe equality is partitioned differently from any grouping, so skew
    handling stays available wherever the join appears in the plan.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    non_null_df = lookup_df.filter(" and ".join(f"{key} is not null" for key in keys))
    keys_match = " and ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = rows.join(
        non_null_df.withColumnsRenamed(key_aliases),
        F.expr(f"{keys_match} and ({where})"),
        how,
    )
    return joined.drop(*key_aliases.values())


def probably_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Pre-filter ``rows`` with a Bloom filter of the keys in ``wanted`` to reduce a join's shuffle.

    False positives are possible, but a matching row is never dropped. The filter is broadcast as
    at most ``_FILTER_WORDS`` rows, regardless of the size of ``wanted``.
    """
    word_index = f"pmod(shiftright(xxhash64({key}), 18), {_FILTER_WORDS})"
    bit_positions = (
        f"int(shiftright(xxhash64({key}), {shift}) & 63)" for shift in (0, 6, 12)
    )
    mask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    bloom_filter = wanted.groupBy(F.expr(f"{word_index} as word")).agg(
        F.expr(f"bit_or({mask}) as bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = word and ({mask}) & ~bits = 0"),
        "semi",
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
