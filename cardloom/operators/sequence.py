"""Skew-tolerant window operations that never sort an entire key in one task.

A window partitioned by client sends a corporate card's billions of rows to a single task. These
operators split each key into slices, compute within each slice, and then combine the slices using
a few rows from each. The results match those of a plain window.

``slice_by`` is any expression that is non-decreasing in the sort order, usually ``time_bucket``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.functions.times import time_bucket
from cardloom.operators.joins import lookup_join
from cardloom.session import get_shuffle_partitions
from cardloom.sources.scratch import materialize

_SLICES_PER_TASK = 8


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    depth: int = 1,
) -> DataFrame:
    """Add ``prev1`` to ``prev<depth>``, the ``carry`` columns of the key's preceding rows (lag).

    ``rows`` is scanned several times but shuffled and sorted once, so it should be materialized.
    A few rows per task are sampled by hash as split points. Each key's slice count is therefore
    proportional to its row count, and most keys are not split. The last rows of each slice are
    replicated into the following slices so that lags work across slice boundaries.
    """
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    keyed = rows.withColumns({"_key": F.struct(*keys), "_place": F.struct(*order)})
    split_points = (
        keyed.filter(
            f"pmod(xxhash64(_key, _place), {rows.count() // num_slices + 1}) = 0"
        )
        .groupBy("_key")
        .agg(F.expr("sort_array(collect_set(_place)) as _cuts"))
    )
    sliced = keyed.join(F.broadcast(split_points), "_key", "left").withColumn(
        "_slice", F.lit(0)
    )
    for step in (1 << power for power in reversed(range(num_slices.bit_length()))):
        reached_split = f"get(_cuts, _slice + {step - 1}) <= _place"
        sliced = sliced.withColumn(
            "_slice", F.expr(f"_slice + if({reached_split}, {step}, 0)")
        )
    # A filter on _slice would be pushed down through the binary search, doubling in size each step.
    non_final_slices = sliced.filter("_place < element_at(_cuts, -1)").select(
        *rows.columns, "_slice"
    )
    lookback_rows = last_n_per_key(
        non_final_slices, [*keys, "_slice"], order, depth
    ).selectExpr(
        *rows.columns,
        f"explode(sequence(_slice + 1, _slice + {depth})) as _slice",
        "true _visits",
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    lags = {
        f"prev{n}": F.lag(F.struct(*carry), n).over(slice_window)
        for n in range(1, depth + 1)
    }
    combined = sliced.selectExpr(*rows.columns, "_slice", "false as _visits").union(
        lookback_rows
    )
    return combined.withColumns(lags).filter("not _visits").drop("_slice", "_visits")


def with_next(
    rows: DataFrame, keys: Sequence[str], time_col: str, carry: Sequence[str]
) -> DataFrame:
    """Add ``next``, the ``carry`` columns of the key's following row (lead).

    Timestamps must be unique per key. That bounds the size of each time slice, so the input does
    not need to be materialized. Only the last row of a slice reads across the boundary, and it
    only needs the first row of the next slice. The second window therefore puts just a key's
    boundary rows in one partition, while interior rows stay partitioned by slice.
    """
    next_row = F.lead(F.struct(*carry))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    boundary_window = Window.partitionBy(*keys, "_inner_of").orderBy(time_col)
    return (
        rows.withColumn("_slice", time_bucket(time_col))
        .withColumns(
            {
                "next": next_row.over(slice_window),
                "_turn": F.row_number().over(slice_window),
            }
        )
        .selectExpr(
            "*", "if(next is not null and _turn > 1, _slice, null) as _inner_of"
        )
        .withColumn("next", F.coalesce("next", next_row.over(boundary_window)))
        .drop("_slice", "_turn", "_inner_of")
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    **measures: Column,
) -> DataFrame:
    """Add a per-key running total of each of ``measures``, including the current row.

    ``order`` must be unique within a key, and the measures must be non-null. The per-key window
    only processes one subtotal per slice.
    """
    sliced = rows.withColumn("_slice", F.struct(*keys, slice_by.alias("_number")))
    prior_slices = (
        Window.partitionBy(*(f"_slice.{key}" for key in keys))
        .orderBy("_slice._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy("_slice")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            "_slice", *(F.sum(name).over(prior_slices).alias(name) for name in measures)
        )
    )
    slice_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.coalesce(name, F.lit(0)) + F.sum(measure).over(slice_window)
        for name, measure in measures.items()
    }
    return sliced.join(offsets, "_slice").withColumns(totals).drop("_slice")


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, for sort columns of any type. Keys must not be null.

    The slices are the range partitions of a global sort, which are balanced for any values.
    """
    sorted_df = rows.orderBy(*keys, *order).selectExpr(
        "*", "spark_partition_id() as _range", "monotonically_increasing_id() as _place"
    )
    # Materialize first so that both uses below see the same IDs even if tasks are retried.
    indexed = materialize(sorted_df, "sorted")
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = (
        indexed.groupBy(*keys, "_range")
        .agg(F.expr("count(1) as _rows"), F.expr("max(_place) as _last_place"))
        .select(*keys, "_range", (running_count - F.col("_last_place")).alias("_shift"))
    )
    joined = lookup_join(indexed, offsets, [*keys, "_range"])
    return joined.selectExpr(*rows.columns, f"_place + _shift as {output_col}")


def last_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the last ``n`` rows per key.

    Spark applies a rank limit in every task before the shuffle (``WindowGroupLimit``), so a hot
    key shuffles only ``n`` rows per task.
    """
    desc_window = Window.partitionBy(*keys).orderBy(*(F.desc(name) for name in order))
    ranked = rows.withColumn("_rank", F.row_number().over(desc_window))
    return ranked.filter(f"_rank <= {n}").drop("_rank")


def compute_ordered_fingerprints(
    rows: DataFrame, key: str, order: str, content: str
) -> DataFrame:
    """Compute a ``fingerprint`` per key by summing 180-bit hashes of its rows.

    Each hash is a truncated SHA-256 of the row's content and position. The sum can be aggregated
    in parallel in any order, while the positions keep the fingerprint sensitive to row order.
    """
    digests = rows.selectExpr(key, order, f"unhex(sha2({content}, 256)) as digest")
    hash_chunks = (f"conv(substr(hash, {start}, 15), 16, 10)" for start in (1, 16, 31))
    sums = ", ".join(f"sum(cast({chunk} as decimal(20)))" for chunk in hash_chunks)
    return (
        with_row_numbers(digests, [key], [order], "position")
        .selectExpr(key, "sha2(concat(hex(digest), position), 256) as hash")
        .groupBy(key)
        .agg(F.expr(f"concat_ws(':', {sums}) as fingerprint"))
    )
