"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source with a sampling rate of 1.4 contributes every document once, plus a second copy with
probability 0.4. Independent Bernoulli sampling would miss the target word count by many documents.
Pivotal sampling instead pairs two undecided documents and randomly shifts expected words between
them until one has probability 0 or 1 (Deville and Tillé, 1998). This preserves each inclusion
probability and the total expected word count. Each node of a reduction tree passes at most one
undecided document to its parent; the one left at a source's root is rounded to the nearest integer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.llm.tasks import map_groups
from cardloom.llm.words import WORD_PATTERN
from cardloom.operators.joins import lookup_join, union_by_name
from cardloom.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how many words to sample from each source.

    ``weights`` maps sources to weights, and unlisted sources are excluded. If it is a sequence,
    the weights are assigned cyclically to the sources in code point order, nulls last. The word
    budget is ``total`` times the corpus word count. Each source is capped at ``max_repeats`` times
    its own word count, and the excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_repeats: int = 2
    seed: int = 0


def plan_mix(docs: DataFrame, mix: MixConfig, fan_in: int = 1024) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` per row.
    Sizes are word counts. A source's ``taken`` total is within half a document of its ``target``.
    The result depends only on the rows and the seed, not on partitioning.

    A null source is treated as a separate source, and a null id as an ordinary id. Texts that are
    null or have no words are never sampled. Rows with the same id, source and text all count toward
    the totals and share one sampling decision. Other columns are ignored, and empty input returns
    no rows.
    """
    doc_sizes, copy_counts = _compute_copy_counts(docs, mix, fan_in)
    return lookup_join(doc_sizes, copy_counts, "key").selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "copies",
    )


def mix_documents(docs: DataFrame, mix: MixConfig, fan_in: int = 1024) -> DataFrame:
    """Repeat each row of ``docs`` by its ``plan_mix`` copy count, preserving all columns."""
    _, copy_counts = _compute_copy_counts(docs, mix, fan_in)
    keyed_docs = docs.select(F.struct("*").alias("doc"), _key())
    sampled = lookup_join(keyed_docs, copy_counts.filter("copies > 0"), "key", "inner")
    return sampled.select(F.inline(F.array_repeat("doc", F.col("copies"))))


def pivotal_sample(
    probs: np.ndarray, weights: np.ndarray, uniform_draws: np.ndarray
) -> np.ndarray:
    """Round probabilities pairwise until at most one is fractional, preserving the weighted sum."""
    probs, weights = probs.tolist(), weights.tolist()
    undecided = (index for index, prob in enumerate(probs) if 0 < prob < 1)
    pivot = next(undecided, None)
    for candidate, draw in zip(undecided, uniform_draws.tolist()):
        pivot_mass = probs[pivot] * weights[pivot]
        pair_mass = pivot_mass + probs[candidate] * weights[candidate]
        max_mass = min(pair_mass, weights[pivot])
        min_mass = max(pair_mass - weights[candidate], 0)
        pivot_increases = draw * (max_mass - min_mass) < pivot_mass - min_mass
        increased, decreased = (
            (pivot, candidate) if pivot_increases else (candidate, pivot)
        )
        probs[increased] = min(pair_mass / weights[increased], 1.0)
        probs[decreased] = max(pair_mass - weights[increased], 0.0) / weights[decreased]
        pivot = decreased if probs[increased] == 1 else increased
    return np.array(probs)


def _key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")).alias(
        "key"
    )


def _compute_copy_counts(
    docs: DataFrame, mix: MixConfig, fan_in: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``key`` and ``size`` of each row, and the target and ``copies`` of each key."""
    if fan_in < 2:
        raise ValueError("a node of the tree needs at least two children")
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    doc_sizes = materialize(docs.select(_key(), word_count.alias("size")), "sizes")
    with_origin = doc_sizes.withColumn("origin", F.struct("key.source"))
    targets = materialize(_targets(with_origin, mix), "targets")

    sampling_units = with_origin.groupBy("origin", "key").agg(
        F.sum("size").alias("words")
    )
    rate = f"if(words = 0, 0, least(target / source_size, {mix.max_repeats}))"
    candidates = lookup_join(sampling_units, targets, "origin").selectExpr(
        "origin",
        "key",
        "words",
        "source_size",
        "target",
        f"floor({rate}) as sure_copies",
        f"{rate} % 1 as chance",
        f"xxhash64({mix.seed}, key) as draw",
        f"pmod(xxhash64({mix.seed}, key), ceil(source_rows / {fan_in})) as node",
    )
    n_nodes = -(-(targets.select(F.max("source_rows")).first()[0] or 1) // fan_in)
    levels = []
    is_undecided = F.expr("chance > 0 and chance < 1")
    while n_nodes > 1:
        level = materialize(
            map_groups(candidates, ["origin", "node"], _sample_tree_node), "duels"
        )
        levels.append(level.filter(~is_undecided))
        parent_cols = {"node": F.expr(f"node div {fan_in}"), "draw": F.xxhash64("draw")}
        candidates = level.filter(is_undecided).withColumns(parent_cols)
        n_nodes = -(-n_nodes // fan_in)
    levels.append(map_groups(candidates, ["origin", "node"], _sample_tree_node))
    copies_expr = "int(sure_copies + round(chance)) as copies"
    return doc_sizes, union_by_name(levels).selectExpr(
        "key", "source_size", "target", copies_expr
    )


def _sample_tree_node(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("draw")
    uniform_draws = np.random.default_rng(rows["draw"][0].as_py() % 2**64).random(
        len(rows)
    )
    probs = pivotal_sample(
        rows["chance"].to_numpy(), rows["words"].to_numpy(), uniform_draws
    )
    return rows.set_column(rows.column_names.index("chance"), "chance", pa.array(probs))


def _targets(doc_sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Allocate the word budget to sources. The unpartitioned windows hold only one row per source.

    Sources reach their limits in ascending order of limit / weight. Assuming the first k are capped
    gives a words-per-weight rate for the rest, and the maximum over all k is the correct rate.
    """
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    limit = F.expr(f"if(weight > 0, source_size * {mix.max_repeats}, 0)")
    sources = sources.withColumn("weight", _source_weight(mix.weights)).withColumn(
        "limit", limit
    )
    ordered_window = Window.orderBy(F.try_divide("limit", "weight"), "origin")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    global_window = Window.partitionBy()
    word_budget = mix.total * F.sum("source_size").over(global_window)
    words_left = word_budget - (F.sum("limit").over(running_window) - F.col("limit"))
    weight_left = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(running_window)
        + F.col("weight")
    )
    sources = sources.withColumn("per_weight", F.try_divide(words_left, weight_left))
    target = F.least("limit", F.col("weight") * F.max("per_weight").over(global_window))
    return sources.select(
        "origin", "source_size", "source_rows", target.alias("target")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)), F.lit(list(named_weights.values()))
        )
        mapped_weight = F.try_element_at(weight_map.cast("map<string,double>"), source)
        return F.coalesce(
            mapped_weight, F.when(source.isNull(), weights.get(None)), F.lit(0.0)
        )
    source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )
