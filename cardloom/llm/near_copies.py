"""Shared near-duplicate search logic: deduplicate identical shingle sets and build the results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import rows_to_binary, mix64, segment_sums
from cardloom.llm.linking import CellBatch, Linker, Pairs
from cardloom.llm.tasks import ColumnBatch, map_texts
from cardloom.llm.words import SimilarityConfig
from cardloom.operators.joins import lookup_join, probably_among
from cardloom.operators.picking import first_per_key
from cardloom.sources.scratch import Store, materialize, workspace


@dataclass(frozen=True)
class NearDuplicateSearch:
    """A near-duplicate search over one document (the lowest id) per distinct shingle set.

    ``describe`` takes shingle sets and their offsets and returns a ``sketch`` and ``buckets``
    for each set.
    """

    likeness: SimilarityConfig
    describe: Callable[[np.ndarray, np.ndarray], ColumnBatch]
    sketch_type: str
    search: Callable[[CellBatch], Iterator[Pairs]]

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (lowest connected id) per row."""
        with workspace(docs.sparkSession) as store:
            shingle_sets, distinct_sets, duplicate_edges = self._sets(docs, store)
            roots = self._linker(docs, store).roots(distinct_sets, duplicate_edges)
            sizes = materialize(shingle_sets.select("node", "n_shingles"), "set-sizes")
        component = "coalesce(root, node) as component_id"
        return lookup_join(sizes, roots, "node").selectExpr(
            "node as doc_id", "n_shingles", component
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return pairs with ``doc_id`` < ``other_id``; ``are_equal`` flags identical shingle sets.

        Documents with identical sets are represented by their lowest id in all other pairs.
        """
        with workspace(docs.sparkSession) as store:
            _, distinct_sets, duplicate_edges = self._sets(docs, store)
            near_pairs = (
                self._linker(docs, store).links(distinct_sets).selectExpr("*", "false")
            )
            exact_pairs = duplicate_edges.distinct().selectExpr("other", "node", "true")
            return materialize(
                near_pairs.union(exact_pairs).toDF("doc_id", "other_id", "are_equal"),
                "pairs",
            )

    def _sets(
        self, docs: DataFrame, store: Store
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return all shingle sets, the distinct sets, and duplicate-to-representative edges."""
        schema = f"n_shingles long, digest binary, sketch {self.sketch_type}, buckets array<long>"
        shingle_sets = store(
            map_texts(
                docs.selectExpr("doc_id as node", "text"), self._summarise, schema
            )
        )
        linkable = shingle_sets.filter("node is not null and n_shingles > 0").drop(
            "n_shingles"
        )
        deduplicated = first_per_key(
            linkable, ["digest"], ["node"], copies=F.count("*")
        )
        distinct_sets = store(deduplicated.withColumn("tag", F.xxhash64("digest")))
        representatives = distinct_sets.filter("copies > 1").selectExpr(
            "digest", "node as other"
        )
        duplicate_edges = lookup_join(
            linkable, representatives, "digest", "inner", where="node != other"
        )
        return shingle_sets, distinct_sets, duplicate_edges.select("node", "other")

    def _summarise(self, texts: pa.Array) -> ColumnBatch:
        shingles, offsets = self.likeness.sets(texts)
        hash_sums = [
            segment_sums(values, offsets, np.uint64)
            for values in (shingles, mix64(shingles))
        ]
        digest = rows_to_binary(np.stack(hash_sums, axis=1))
        return {
            "n_shingles": np.diff(offsets),
            "digest": digest,
            **self.describe(shingles, offsets),
        }

    def _linker(self, docs: DataFrame, store: Store) -> Linker:
        fetch_texts = partial(
            probably_among, docs.selectExpr("doc_id as node", "text"), key="node"
        )
        return Linker(self.search, self.likeness.holds, fetch_texts, store)


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the row with the lowest id in each component, preserving all columns.

    Ties on that id are broken by text hash. All rows with a null id are kept.
    """
    keyed_docs = docs.select("doc_id", F.struct("*").alias("doc"))
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    lowest_hash_doc = F.expr("min_by(doc, xxhash64(doc.text)) as doc")
    unique_docs = (
        keyed_docs.filter("doc_id is not null").groupBy("doc_id").agg(lowest_hash_doc)
    )
    deduplicated = unique_docs.join(duplicate_ids, "doc_id", "anti").unionByName(
        keyed_docs.filter("doc_id is null")
    )
    return deduplicated.select("doc.*")
