"""Check the Jaccard join and MinHash against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cardloom.llm import linking
from cardloom.llm.buckets import find_shared_buckets
from cardloom.llm.components import find_connected_components
from cardloom.llm.count_tree import CountTree, Points
from cardloom.llm.jaccard_join import jaccard_components, find_jaccard_pairs
from cardloom.llm.minhash import (
    MinHash,
    add_fingerprints,
    estimate_similarity,
    minhash_components,
)
from cardloom.llm.near_copies import deduplicate_by_component
from cardloom.llm.words import SimilarityConfig
from tests.llm.brute_force import (
    find_jaccard_components,
    find_jaccard_edges,
    least_reachable,
    build_shingle_sets,
    build_shingles,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import make_dataframe, values


@pytest.fixture(scope="module")
def corpus():
    """Duplicates, many near-threshold variants, a long similarity chain, and a shared passage."""
    base = generate_text(260, "base")
    passage = generate_text(60, "passage")
    words = generate_text(600, "chain").split()
    texts = [
        *EDGE_CASE_TEXTS,
        replace_random_words(EDGE_CASE_TEXTS[-1], 200, 0),
        *[generate_text(50, "copied")] * 40,
    ]
    texts += [replace_random_words(base, 1 + n % 7, n) for n in range(150)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 400, 7)]
    texts += [" ".join(words[:end]) for end in (20, 23, 27, 28, 440, 517, 600)]
    texts += [f"{passage} {generate_text(n % 30, n)}" for n in range(60)]
    random.Random(0).shuffle(texts)
    return {7 * index - 500: text for index, text in enumerate(texts)}


@pytest.fixture
def tiny_cells(monkeypatch):
    """Lower the limits so a few dozen near-duplicates exercise code paths meant for millions."""
    for name, value in {
        "CELL_ITEMS": 8,
        "TILE_ITEMS": 16,
        "FIRST_ALLOWANCE": 1,
    }.items():
        monkeypatch.setattr(linking, name, value)


def test_shingle_set_sizes_match_brute_force():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b a b a b a b",
        "É é É é é",
        "a\0 a a\0\0 a",
    ]
    for width in (1, 4):
        _, offsets = SimilarityConfig(width).sets(pa.array(texts))
        assert np.diff(offsets).tolist() == [
            len(build_shingles(text, width)) for text in texts
        ]


def test_count_tree_returns_exactly_the_pairs_passing_overlap_bound():
    rng = np.random.default_rng(0)
    config = SimilarityConfig(threshold=0.7)
    counts = rng.poisson(rng.uniform(1, 6, size=(700, 1)), size=(700, 8)).astype(
        np.uint8
    )
    points = Points(rng.integers(5, size=700), counts.sum(axis=1, dtype=int), counts)
    query_indices, point_indices, _ = CountTree(points).search(points, config)
    overlap_bound = np.minimum(counts[:, None], counts).sum(axis=2, dtype=int)
    is_candidate = config.suffices(overlap_bound, points.size[:, None] + points.size)
    expected = np.argwhere(is_candidate & (points.cell[:, None] == points.cell))
    assert (
        sorted(np.column_stack([query_indices, point_indices]).tolist())
        == expected.tolist()
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"at_once": 20, "deal_bits": 2}], ids=["once", "thrice"]
)
def test_shared_buckets_are_independent_of_partitioning_rounds(spark, sizes):
    rng = random.Random(0)
    tags = rng.sample(range(-(2**50), 2**50), 200)
    rows = [(tag, [7, *rng.sample(range(-900, 0), rng.randrange(8))]) for tag in tags]
    members = {
        n: [tag for tag, buckets in rows if n in buckets] for n in range(-900, 8)
    }
    expected = [
        (n, min(ids), sum(ids) - min(ids)) for n, ids in members.items() if len(ids) > 1
    ]
    items_df = spark.createDataFrame(rows, "tag long, buckets array<long>").repartition(
        3
    )
    assert (
        values(find_shared_buckets(items_df, **sizes), "bucket", "anchor", "others")
        == expected
    )


def test_jaccard_components_match_brute_force(spark, corpus, tiny_cells):
    components_df = jaccard_components(
        documents(spark, corpus.items()), SimilarityConfig(4, 0.85)
    )
    assert values(components_df, *components_df.columns) == find_jaccard_components(
        corpus, 4, 85
    )


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 55)])
def test_jaccard_pairs_include_all_edges_between_distinct_sets(
    spark, corpus, width, percent
):
    texts = corpus | {
        9000 + n: generate_text(1 + n % 9, n, vocabulary=40) for n in range(300)
    }
    sets = {
        doc_id: shingles
        for doc_id, shingles in build_shingle_sets(texts, width).items()
        if shingles
    }
    min_id_by_set = {sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True)}
    near_pairs = find_jaccard_edges(
        {doc_id: shingles for shingles, doc_id in min_id_by_set.items()}, percent
    )
    exact_pairs = [
        (min_id_by_set[sets[n]], n, True) for n in sets if min_id_by_set[sets[n]] != n
    ]
    pairs_df = find_jaccard_pairs(
        documents(spark, texts.items()), SimilarityConfig(width, percent / 100)
    )
    assert values(pairs_df, *pairs_df.columns) == sorted(
        [*((*pair, False) for pair in near_pairs), *exact_pairs]
    )


def test_minhash_components_match_brute_force(spark, corpus, tiny_cells):
    components_df = minhash_components(documents(spark, corpus.items()))
    assert values(components_df, *components_df.columns) == find_jaccard_components(
        corpus, 5, 80
    )


def test_near_duplicate_cluster_needs_about_one_comparison_per_document(spark):
    comparisons = spark.sparkContext.accumulator(0)
    original_holds = SimilarityConfig.holds

    class CountingSimilarityConfig(SimilarityConfig):
        def holds(self, left, right):
            comparisons.add(len(left))
            return original_holds(self, left, right)

    rows = [(n, f"{generate_text(150, 'crowd')} ending{n}") for n in range(1500)]
    components_df = jaccard_components(
        documents(spark, rows), CountingSimilarityConfig()
    )
    assert set(values(components_df, "component_id")) == {0}
    assert len(rows) - 1 <= comparisons.value < 2 * len(rows)


def test_deduplication_keeps_one_row_per_component_and_leaves_null_ids_unlinked(spark):
    text_a = generate_text(100, 1)
    text_b = generate_text(100, 2)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, replace_random_words(text_a, 1, 0)),
        (2, text_b),
        (3, text_b),
        (None, text_a),
    ]
    docs = documents(spark, [*rows, (4, None), (5, None)])
    components_df = jaccard_components(docs)
    expected = [(None, None), (1, 1), (1, 1), (2, 1), (2, 1), (3, 1), (4, 4), (5, 5)]
    assert values(components_df, "doc_id", "component_id") == expected
    deduped_df = deduplicate_by_component(docs, components_df)
    assert (deduped_df.columns, values(deduped_df, "doc_id")) == (
        docs.columns,
        [None, 1, 4, 5],
    )


@pytest.mark.parametrize("operator", [jaccard_components, minhash_components])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).isEmpty()


def test_connected_components_are_complete_when_contracted_across_tasks(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    roots_df = find_connected_components(
        make_dataframe(spark, {"a": "bigint", "b": "bigint"}, edges), links_per_task=60
    )
    expected = least_reachable(range(300), edges)
    assert values(roots_df, "node", "root") == [
        (n, root) for n, root in expected.items() if n != root
    ]


def test_fingerprints_estimate_jaccard_similarity(spark):
    base = generate_text(400, "base")
    pairs = [
        (base, replace_random_words(base, changes, changes))
        for changes in (0, 3, 10, 30, 60, 400)
    ]
    pairs += [(None, ""), (None, "word"), *((text, text) for text in EDGE_CASE_TEXTS)]
    columns = {
        "doc_id": "bigint",
        "text": "string",
        "other": "string",
        "ours": "string",
    }
    pairs_df = make_dataframe(
        spark, columns, [(n, *pair) for n, pair in enumerate(pairs)]
    )
    fingerprints_df = add_fingerprints(
        pairs_df, {"ours": "text", "theirs": "other"}, MinHash(bands=100)
    )
    scored_df = fingerprints_df.withColumn(
        "estimate", estimate_similarity("ours", "theirs")
    )
    for (_, estimate), pair in zip(
        values(scored_df, "doc_id", "estimate"), pairs, strict=True
    ):
        left, right = (build_shingles(text, 5) for text in pair)
        exact = 1 if left == right else len(left & right) / len(left | right)
        assert estimate == pytest.approx(
            exact, abs=4 * (exact * (1 - exact) / 600) ** 0.5
        )
