"""Pivotal sampling is unbiased per document and meets each source's target size."""

from collections import Counter

import numpy as np
import pytest

from cardloom.llm.mixing import MixConfig, mix_documents, plan_mix, pivotal_sample
from tests.llm.brute_force import compute_mix_targets, split_words
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, collect_records, values


def test_pivotal_sample_preserves_probabilities_and_weighted_sum():
    probs = np.array([0.1, 0.5, 0.0, 0.9, 0.3, 1.0, 0.5])
    weights = np.array([9, 1, 4, 30, 7, 2, 1])
    random_draws = np.random.default_rng(0).random((20_000, len(probs)))
    outcomes = np.array([pivotal_sample(probs, weights, row) for row in random_draws])
    assert outcomes.mean(axis=0) == pytest.approx(probs, abs=0.012)
    assert outcomes @ weights == pytest.approx(probs @ weights)
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    # The two non-ASCII names sort differently by code point than by UTF-16 code unit.
    weights = {"hot": 3, "small": 1, "ｚ": 2, "𝔘": 3, None: 1}
    sources = ["hot"] * 200 + ["small"] * 3 + ["ｚ"] * 90 + ["𝔘"] * 20 + [None] * 80
    rows = [
        (n, generate_text(1 + n % 40, n), source) for n, source in enumerate(sources)
    ]
    docs = documents(spark, rows)
    config = MixConfig((3, 1, 2), total=1.5)
    plan = plan_mix(docs, config, fan_in=6).toArrow()

    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_mix_targets(sizes, weights, 1.5, 2)
    for row in collect_records(plan):
        source = sources[row["doc_id"]]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert abs(row["copies"] - targets[source] / sizes[source]) < 1
        sampled_sizes[source] += row["taken"]
    assert all(abs(sampled_sizes[source] - targets[source]) <= 20 for source in sizes)
    assert_same_rows(plan_mix(docs.repartition(7), config, fan_in=6), plan)


def test_mix_handles_edge_case_rows_and_named_weights(spark):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id", "named"), (50, "twice", "named"), (50, "twice", "named")]
    docs = documents(spark, [*rows, (60, "not named", "other"), (61, "", "blank")])
    mixed_df = mix_documents(
        docs, MixConfig({"named": 1, "blank": 1, None: 5}, total=9)
    )
    assert mixed_df.columns == docs.columns
    doc_ids = [doc_id for doc_id, text, _ in rows if split_words(text)] * 2
    assert Counter(values(mixed_df, "doc_id", "copies")) == Counter(
        (n, "extra") for n in doc_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), MixConfig((1,))).isEmpty()
