"""Tests for fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardloom.llm import line_dedup, linking
from cardloom.llm.arrays import lists_to_binary, argsort_uint64
from cardloom.llm.buckets import assign_tags_to_anchors, shared_entries
from cardloom.llm.edit_distance import (
    are_within_distance,
    edit_distance,
    is_within_distance,
)
from cardloom.llm.line_dedup import (
    FuzzyLineMatcher,
    dedup_lines,
    normalise_lines,
    remove_duplicate_lines,
)
from tests.llm.brute_force import least_reachable, levenshtein
from tests.llm.support import documents, replace_random_words, generate_text
from tests.support import values


def test_edit_distance_matches_reference_levenshtein():
    rng = random.Random(0)
    random_strings = [
        "".join(rng.choices("abé", k=rng.randrange(70))) for _ in range(15)
    ]
    pairs = list(combinations(random_strings, 2))
    pairs += [
        (
            generate_text(25, n),
            replace_random_words(generate_text(25, n), n % 9, n)[n % 4 :],
        )
        for n in range(40)
    ]
    for left, right in [*pairs, ("", ""), ("a" * 90, "a" * 50 + "b" * 9 + "a" * 50)]:
        distance = levenshtein(left, right)
        assert edit_distance(left, right) == distance
        assert is_within_distance(left, right, distance) and not is_within_distance(
            left, right, distance - 1
        )


@pytest.mark.parametrize("stripe", [1, 3, 16])
def test_bounded_edit_distance_is_exact_within_limit(stripe):
    rng = random.Random(stripe)
    for _ in range(150):
        left = right = "".join(rng.choices("ab𝔘", k=rng.randrange(60)))
        for _ in range(rng.randrange(6)):
            position = rng.randrange(60)
            replacement = rng.choice("ab𝔘") * rng.randrange(7)
            right = (
                right[:position] + replacement + right[position + rng.randrange(7) :]
            )
        distance = levenshtein(left, right)
        for limit in range(distance + 4):
            actual = edit_distance(left, right, limit, stripe)
            assert min(actual, limit + 1) == min(distance, limit + 1)


def test_batched_distance_check_matches_scalar_edit_distance():
    rng = random.Random(0)
    lines = [
        "",
        *("".join(rng.choices("ab𝔘\n", k=rng.randrange(140))) for _ in range(40)),
    ]
    lines += [
        replace_random_words(generate_text(60, "base"), n % 20, n)[n % 7 * 9 :]
        for n in range(40)
    ]
    left, right = np.array(list(combinations(range(len(lines)), 2))).T
    distances = np.array(
        [edit_distance(lines[a], lines[b]) for a, b in zip(left, right)]
    )
    for margin in (-9, -1, 0, 1, 30):
        assert set(are_within_distance(lines, left, right, distances + margin)) == {
            margin >= 0
        }


@pytest.mark.parametrize(("blocks", "cells"), [(16, 1), (3, 2), (16, 60)])
def test_search_filters_pairs_by_length_and_hamming_distance(blocks, cells):
    matcher = FuzzyLineMatcher(blocks=blocks)
    rng = np.random.default_rng(0)
    lines = pa.array(
        [
            f"{generate_text(20, 'passage')} {generate_text(1 + n % 25, n)}"
            for n in range(600)
        ]
    )
    cell_ids = np.sort(rng.integers(cells, size=600))
    query_indices = np.arange(0, 600, 2)
    sketches = lists_to_binary(matcher.describe(lines)["sketch"])
    batch = linking.CellBatch(cell_ids, sketches, query_indices, np.arange(600))
    actual = [
        pair for left, right, _ in matcher.search(batch) for pair in zip(left, right)
    ]

    hashes = matcher.fingerprints(lines)[1].view(np.uint32)
    lengths = np.array(list(map(len, normalise_lines(lines))))
    length_mask = 5 * lengths[:, None] >= 4 * lengths
    hamming_mask = np.bitwise_count(hashes[:, None] ^ hashes).mean(axis=2) <= 0.3 * 32
    candidates = np.argwhere(
        length_mask & length_mask.T & hamming_mask & (cell_ids[:, None] == cell_ids)
    )
    assert sorted(actual) == [
        (left, right) for left, right in candidates if left % 2 == 0
    ]


def test_shared_passage_does_not_cause_pairwise_shuffle(spark, monkeypatch):
    pair_counts = []
    original_confirmed = linking.Linker._confirmed

    def spy_confirmed(linker, pairs):
        pair_counts.append(pairs.count())
        return original_confirmed(linker, pairs)

    monkeypatch.setattr(linking.Linker, "_confirmed", spy_confirmed)
    monkeypatch.setattr(linking, "TILE_ITEMS", 40)
    suffixes = [generate_text(24, n) for n in range(60)]
    # Permutations of the same words rank as the best candidates, initially masking the true near-duplicate.
    suffixes += [replace_random_words(suffix, 5, suffix) for suffix in suffixes[:20]]
    suffixes += [
        " ".join(random.Random(suffix).sample(suffix.split(), 24))
        for suffix in suffixes
    ]
    lines = [f"{generate_text(30, 'passage')} {suffix}" for suffix in suffixes]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(lines), 2)
        if is_within_distance(left, right, max(len(left), len(right)) // 5)
    ]
    assert 20 <= len(edges) < len(lines)
    root_ids = set(least_reachable(range(len(lines)), edges).values())
    result_df = remove_duplicate_lines(documents(spark, enumerate(lines)))
    assert values(result_df, "doc_id") == sorted(root_ids)
    assert sum(pair_counts) < len(lines)


def test_linking_input_excludes_blocking_keys_and_exact_duplicates(spark, monkeypatch):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_first_cells = linking._first_cells
    captured = {}

    def spy_first_cells(members):
        files = checkpoint_dir.glob("*/work*/*/*.parquet")
        captured["columns"] = {
            name for file in files for name in pq.read_schema(file).names
        }
        captured["lines"] = {row.node.line for row in members.collect()}
        return original_first_cells(members)

    monkeypatch.setattr(linking, "_first_cells", spy_first_cells)
    texts = [
        f"{generate_text(40, 'copied')}\n{replace_random_words(generate_text(40, 'near'), 1, n)}"
        for n in range(9)
    ]
    assert values(
        remove_duplicate_lines(documents(spark, enumerate(texts))), "doc_id"
    ) == [0]
    assert "sketch" in captured["columns"] and "passages" not in captured["columns"]
    assert captured["lines"] == {1}


def test_lines_sharing_only_a_phrase_are_excluded_from_tiles(spark, monkeypatch):
    original_labelled = linking._labelled
    seen_doc_ids = set()

    def spy_labelled(members, roots):
        seen_doc_ids.update(row.node.doc_id for row in members.collect())
        return original_labelled(members, roots)

    monkeypatch.setattr(linking, "_labelled", spy_labelled)
    lines = [f"{generate_text(5, 'phrase')} {generate_text(25, n)}" for n in range(40)]
    result_df = remove_duplicate_lines(
        documents(spark, enumerate([*lines, f"{lines[7]} more"]))
    )
    assert values(result_df, "doc_id") == list(range(40))
    assert seen_doc_ids == {7, 40}


def test_each_key_is_read_once_from_batched_rows(spark, monkeypatch):
    read_counts = []

    def spy_shared_entries(items, entries_of, entries):
        batches = items.toArrow().to_batches()
        num_keys = sum(len(tags) for batch in batches for _, tags in entries_of(batch))
        read_counts.append((sum(map(len, batches)), num_keys))
        return shared_entries(items, entries_of, entries)

    monkeypatch.setattr(line_dedup, "shared_entries", spy_shared_entries)
    lines = [generate_text(30, n % 70) for n in range(160)]
    result_df = dedup_lines(documents(spark, [(1, "\n".join(lines))]))
    assert values(result_df, "text") == ["\n".join(lines[:70])]
    passages = FuzzyLineMatcher().describe(pa.array(lines))["passages"].flatten()
    assert sum(num_keys for _, num_keys in read_counts) == 16 * len(lines) + len(
        passages
    )
    assert {num_rows for num_rows, _ in read_counts} == {10}


@pytest.mark.parametrize("sizes", [{}, {"at_once": 100, "deal_bits": 2}])
def test_assigns_tags_to_anchors_in_skewed_buckets(spark, sizes):
    def extract_entries(batch):
        yield batch["bucket"].to_numpy(), batch["tag"].to_numpy()

    rng = random.Random(0)
    tags = rng.sample(range(-(2**50), 2**50), 200)
    tags_by_bucket = {
        n: rng.choices(tags, k=rng.choice([1, 2, 3, 16, 50])) for n in range(-60, 0)
    }
    tags_by_bucket |= {0: tags, 1: [5] * 90, 2: [6] * 90 + [7], 3: [9] * 90 + [8]}
    rows = [
        (bucket, tag) for bucket, members in tags_by_bucket.items() for tag in members
    ]
    entries_df = spark.createDataFrame(rows, "bucket long, tag long").repartition(3)
    result_df = assign_tags_to_anchors(
        shared_entries(
            entries_df, extract_entries, len(rows), **sizes
        ).localCheckpoint()
    )
    expected = {
        (min(members), tag)
        for members in tags_by_bucket.values()
        if len(set(members)) > 1
        for tag in members
    }
    assert values(result_df, "bucket", "tag") == sorted(expected)


def test_batched_distance_check_is_exact_for_mixed_lengths():
    rng, lines = random.Random(0), []
    for n in range(300):
        base = generate_text(rng.choice([4, 12, 40, 150, 400]), n, vocabulary=30)
        variant = replace_random_words(base, rng.randrange(len(base.split())), n)
        lines += [base, variant[rng.choice([0, 0, 3, 70]) :]]
    left = np.arange(0, 600, 2)
    right = np.arange(1, 600, 2)
    distances = np.array(
        [edit_distance(lines[a], lines[b]) for a, b in zip(left, right)]
    )
    for margin in (-40, -1, 0, 40):
        assert set(are_within_distance(lines, left, right, distances + margin)) == {
            margin >= 0
        }


def test_argsort_orders_values_differing_only_in_low_bits():
    numbers = np.random.default_rng(0).integers(9, size=500).astype(np.uint64)
    for keys in (numbers[:0], numbers, numbers + np.uint64(2**63), numbers << 60):
        assert np.array_equal(argsort_uint64(keys), np.argsort(keys, kind="stable"))


def test_only_listed_unicode_punctuation_splits_words():
    lines = [f"a{chr(code_point)}b" for code_point in range(0x80, 0x3100)]
    split_lines = [
        line
        for line, text in zip(lines, normalise_lines(pa.array(lines)))
        if text == "a b"
    ]
    punctuation_pattern = "[\xa0\xa1\xab\xb7\xbb\xbf\u2000-\u206f\u3000-\u3002]"
    assert split_lines == [
        line for line in lines if re.search(punctuation_pattern, line)
    ]


def test_edit_distance_exits_early_for_long_lines_with_shared_vocabulary():
    left, right = (generate_text(20_000, seed, vocabulary=500) for seed in (1, 2))
    limit = len(left) // 5
    assert limit < edit_distance(left, right, limit, stripe=1000) <= limit + 1000
    assert not is_within_distance(left, right, limit)


@pytest.mark.parametrize("blocks", [3, 16])
def test_simhash_is_bitwise_majority_of_word_hashes(blocks):
    def get_simhash_bits(lines):
        simhash = FuzzyLineMatcher(blocks=blocks).fingerprints(pa.array(lines))[1]
        return np.unpackbits(simhash.view(np.uint8), axis=1)

    words = [f"word{n}" for n in range(900)]
    sizes = [2, 0, 15, 16, 255, 256, 900, 0]
    majorities = [
        2 * get_simhash_bits(words)[:size].sum(axis=0) > size for size in sizes
    ]
    assert np.array_equal(
        get_simhash_bits([" ".join(words[:size]) for size in sizes]), majorities
    )


@pytest.mark.parametrize(
    ("words", "recall"), [(20, 0.4), (50, 0.85), (100, 0.96), (600, 1)]
)
def test_simhash_block_recall_with_one_word_replaced(words, recall):
    lines = [generate_text(words, n, 10**6) for n in range(400)]
    _, original_hashes = FuzzyLineMatcher().fingerprints(pa.array(lines))
    _, edited_hashes = FuzzyLineMatcher().fingerprints(
        pa.array([replace_random_words(line, 1, line) for line in lines])
    )
    assert (original_hashes == edited_hashes).any(axis=1).mean() >= recall
    assert not (original_hashes[1:] == original_hashes[:-1]).any()


def test_keeps_first_line_of_each_connected_component(spark):
    rng = random.Random(0)
    bases = [generate_text(num_words, num_words) for num_words in (3, 30, 45, 60)]
    pool = [replace_random_words(base, n % 3, n) for base in bases for n in range(25)]
    pool += [" ".join(reversed(base.split())) for base in bases]
    doc_lines = [[rng.choice(pool) for _ in range(5)] for _ in range(40)]

    lines = pa.array([line for row in doc_lines for line in row])
    texts = normalise_lines(lines)
    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if 5 * edit_distance(texts[a], texts[b]) <= max(len(texts[a]), len(texts[b]))
    ]
    root_ids = set(least_reachable(range(len(lines)), edges).values())
    assert len(root_ids) < len(set(texts)) - 20
    expected_lines = [
        [row[n] for n in range(5) if 5 * doc_id + n in root_ids]
        for doc_id, row in enumerate(doc_lines)
    ]
    result_df = dedup_lines(documents(spark, enumerate(map("\n".join, doc_lines))))
    expected = [
        (doc_id, "\n".join(retained), 5, 5 - len(retained))
        for doc_id, retained in enumerate(expected_lines)
    ]
    assert values(result_df, "doc_id", "text", "n_lines", "n_removed") == expected


def test_deduplication_matches_brute_force_edit_similarity(spark):
    lines = []
    for seed, num_words in enumerate([5, 6, 10, 11, 20, 27, 50, 100] * 3):
        for words_per_edit in (20, 10, 5, 4):
            base = generate_text(num_words, f"{seed}/{words_per_edit}")
            lines += [
                base,
                replace_random_words(base, max(num_words // words_per_edit, 1), seed),
            ]
        base = generate_text(num_words, seed).replace("a", "я").split()
        lines += [
            " ".join(base),
            " ".join(word for n, word in enumerate(base) if n % 6 != 2),
        ]

    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(lines), 2)
        if is_within_distance(left, right, max(len(left), len(right)) // 5)
    ]
    assert len(edges) > 80
    root_ids = set(least_reachable(range(len(lines)), edges).values())
    result_df = remove_duplicate_lines(documents(spark, enumerate(lines)))
    assert values(result_df, "doc_id") == sorted(root_ids)


def test_sketch_ends_with_normalised_line_length():
    lines = pa.array(["«École» —  1!", "漢字 𝔘x, y", "a", generate_text(90, 0)])
    lengths = [
        sketch[-1]
        for sketch in FuzzyLineMatcher().describe(lines)["sketch"].to_pylist()
    ]
    assert lengths == list(map(len, normalise_lines(lines)))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(20_000, "long")
    cases = [
        (None, "Hello, world!", "Hello, world!"),
        (1, None, None),
        (2, "", ""),
        *[(3, "Hello, world!\n\n---\nhello WORLD\n", "Hello, world!\n\n---\n")] * 2,
        (
            4,
            "«Hello» — world\r\n---\nÉcole 1\nécole 1.\nécole 2",
            "---\nÉcole 1\nécole 2",
        ),
        (5, long_text, long_text),
        (6, f"{replace_random_words(long_text, 30, 0)}\nrest", "rest"),
    ]
    docs = documents(spark, [row[:2] for row in cases] + [(7, "hello world\n \n")])
    result_df = remove_duplicate_lines(docs)
    assert result_df.columns == docs.columns
    expected = [(doc_id, expected_text, "extra") for doc_id, _, expected_text in cases]
    assert values(result_df, "doc_id", "text", "kept") == expected


def test_text_with_many_lines_is_split_once(spark):
    lines = [f"line{n}" for n in range(30_000)]
    result_df = remove_duplicate_lines(
        documents(spark, [(1, "\n".join([*lines, lines[0]]))])
    )
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    )
    assert values(result_df, "text") == ["\n".join(lines)]


@pytest.mark.parametrize("rows", [[], [(1, "\n")]])
def test_input_without_words_is_unchanged(spark, rows):
    assert values(dedup_lines(documents(spark, rows)), "doc_id", "text") == rows
