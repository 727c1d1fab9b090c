"""Brute-force reference implementations of the operators, for small inputs."""

import re
import struct
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from cardloom.llm.encoding import get_tokenizer_path


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text, shingle_size):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def least_reachable(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def build_shingle_sets(texts, shingle_size):
    return {
        key: frozenset(map(" ".join, build_shingles(text, shingle_size)))
        for key, text in texts.items()
    }


def find_jaccard_edges(shingle_sets, threshold_pct):
    def meets_threshold(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    return [
        pair
        for pair in combinations(sorted(shingle_sets), 2)
        if meets_threshold(*map(shingle_sets.get, pair))
    ]


def find_jaccard_components(texts, shingle_size, threshold_pct):
    """Compare all pairs of ``texts``, keyed by id, and return ``(doc_id, n_shingles, component_id)`` rows."""
    shingle_sets = build_shingle_sets(texts, shingle_size)
    roots = least_reachable(
        shingle_sets, find_jaccard_edges(shingle_sets, threshold_pct)
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    )


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def compute_quality_metrics(text):
    """Count words, code points in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeat_starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(8)}),
    )


def compute_mix_targets(sizes, weights, budget_ratio, max_repeats):
    """Allocate the budget by weight, cap sources at their limits and redistribute the excess."""
    targets, budget = {}, budget_ratio * sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_limit = [
            source
            for source in uncapped
            if scale * weights[source] > max_repeats * sizes[source]
        ]
        if not over_limit:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: max_repeats * sizes[source] for source in over_limit}
    return targets


def evaluate_url_rules(url, rules):
    """Return ``(host, path, rule, verdict)`` given ``(verdict, host suffix, path prefix)`` rules."""
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    host, path = (
        host.encode().lower().decode(),
        re.split("[?#]", after_scheme[len(host) :])[0],
    )
    matching_rules = [
        (
            len(suffix + prefix),
            verdict == "block",
            len(suffix),
            suffix + prefix,
            verdict,
        )
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_text(name, text):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def validate_and_count_sequences(pieces, capacity):
    """Assert that no sequence has a gap, overlap or overflow, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)
