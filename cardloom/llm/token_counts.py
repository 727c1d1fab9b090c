"""Compute exact token counts without materializing tokens.

Texts are split into fixed-length chunks, ignoring word boundaries, and a transducer processes all
chunks of a batch in parallel. Each chunk becomes a transition map from entry state to exit state
and token count. These maps compose, so a parallel scan computes the totals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardloom.llm.arrays import counts_to_offsets
from cardloom.llm.encoding import read_tokenizer_definition
from cardloom.llm.tasks import ColumnBatch, map_texts
from cardloom.llm.transducer import Transducer, check_compilable, transducer_for

_CHUNK_CHARS = 128
# A vectorized pass over fewer chunks than this is barely any faster.
_FREE_LANES = 1024
# Transition map entries are keyed by ``chunk * _ENTRIES + state``.
_ENTRIES = 1 << 32


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and the tokenizer's exact ``n_tokens`` per row.

    No BOS or EOS token is added, and a special token in the text counts as one token. Null text is
    treated as empty. Rows with null or duplicate ids are counted too, other columns are ignored,
    and empty input returns no rows. No shuffle is required.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    check_compilable(definition)

    def count_batch(texts: pa.Array) -> ColumnBatch:
        return {"n_tokens": scan_counts(transducer_for(definition), texts.to_pylist())}

    with_sizes = docs.selectExpr(
        "doc_id", "coalesce(octet_length(text), 0L) as n_bytes", "text"
    )
    return map_texts(with_sizes, count_batch, "n_tokens long")


def scan_counts(
    transducer: Transducer, texts: list[str], chunk_size: int = _CHUNK_CHARS
) -> np.ndarray:
    """Return the token count of each text."""
    transducer.make_room()
    prepared, extra_counts = zip(*map(transducer.prepare, texts))
    # Pad each text with at least one space so that the next text begins in the start state.
    chunk_counts = [len(text) // chunk_size + 1 for text in prepared]
    padded = "".join(
        text.ljust(n_chunks * chunk_size)
        for text, n_chunks in zip(prepared, chunk_counts)
    )
    chunks = np.frombuffer(padded.encode("utf-32-le"), "<i4").reshape(-1, chunk_size)
    entries, exits, counts = _build_chunk_transitions(transducer, chunks)
    suffix_sums = _compose_transitions(np.searchsorted(entries, exits), counts)
    text_starts = np.searchsorted(
        entries, counts_to_offsets(chunk_counts) * _ENTRIES + transducer.START
    )
    return np.array(extra_counts) - np.diff(suffix_sums[text_starts])


def _build_chunk_transitions(transducer: Transducer, chunks: np.ndarray) -> np.ndarray:
    """Return three rows: sorted entry keys, their successors in the next chunk, and token counts.

    Each chunk is evaluated from the start state and from every exit state of the previous chunk.
    Different entry states converge quickly, so two passes almost always complete the maps. They do
    not converge in long periodic runs, so spare vector lanes speculatively evaluate each new state
    on later chunks.
    """
    transitions = np.empty((3, 0), np.int64)
    entries = np.arange(len(chunks)) * _ENTRIES + transducer.START

    def find_missing_entries(candidates: np.ndarray) -> np.ndarray:
        candidates = candidates[candidates < len(chunks) * _ENTRIES]
        nearest = transitions[0].take(
            np.searchsorted(transitions[0], candidates), mode="clip"
        )
        return np.unique(candidates[nearest != candidates])

    while len(entries):
        chunk_indices, states = np.divmod(entries, _ENTRIES)
        counts = np.zeros(len(entries), np.int64)
        for code_points in np.ascontiguousarray(chunks[chunk_indices].T):
            states, emitted = transducer.step(states, code_points)
            counts += emitted
        exits = (chunk_indices + 1) * _ENTRIES + states
        transitions = np.hstack([transitions, [entries, exits, counts]])
        transitions = transitions[:, np.argsort(transitions[0], kind="stable")]
        entries = find_missing_entries(exits)
        if 0 < len(entries) < _FREE_LANES // 2:
            lookahead = np.arange(_FREE_LANES // len(entries)) * _ENTRIES
            entries = find_missing_entries(np.add.outer(entries, lookahead).ravel())
    return transitions


def _compose_transitions(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the token count from each entry to the end, using pointer doubling."""
    end = len(counts)
    successors = np.append(successors, end)
    counts = np.append(counts, 0)
    while (successors != end).any():
        successors, counts = successors[successors], counts + counts[successors]
    return counts
