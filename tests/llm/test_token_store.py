"""Wavelet matrix queries match a plain list of token IDs, including after a file round trip."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from cardloom.llm.encoding import get_tokenizer_path
from cardloom.llm.queries import BYTE_TOKENIZER
from cardloom.llm.token_store import TokenStore
from cardloom.llm.wavelet import WaveletMatrix
from tests.llm.brute_force import serialize_token_ids, encode_text
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import values


@pytest.mark.parametrize(
    ("length", "letters"),
    [(1, 1), (700, 1), (512, 2), (513, 5), (5000, 256), (200_000, 80_000)],
)
def test_access_rank_and_select_match_plain_array(length, letters):
    rng = np.random.default_rng(length)
    ids = 3 * rng.integers(letters, size=length).astype(np.uint32)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(ids).to_bytes())
    positions = rng.integers(length, size=300)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(positions), ids[positions])
    for token in (ids[0], ids[-1], ids.max(), 1):
        occurrences = np.flatnonzero(ids == token)
        ends = np.append(positions, length)
        assert np.array_equal(matrix.occurrences(token), occurrences)
        assert np.array_equal(
            matrix.rank(token, ends), np.searchsorted(occurrences, ends)
        )


def test_store_round_trips_and_searches_token_ids_in_order(spark, inbox):
    rows = [(None, "no id"), *[(-7, "twice")] * 2, *enumerate(EDGE_CASE_TEXTS)]
    rows += [(2**40 + n, generate_text(80, n)) for n in range(60)]
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    TokenStore.write(
        documents(spark, rows), str(inbox), tokenizer_path, shard_text_bytes=2000
    )
    store = TokenStore(spark, str(inbox))
    files = list(inbox.glob("shards/part-*.zstd.parquet"))
    assert len(files) > 12 and {pq.read_metadata(file).num_rows for file in files} == {
        1
    }

    encoded = [[*encode_text(BYTE_TOKENIZER, text), 0] for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    assert values(store.documents(), "start", "doc_id", "n_tokens", "ids") == [
        (start, row[0], len(ids), serialize_token_ids(ids))
        for start, row, ids in zip(starts, rows, encoded)
    ]
    stream = [(token, row[0]) for row, ids in zip(rows, encoded) for token in ids]
    window = [(pos, stream[pos][0]) for pos in range(5, 900)]
    assert values(store.tokens(5, 900), "position", "token") == window
    target = stream[-2][0]
    matches = [
        (pos, doc_id) for pos, (token, doc_id) in enumerate(stream) if token == target
    ]
    assert values(store.occurrences(target), "position", "doc_id") == matches
    assert dict(values(store.counts(target), "doc_id", "count")) == Counter(
        dict(matches).values()
    )


def test_multi_megabyte_shard_preserves_document_boundaries(spark, inbox):
    text = generate_text(100_000, "large")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    store = TokenStore.write(
        documents(spark, [(1, text)] * 9), str(inbox), tokenizer_path
    )
    assert pq.read_table(inbox / "shards").num_rows == 1
    ids = [*encode_text(BYTE_TOKENIZER, text), 0]
    expected = [(index * len(ids), serialize_token_ids(ids)) for index in range(9)]
    assert values(store.documents(), "start", "ids") == expected


def test_empty_input_creates_empty_store(spark, inbox):
    store = TokenStore.write(
        documents(spark, []), str(inbox), get_tokenizer_path(BYTE_TOKENIZER)
    )
    assert store.documents().isEmpty()
