"""Token IDs and counts match the tokenizers library for arbitrary text."""

import json
import random

import pyarrow as pa
import pytest

from cardloom.llm import transducer
from cardloom.llm.encoding import Encoder, read_tokenizer_definition, get_tokenizer_path
from cardloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from cardloom.llm.token_counts import count_tokens, scan_counts
from tests.llm.brute_force import library_tokenizer, encode_text
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import values

_TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000'''.,!?<|>-aAeEsStrvlmd019²½İßΣǅé\u0301\u0323漢𝔘😀",
    *("  ", "\n\n", "'re", "'ll", "the", "ing", "ᄀ", "ᅡ"),
    *("</w>", "<|endoftext|>", "<|startoftext|>"),
]


@pytest.fixture(scope="module")
def tricky():
    """Synthetic texts: edge-case characters, random code points, joined tokens and repeats."""
    rng = random.Random(1)
    tokens = sorted(token for token in library_tokenizer(WORD_TOKENIZER).get_vocab())
    subwords = [token.removesuffix("</w>") for token in tokens if token.isascii()]
    chars = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x20000))
    ]
    pools = [_TEXT_FRAGMENTS] * 3000 + [subwords] * 1000 + [chars] * 300
    texts = ["".join(rng.choices(pool, k=rng.randrange(12))) for pool in pools]
    runs = [
        prefix + unit * 701
        for prefix in ("", "b")
        for unit in ("a", "ha", "!", " ", "😀")
    ]
    return texts + runs


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(tricky, name):
    small_cache_encoder = Encoder(
        read_tokenizer_definition(get_tokenizer_path(name)), memory_bytes=30_000
    )
    for texts in (tricky[:2000], tricky, [""]):
        ids, offsets = small_cache_encoder.encode(pa.array(texts), end_id=7)
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [[*encode_text(name, text), 7] for text in texts]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(read_tokenizer_definition(get_tokenizer_path(BYTE_TOKENIZER)))
    config["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = Encoder(json.dumps(config)).encode(pa.array(["one, two\nthree"]), end_id=0)
    assert ids.tolist() == [*encode_text(BYTE_TOKENIZER, " one, two\nthree"), 0]


@pytest.mark.parametrize("width", [3, 128])
def test_token_counts_are_exact_for_any_chunk_width(tricky, width, monkeypatch):
    monkeypatch.setattr(transducer, "_MAX_STATES", 10)
    state_machine = transducer.transducer_for(
        read_tokenizer_definition(get_tokenizer_path(WORD_TOKENIZER))
    )
    expected = [len(encode_text(WORD_TOKENIZER, text)) for text in tricky]
    assert scan_counts(state_machine, tricky, width).tolist() == expected


@pytest.mark.parametrize(
    "rows", [[(None, "no id"), (0, None), *enumerate(EDGE_CASE_TEXTS)], []]
)
def test_counts_tokens_for_every_row(spark, rows):
    counts_df = count_tokens(documents(spark, rows), get_tokenizer_path(WORD_TOKENIZER))
    assert values(counts_df, "doc_id", "n_bytes", "n_tokens") == [
        (doc_id, len((text or "").encode()), len(encode_text(WORD_TOKENIZER, text)))
        for doc_id, text in rows
    ]


def test_uncompilable_tokenizer_fails_fast(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(documents(spark, []), get_tokenizer_path(BYTE_TOKENIZER))
