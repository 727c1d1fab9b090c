"""Helpers for building small test corpora. All texts are synthetic."""

import random

from tests.support import make_dataframe

# Extra columns whose names collide with the operators' internal or output columns.
COLLIDING_COLUMNS = dict.fromkeys(
    "key size node doc row kept lines version digest length copies verdict component_id".split(),
    "string",
)
DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "source": "string",
    **COLLIDING_COLUMNS,
}
PAGE_SCHEMA = {
    "page_id": "bigint",
    "url": "string",
    "html": "string",
    "text": "string",
    **COLLIDING_COLUMNS,
}


def generate_text(num_words, seed, vocabulary=5000):
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "w" + "".join(chr(97 + int(digit)) for digit in str(n)) for n in word_ids
    )


def replace_random_words(text, num_replacements, seed):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(1, rng.random(), 10**6)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\nthree",
    "one two three",
    "İstanbul ΟΔΟΣ e\u0301 ǅ 漢字\u00a0かな 𝔘\x00\x1f\u2028 don't we'll 'r 2024½",
    "a <|endoftext|>b\n\n<|endoftext|> <|startoftext|>",
    "x" * 5000,
    generate_text(30_000, "very long"),
]


def documents(spark, rows):
    """Build a three-partition DataFrame from ``(id, text[, source])`` rows, adding the colliding columns."""
    extra_columns = dict.fromkeys(COLLIDING_COLUMNS, "extra")
    records = [extra_columns | dict(zip(DOCUMENT_SCHEMA, row)) for row in rows]
    return make_dataframe(spark, DOCUMENT_SCHEMA, records).repartition(3)


def pages(spark, rows):
    return make_dataframe(spark, PAGE_SCHEMA, rows)
