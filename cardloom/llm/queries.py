"""Queries that run each operator with its production settings on the full tables in a folder.

The folder contains ``documents.parquet`` (``doc_id``, ``text``, ``source``) and ``pages.parquet``
(``page_id``, ``url``, ``html``). Tokenizers are read from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.llm.encoding import get_tokenizer_path
from cardloom.llm.html_extraction import extract_main_text, train_block_tree
from cardloom.llm.jaccard_join import jaccard_components
from cardloom.llm.labelled_pages import generate_labelled_pages
from cardloom.llm.line_dedup import dedup_lines
from cardloom.llm.minhash import minhash_components
from cardloom.llm.mixing import MixConfig, plan_mix
from cardloom.llm.packing import tokenize_and_split, pack_pieces
from cardloom.llm.quality import evaluate_quality
from cardloom.llm.token_counts import count_tokens
from cardloom.llm.token_store import TokenStore
from cardloom.llm.url_filter import apply_url_rules
from cardloom.llm.words import SimilarityConfig
from cardloom.sources.filesystem import literal_path
from cardloom.sources.scratch import new_scratch_path

MIX = MixConfig(weights=(3, 1, 2), total=1.5, max_repeats=2)
SEQUENCE_TOKENS = 2048
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
URL_RULES = """
    values ('allow', 'com', '/'),
           ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'),
           ('block', 'net', '/fr/')
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{folder}/{name}.parquet"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the mix."""
    return plan_mix(read_table(spark, folder, "documents"), MIX)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    rules = spark.sql(URL_RULES).toDF("verdict", "host", "path")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document piece a position in the training sequences."""
    docs = read_table(spark, folder, "documents")
    pieces = tokenize_and_split(
        docs, get_tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS
    )
    return pack_pieces(_with_checksum(pieces), SEQUENCE_TOKENS)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write a token store to a scratch folder, then read back and checksum each document's ids."""
    docs = read_table(spark, folder, "documents")
    path = new_scratch_path(spark, "tokens")
    return _with_checksum(
        TokenStore.write(docs, path, get_tokenizer_path(BYTE_TOKENIZER)).documents()
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, folder, "documents")
    return jaccard_components(docs, SimilarityConfig(shingle_words=4, threshold=0.85))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    tree = train_block_tree(generate_labelled_pages(spark))
    texts = extract_main_text(read_table(spark, folder, "pages"), tree)
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def minhash_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using MinHash LSH banding."""
    return minhash_components(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, a too-short-or-repetitive flag, and whether it is kept."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(
        read_table(spark, folder, "documents"), figures=metric_names
    )
    base_failed = "n_words < 20 or 100 * n_repeat_words > 30 * n_words as base_failed"
    return evaluated.selectExpr("doc_id", *metric_names, base_failed, "kept")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens and flag documents longer than a training sequence."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), get_tokenizer_path(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
