"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the table directory. Its result is
materialized as Parquet in the session's checkpoint directory, so losing an executor recomputes
at most the current stage. Extra input columns pass through the first four stages, and empty
input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.llm.encoding import get_tokenizer_path
from cardloom.llm.jaccard_join import jaccard_components
from cardloom.llm.line_dedup import remove_duplicate_lines
from cardloom.llm.mixing import mix_documents
from cardloom.llm.near_copies import deduplicate_by_component
from cardloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from cardloom.llm.quality import filter_quality
from cardloom.llm.queries import MIX, SEQUENCE_TOKENS, WORD_TOKENIZER, read_table
from cardloom.llm.words import SimilarityConfig
from cardloom.session import create_session_builder
from cardloom.sources.filesystem import Folder
from cardloom.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule; null and empty texts count as too short."""
    return filter_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first line of each near-duplicate group, and drop documents that become blank.

    ``n_chars`` is recomputed. Rows with a null text or id pass through unchanged.
    """
    return remove_duplicate_lines(docs).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate group, and deduplicate identical rows.

    Texts without words and rows with a null id are never treated as near-duplicates.
    """
    similarity_config = SimilarityConfig(shingle_words=5, threshold=0.8)
    return deduplicate_by_component(docs, jaccard_components(docs, similarity_config))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    A null source is treated as a separate source, and texts without words are dropped.
    """
    return mix_documents(docs, MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token ``ids`` and its position in a packed sequence.

    Every row is packed, so a document that was sampled twice appears twice. A null text is
    encoded as just the end-of-text token.
    """
    pieces_df = tokenize_and_split(
        docs, get_tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS
    )
    return pack_pieces(pieces_df, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write a corpus's training sequences, failing fast if the output path already exists."""
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or create_session_builder("corpus-pipeline").getOrCreate()
    )
    if Folder(spark, args.output).exists():
        raise FileExistsError(args.output)
    assemble_sequences(run(spark, args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
