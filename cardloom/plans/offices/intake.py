"""Validate raw office files and parse their lines before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.joins import lookup_join
from cardloom.operators.sequence import compute_ordered_fingerprints
from cardloom.schema import EXTRACT_COLUMNS, EXTRACT_LINES, Table
from cardloom.sources.office_files import describe_files, parse_lines
from cardloom.sources.scratch import materialize
from cardloom.sources.warehouse import Warehouse, open_tables

TYPED_LINES = Table(
    "office_rows", {"line_id": "bigint", "file_name": "string", **EXTRACT_COLUMNS}
)
REJECTED_LINES = Table(
    "quarantined_lines",
    {
        **EXTRACT_LINES.columns,
        "cell_count": "int",
        "reason": "string",
        "bad_columns": "string",
    },
)


def classify_files(lines: DataFrame) -> DataFrame:
    """Return each file's status, with ``repeat`` for a duplicate of a file whose name sorts first.

    Only files that share a cheap, order-independent checksum are compared by ordered fingerprint.
    """
    checksum = F.expr("xxhash64(count(1), bit_xor(xxhash64(line_text)))")
    files = materialize(describe_files(lines, checksum=checksum), "office-files")
    loadable = files.filter("status = 'new'")
    shared_checksums = loadable.groupBy("checksum").count().filter("count > 1")
    candidate_files = lookup_join(loadable, shared_checksums, "checksum", "semi")
    candidate_lines = lookup_join(lines, candidate_files, "file_name", "semi")
    fingerprints = compute_ordered_fingerprints(
        candidate_lines, "file_name", "line_id", "line_text"
    )
    originals = fingerprints.groupBy("fingerprint").agg(
        F.expr("min(file_name) as repeat_of")
    )
    duplicates = lookup_join(
        fingerprints, originals, "fingerprint", "inner", where="file_name != repeat_of"
    )
    return files.join(duplicates, "file_name", "left").selectExpr(
        "file_name",
        "if(repeat_of is null, status, 'repeat') as status",
        "data_lines",
        "repeat_of",
    )


def store_parsed_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Parse all loadable files, store the typed rows and quarantine malformed lines."""
    with warehouse.transaction("parse-office-lines") as txn:
        parsed = parse_lines(lines, materialize(describe_files(lines), "office-files"))
        text_if_rejected = F.expr("if(reason is null, null, line_text)")
        txn.drop(TYPED_LINES)
        txn.drop(REJECTED_LINES)
        txn.distribute(
            parsed.withColumn("line_text", text_if_rejected),
            {TYPED_LINES: "reason is null", REJECTED_LINES: "reason is not null"},
        )


def _parse_archive(spark: SparkSession, location: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    store_parsed_lines(warehouse, open_tables(spark, location).read(EXTRACT_LINES))
    return warehouse


def extract_file_intake(spark: SparkSession, location: str) -> DataFrame:
    """Classify each office file as ``new``, ``empty``, ``repeat``, ``ignored`` or ``bad_header``.

    A loadable file is a top-level ``.csv`` file whose header lists each of the 20 columns exactly
    once. A ``repeat`` has the same lines, in the same order, as the file named in ``repeat_of``.
    """
    return classify_files(open_tables(spark, location).read(EXTRACT_LINES))


def extract_parse_typed(spark: SparkSession, location: str) -> DataFrame:
    """Parse well-formed office file lines into the 20 typed columns, matched by header name.

    Empty cells become null and text is never trimmed. Constraints are checked at load time.
    """
    return _parse_archive(spark, location).read(TYPED_LINES)


def extract_parse_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Return malformed lines with their rejection reason, to send back to the offices.

    The reason is ``cell_count`` for the wrong number of cells, or ``bad_value`` for unparseable
    numbers or dates in the columns listed in ``bad_columns``.
    """
    return _parse_archive(spark, location).read(REJECTED_LINES)
