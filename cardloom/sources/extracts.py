"""Read and write transaction extract files.

An extract is a Parquet file or an Excel workbook with any name. A large extract may instead be a
folder of ``part-*`` files, moved into place once it is complete. Both formats accept ``date``,
the source system's column name, for the transaction timestamp.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import decode_path, empty_text_to_null
from cardloom.schema import EXTRACT_COLUMNS, FACTS, HEADER_NAMES, LANDING, RECEIVED
from cardloom.sources.filesystem import (
    FileEntry,
    Folder,
    row_number_offset_sql,
    literal_path,
)
from cardloom.sources.scratch import materialize, ensure_readable_paths
from cardloom.sources.sheets import describe_sheets, parse_sheets
from cardloom.sources.tables import Tables
from cardloom.sources.workbooks import read_sheet_rows, write_workbooks

# Supported file name date formats: regex -> (Python format, Spark format).
_FILE_NAME_DATE_FORMATS = {
    "[0-9]{4}-[0-9]{2}-[0-9]{2}": ("%Y-%m-%d", "yyyy-MM-dd"),
    "(?<![0-9])[0-9]{4}20[0-9]{2}(?![0-9])": ("%d%m%Y", "ddMMyyyy"),
}
# Errors caused by file content. Other errors may be transient, so they must not reject the file.
_CONTENT_ERROR_PATTERN = re.compile(
    "not a Parquet file|UNABLE_TO_INFER_SCHEMA|DATA_TYPE_MISMATCH|DATATYPE_MISMATCH"
    "|COLUMN_ALREADY_EXISTS|PARQUET_TYPE_ILLEGAL|ParquetDecodingException|can not read class"
    "|not a readable workbook"
)


class InvalidExtractError(ValueError):
    """Raised when an entire file cannot be loaded; the message gives the reason."""


@dataclass(frozen=True)
class Extract:
    """A single extract. Its rows include the ingestion columns, with empty strings as null."""

    name: str
    day: date
    rows: DataFrame
    delivery_id: int = 0

    def fingerprint(self) -> str:
        """Return a fingerprint that identifies the extract by its name, rows and row order."""
        inputs = ", ".join(
            f"{name}, {name} is null" for name in ("row_id", *EXTRACT_COLUMNS)
        )
        with _translate_content_errors():
            checksum = self.rows.selectExpr(
                f"sum(cast(xxhash64({inputs}) as decimal(20)))"
            ).first()[0]
        return f"{self.name}/{checksum}"


def format_extract_name(day: date | str) -> str:
    return f"extract_{day}.parquet"


def is_extract_name(name: str) -> bool:
    return name.lower().endswith((".parquet", ".xlsx"))


def parse_file_date(file_name: str) -> date | None:
    """Parse the date in a file name, or return None if it has no valid date."""
    for pattern, (date_format, _) in _FILE_NAME_DATE_FORMATS.items():
        if match := re.search(pattern, file_name):
            with suppress(ValueError):
                return datetime.strptime(match.group(), date_format).date()
    return None


def parse_file_date_column(file_name: Column) -> Column:
    """Parse dates from a column of file names; the Spark equivalent of ``parse_file_date``."""
    parsed_dates = (
        F.try_to_date(F.regexp_substr(file_name, F.lit(pattern)), date_format)
        for pattern, (_, date_format) in _FILE_NAME_DATE_FORMATS.items()
    )
    return F.coalesce(*parsed_dates)


def stat_file(spark: SparkSession, path: str) -> tuple[Folder, FileEntry]:
    """Return a file's parent folder and its current metadata."""
    parent, _, name = Folder(spark, path).path.rpartition("/")
    folder = Folder(spark, f"{parent}/")
    return folder, folder.entry(name)


def read_extract(spark: SparkSession, path: str, day: date | None = None) -> Extract:
    """Read an extract with the declared schema, as Excel for ``.xlsx`` and Parquet otherwise.

    The business date is the first available of ``day``, the date in the file name, the most
    frequent transaction date and the file's modification date. Raises ``InvalidExtractError``
    if the file is unreadable or is missing a column.
    """
    folder, file = stat_file(spark, path)
    read = _read_workbook if file.name.lower().endswith(".xlsx") else _read_parquet
    with _translate_content_errors():
        df = read(spark, ensure_readable_paths(spark, folder, [file.name])[0])
        mode_date = F.mode(F.to_date("trans_date"), deterministic=True)
        day = (
            day
            or parse_file_date(file.name)
            or df.agg(mode_date).first()[0]
            or file.modified.date()
        )
    return Extract(file.name, day, _normalize_extract_rows(df, F.lit(day)), file.stamp)


def write_extract_workbooks(extract: Extract, folder: str) -> str:
    """Write an extract as Excel workbooks that ``read_extract`` can read, and return the path."""
    path = f"{folder}/extract_{extract.day}.xlsx"
    write_workbooks(
        extract.rows.select(*HEADER_NAMES).toDF(*HEADER_NAMES.values()), path
    )
    return path


def stream_extracts(
    spark: SparkSession, folder: str, columns: Collection[str] = tuple(EXTRACT_COLUMNS)
) -> DataFrame:
    """Stream Parquet extracts from ``folder``, selecting the ingestion columns and ``columns``.

    If the file name has no date, the extract date falls back to the file's modification date.
    """
    reader = spark.readStream.schema(
        f"row_id bigint, date timestamp_ntz, {LANDING.ddl}"
    )
    df = reader.parquet(f"{literal_path(folder)}/*.parquet").withColumns(
        {
            "row_id": _resolve_row_id(F.col("row_id")),
            "trans_date": F.coalesce("trans_date", "date"),
        }
    )
    day = F.coalesce(
        parse_file_date_column(_source_file_name()),
        F.to_date("_metadata.file_modification_time"),
    )
    return _normalize_extract_rows(df, day).drop(
        *(name for name in EXTRACT_COLUMNS if name not in columns)
    )


def stream_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream fact rows from the Parquet files that arrive in ``folder``."""
    return spark.readStream.schema(FACTS.ddl).parquet(
        f"{literal_path(folder)}/*.parquet"
    )


def read_archive(tables: Tables) -> DataFrame:
    """Read all archived extracts as one DataFrame, converting empty strings to null."""
    return empty_text_to_null(tables.read(RECEIVED))


def list_archived_extracts(archive: DataFrame) -> list[Extract]:
    """Return the archived extracts in date order, collecting only their dates to the driver."""
    days = sorted(
        row.extract_date for row in archive.select("extract_date").distinct().collect()
    )
    return [
        Extract(
            format_extract_name(day),
            day,
            archive.filter(f"extract_date = date'{day}'"),
            index,
        )
        for index, day in enumerate(days)
    ]


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(literal_path(path))
    file_cols = {name.lower() for name in df.columns}
    col_map = {
        name: name if name in file_cols else HEADER_NAMES[name]
        for name in EXTRACT_COLUMNS
    }
    if missing_cols := [name for name in col_map.values() if name not in file_cols]:
        raise InvalidExtractError(f"missing columns: {', '.join(missing_cols)}")
    row_id = _resolve_row_id(
        F.expr("try_cast(row_id as bigint)" if "row_id" in file_cols else "null")
    )
    typed_cols = (
        F.col(col_map[name]).try_cast(dtype) for name, dtype in EXTRACT_COLUMNS.items()
    )
    return df.select(row_id, *typed_cols).toDF("row_id", *EXTRACT_COLUMNS)


def _read_workbook(spark: SparkSession, path: str) -> DataFrame:
    cells_df = materialize(read_sheet_rows(spark, path), "cells")
    sheets_df = materialize(describe_sheets(cells_df), "headers")
    if error := sheets_df.selectExpr(
        "if(count(1) = 0, 'no header', min(fault))"
    ).first()[0]:
        raise InvalidExtractError(error)
    return parse_sheets(cells_df, sheets_df)


@contextmanager
def _translate_content_errors() -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := _CONTENT_ERROR_PATTERN.search(str(error)):
            raise InvalidExtractError(f"unreadable: {match.group()}") from error
        raise


def _resolve_row_id(source_row_id: Column) -> Column:
    """Return the source row ID if present, falling back to the row's position in the file."""
    return F.coalesce(
        source_row_id, F.expr(f"{row_number_offset_sql()} + _metadata.row_index")
    )


def _normalize_extract_rows(df: DataFrame, day: Column) -> DataFrame:
    return empty_text_to_null(
        df.select("row_id", day.alias("extract_date"), *EXTRACT_COLUMNS)
    )


def _source_file_name() -> Column:
    """Return the input file's name, or the parent folder's name for a part file."""
    folder_sql = (
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    name_sql = f"if(startswith(_metadata.file_name, 'part-'), {folder_sql}, _metadata.file_name)"
    return decode_path(F.expr(name_sql))
