"""Read branch office extracts: semicolon-delimited text files with a header line.

The format has no quoting and column order varies by file, so Spark's CSV reader, which expects
one schema per folder, is unsuitable. Lines are read as text and cast with built-in expressions.
``lines_df`` always has the columns ``line_id``, ``file_name`` and ``line_text``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardloom.functions.text import decode_path, matches_fully
from cardloom.operators.joins import lookup_join
from cardloom.schema import EXTRACT_COLUMNS, HEADER_NAMES
from cardloom.sources.filesystem import Folder, literal_path
from cardloom.sources.scratch import materialize, ensure_readable_paths

# The pattern a non-empty cell must match, by data type. Valid years are 1900 to 9999.
_DATE_PATTERN = "(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}"
CELL_FORMATS = {
    "bigint": "-?[0-9]{1,18}",
    "double": "-?[0-9]{1,13}([.,][0-9]{1,2})?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}

IS_EXTRACT_NAME = "endswith(file_name, '.csv') and not contains(file_name, '/')"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative ``path`` of every file under ``folder``, without opening any of them.

    Hidden and empty files are included. A large file may be uploaded in parts, as
    ``file_name=<name>/part-*``. All parts share the file's ``file_name`` and ``stamp``; the stamp
    changes when the file is uploaded again.
    """
    records = [
        {"path": file.name, "stamp": file.stamp}
        for file in Folder(spark, folder).files()
    ]
    schema = pa.schema({"path": pa.string(), "stamp": pa.int64()})
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema)).filter(
        "path != '_SUCCESS'"
    )
    stamp = F.bit_xor("stamp").over(Window.partitionBy("file_name"))
    return df.withColumn("file_name", _file_name()).withColumn("stamp", stamp)


def read_lines(
    folder: str, files_df: DataFrame, line_sep: str | None = None
) -> DataFrame:
    """Read the files in ``files_df`` that have extract names, numbering lines from 1 per file.

    Lines are delimited by ``line_sep``, or by any standard line ending by default. Large files are
    read in multiple splits. A line's number is its position in its split plus the line counts of
    the preceding splits, which avoids processing a whole file in a single task.
    """
    spark = files_df.sparkSession
    # Only paths are collected; Spark's own file listing keeps them on the driver anyway.
    extracts = files_df.filter(IS_EXTRACT_NAME).select("path").toArrow()
    inbox = Folder(spark, folder)
    paths = ensure_readable_paths(spark, inbox, extracts["path"].to_pylist())
    paths_df = spark.createDataFrame(
        extracts.append_column("source", pa.array(paths, pa.string()))
    )
    reader = spark.read.option("recursiveFileLookup", True)
    raw_df = reader.text(list(map(literal_path, paths)), lineSep=line_sep).selectExpr(
        "_metadata.file_path as uri",
        "_metadata.file_block_start as split",
        "monotonically_increasing_id() as place",
        "value as line_text",
    )
    # Materialize first so both uses below see the same generated IDs, even if tasks are retried.
    lines_df = materialize(raw_df, "office-lines")
    split_window = Window.partitionBy("file_name").orderBy(
        F.length("path"), "path", "split"
    )
    offsets_df = (
        lines_df.groupBy("uri", "split")
        .agg(F.expr("max(place) as last_place"), F.expr("count(1) as lines"))
        .join(paths_df, decode_path(F.col("uri")) == F.col("source"))
        .withColumn("file_name", _file_name())
        .withColumn("shift", F.sum("lines").over(split_window) - F.col("last_place"))
    )
    return lookup_join(
        lines_df, materialize(offsets_df, "splits"), ["uri", "split"], "inner"
    ).selectExpr("place + shift as line_id", "file_name", "line_text")


def describe_files(lines_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row per file with its ``status``, data line count and header column positions.

    The status is ``ignored`` (based on the file name), ``bad_header``, ``empty`` or ``new``.
    ``extra_aggs`` are additional aggregations over each file's lines.
    """
    indices = ", ".join(
        f"array_position(header, '{name}') - 1" for name in HEADER_NAMES.values()
    )
    status_sql = f"""case
        when not ({IS_EXTRACT_NAME}) then 'ignored'
        when size(header) != {len(HEADER_NAMES)} or array_contains(places, -1) then 'bad_header'
        when data_lines = 0 then 'empty'
        else 'new' end"""
    return (
        lines_df.groupBy("file_name")
        .agg(
            F.expr("split(min_by(line_text, line_id), ';') as header"),
            F.expr("min(line_id) as header_id"),
            F.expr("count(1) - 1 as data_lines"),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        )
        .selectExpr("*", f"cast(array({indices}) as array<int>) as places")
        .selectExpr("* except (header)", f"{status_sql} as status")
    )


def parse_lines(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Parse the data lines of the ``new`` files in ``files_df``, the output of ``describe_files``.

    Valid lines have the 20 extract columns and a null ``reason``. Invalid lines have the reason
    ``cell_count``, or ``bad_value`` with the header names of the invalid cells in ``bad_columns``.
    """
    columns = EXTRACT_COLUMNS.items()
    headers_df = files_df.filter("status = 'new'").select(
        "file_name", "header_id", "places"
    )
    parsed_df = (
        lookup_join(lines_df, headers_df, "file_name", "inner")
        .filter("line_id != header_id")
        .selectExpr("*", "split(line_text, ';') as sent")
        .selectExpr(
            "*",
            "size(sent) as cell_count",
            "transform(places, at -> get(sent, at)) as cells",
        )
        .withColumns(
            {name: F.expr(typed_text(_cell(name), dtype)) for name, dtype in columns}
        )
    )
    cols_to_validate = [name for name, dtype in columns if dtype in CELL_FORMATS]
    bad_columns_sql = ", ".join(
        f"if({_cell(name)} != '' and {name} is null, '{HEADER_NAMES[name]}', null)"
        for name in sorted(cols_to_validate, key=HEADER_NAMES.get)
    )
    count_ok = f"cell_count = {len(EXTRACT_COLUMNS)}"
    return parsed_df.selectExpr(
        "*", f"concat_ws(',', {bad_columns_sql}) as faults"
    ).selectExpr(
        "line_id",
        "file_name",
        "line_text",
        "cell_count",
        f"case when not {count_ok} then 'cell_count' when faults != '' then 'bad_value' end reason",
        f"if({count_ok} and faults != '', faults, null) as bad_columns",
        *EXTRACT_COLUMNS,
    )


def typed_text(raw: str, data_type: str) -> str:
    """Return SQL that casts cell text to ``data_type``; empty or malformed values become null."""
    if data_type not in CELL_FORMATS:
        return f"if({raw} = '', null, {raw})"
    text = f"replace({raw}, ',', '.')" if data_type == "double" else raw
    return f"try_cast(if({matches_fully(raw, CELL_FORMATS[data_type])}, {text}, null) as {data_type})"


def _cell(name: str) -> str:
    return f"get(cells, {list(EXTRACT_COLUMNS).index(name)})"


def _file_name() -> Column:
    """Derive the office file name from ``path``, mapping part files to the file they belong to."""
    path = F.col("path")
    partition_value = F.regexp_extract(path, "^file_name=([^/]+)/part-[^/]*$", 1)
    return F.when(partition_value == "", path).otherwise(decode_path(partition_value))
