"""Excel workbooks as a source and a sink, with a header row and declared column types.

A sheet is limited to about a million rows, so a large table is a folder of workbooks. Each is
serialized or parsed by a single task, and Spark converts between cells and typed columns.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from itertools import batched, chain, islice
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardloom.functions.text import matches_fully
from cardloom.operators.joins import lookup_join
from cardloom.schema import WORKBOOK_ROWS
from cardloom.sources import sheet_xml
from cardloom.sources.filesystem import Folder, row_number_offset_sql, literal_path
from cardloom.sources.scratch import materialize

ROWS_PER_WORKBOOK = 500_000
_ROWS_PER_BATCH = 5_000

# Excel stores dates as days since this epoch; they are only correct from March 1900.
_EXCEL_EPOCH = "timestamp_ntz'1899-12-30'"
_ONE_MILLISECOND = "interval '0.001' second"
_MILLISECONDS_PER_DAY = 86_400_000

# Pickle sheet_xml by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sheet_xml)


def read_sheet_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the first sheet of a workbook, or of each workbook in a folder, as raw cells.

    Returns ``sheet`` (the ID of the sheet's first row), ``row_id``, ``date1904`` and ``cells``.
    """
    schema = f"sheet long, row_id long, date1904 boolean, cells {WORKBOOK_ROWS.columns['cells']}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def parse_workbooks(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in chain.from_iterable(batch.to_pylist() for batch in file_batches):
            try:
                workbook = sheet_xml.Workbook(file["content"])
                metadata = {"sheet": file["first_row"], "date1904": workbook.is_1904}
                for batch in batched(
                    enumerate(workbook.rows(), file["first_row"]), _ROWS_PER_BATCH
                ):
                    rows = [
                        metadata | {"row_id": row_id, "cells": cells}
                        for row_id, cells in batch
                    ]
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
            except (
                AttributeError,
                BadZipFile,
                LookupError,
                ParseError,
                zlib.error,
            ) as error:
                raise ValueError("not a readable workbook") from error

    files_df = spark.read.load(literal_path(path), "binaryFile")
    contents_df = files_df.selectExpr(
        "content", f"{row_number_offset_sql()} as first_row"
    )
    return contents_df.mapInArrow(parse_workbooks, schema)


def read_workbooks(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the data rows from ``read_sheet_rows``, cast to ``columns`` (header name to type).

    ``sheet_row`` gives the row order. Missing columns, empty cells and values that cannot be cast
    all become null.
    """
    cells_df = materialize(read_sheet_rows(spark, path), "cells")
    headers_df = (
        cells_df.where("row_id = sheet")
        .selectExpr("sheet", "cells.value as header")
        .distinct()
    )
    decimal_sql = "string(try_cast(cell.value as decimal(38,19)))"
    number_sql = (
        f"coalesce(nullif(rtrim('.', rtrim('0', {decimal_sql})), '0'), cell.value)"
    )
    value_sql = f"case cell.kind when 'error' then null when 'number' then {number_sql} else cell.value end"

    def build_column_sql(name: str, data_type: str) -> str:
        values = "cells.value" if data_type == "double" else "values"
        cell = f"get({values}, int(array_position(header, '{name}')) - 1)"
        return f"{_from_cell_sql(cell, data_type)} as `{name}`"

    data_df = lookup_join(
        cells_df, headers_df, "sheet", "inner", where="row_id != sheet"
    )
    return data_df.selectExpr(
        "*", f"transform(cells, cell -> {value_sql}) as values"
    ).selectExpr(
        "row_id - 1 as sheet_row",
        *(build_column_sql(name, data_type) for name, data_type in columns.items()),
    )


def write_workbooks(
    df: DataFrame, path: str, rows_each: int = ROWS_PER_WORKBOOK
) -> None:
    """Write ``df`` to a new folder as ``part-*.xlsx`` workbooks, each with a header row."""
    header = [f"s{name}" for name in df.columns]

    # Spark has no binary sink, but its text sink passes bytes through and commits tasks safely.
    # It appends a newline to each record, so that byte is declared as the ZIP archive comment.
    def serialize_workbooks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_iter = chain.from_iterable(batch["cells"].to_pylist() for batch in batches)
        for first_row in row_iter:
            sheet = chain([header, first_row], islice(row_iter, rows_each - 1))
            yield pa.RecordBatch.from_pydict(
                {"content": [sheet_xml.serialize_workbook(sheet, b"\n")[:-1]]}
            )

    cells_sql = ", ".join(
        f"coalesce({_to_cell_sql(f'`{name}`', data_type)}, '')"
        for name, data_type in df.dtypes
    )
    workbooks_df = df.selectExpr(f"array({cells_sql}) as cells").mapInArrow(
        serialize_workbooks, "content binary"
    )
    workbooks_df.selectExpr("string(content)").write.option(
        "maxRecordsPerFile", 1
    ).text(path, "none")

    folder = Folder(df.sparkSession, path)
    part_files = [name for name in folder.names() if name.endswith(".txt")]
    non_empty_files = [name for name in part_files if folder.entry(name).size]
    for name in part_files:
        target_name = (
            name.replace(".txt", ".xlsx") if name in non_empty_files else f"_{name}"
        )
        folder.publish(f"{folder.path}/{name}", target_name)
    if not non_empty_files:
        folder.publish_bytes("part-00000.xlsx", sheet_xml.serialize_workbook([header]))


def _to_cell_sql(value: str, data_type: str) -> str:
    """Build SQL to encode a cell, using text for values Excel cannot store exactly as numbers."""
    elapsed = f"(cast({value} as timestamp_ntz) - {_EXCEL_EPOCH})"
    days = f"({elapsed} div {_ONE_MILLISECOND}) / {_MILLISECONDS_PER_DAY}"
    is_supported_date = f"{value} >= date'1900-03-01'"
    type_prefix, encoded_value, is_representable = {
        "bigint": ("n", value, f"{value} between -999999999999999 and 999999999999999"),
        "double": ("n", value, f"abs({value}) < double('infinity')"),
        "date": ("d", days, is_supported_date),
        "timestamp_ntz": (
            "t",
            days,
            f"{is_supported_date} and extract(second from {value}) % 0.001 = 0",
        ),
    }.get(data_type, ("s", value, "true"))
    return f"if({is_representable}, '{type_prefix}' || string({encoded_value}), 's' || string({value}))"


def _from_cell_sql(cell: str, data_type: str) -> str:
    """Build SQL to cast a cell's value to the declared type."""
    if data_type == "string":
        return f"nullif({cell}, '')"
    if data_type == "bigint":
        integer_sql = f"if({matches_fully(cell, '-?[0-9]+([.]0*)?')}, substring_index({cell}, '.', 1), null)"
        return f"try_cast({integer_sql} as bigint)"
    if data_type in ("date", "timestamp_ntz"):
        days = f"(double({cell}) + if(date1904, 1462, 0))"
        timestamp_sql = f"{_EXCEL_EPOCH} + {_ONE_MILLISECOND} * bigint(round({days} * {_MILLISECONDS_PER_DAY}))"
        is_serial_date = (
            f"{matches_fully(cell, '[0-9]+([.][0-9]+)?')} and double({cell}) < 2958466"
        )
        return f"if({is_serial_date}, cast({timestamp_sql} as {data_type}), try_cast({cell} as {data_type}))"
    return f"try_cast({cell} as {data_type})"
