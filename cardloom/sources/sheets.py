"""Parse an extract's worksheet cells into the 20 typed columns using only built-in functions.

``cells_df`` always has the columns ``sheet`` (the sheet ID), ``row_id``, ``date1904`` and
``cells``. Each cell has a ``kind`` (text, number, error or boolean) and a raw ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.operators.joins import lookup_join
from cardloom.schema import EXTRACT_COLUMNS, HEADER_NAMES
from cardloom.sources.office_files import typed_text

# Excel serial dates are only correct from March 1900, and numbers have 15 digits of precision.
_EXCEL_EPOCH = "timestamp_ntz'1899-12-30'"
_DAYS_TO_1904 = 1462
_FIRST_DAY = 61
_DAYS_TO_10000 = 2_958_466
_SECONDS_PER_DAY = 86_400


def describe_sheets(cells_df: DataFrame) -> DataFrame:
    """Return each sheet's column positions and header validation error (``fault``), if any."""
    expected_names = f"array{tuple(HEADER_NAMES.values())}"
    checks = {
        "missing": f"array_except({expected_names}, header)",
        "unknown": f"array_except(filter(header, name -> name != ''), {expected_names})",
        "repeated": f"filter({expected_names}, name -> size(filter(header, cell -> cell = name)) > 1)",
    }
    error_exprs = (
        f"'{check} columns: ' || nullif(concat_ws(', ', {checks[check]}), '')"
        for check in checks
    )
    header_aggs = "min_by(cells.value, row_id) as header", "min(row_id) as header_id"
    headers_df = cells_df.groupBy("sheet").agg(*map(F.expr, header_aggs))
    return headers_df.selectExpr(
        "sheet",
        "header_id",
        f"transform({expected_names}, name -> int(array_position(header, name)) - 1) as places",
        f"nullif(concat_ws('; ', {', '.join(error_exprs)}), '') as fault",
    )


def parse_sheets(cells_df: DataFrame, sheets_df: DataFrame) -> DataFrame:
    """Parse the data rows of valid sheets into ``sheet``, ``row_id`` and the extract columns.

    Rows that are empty in every named column are skipped. Empty or unparseable cells become null.
    """
    layouts_df = sheets_df.filter("fault is null").select(
        "sheet", "header_id", "places"
    )
    cell_columns = {name: f"_{name}_cell" for name in EXTRACT_COLUMNS}
    cell_exprs = (
        f"get(cells, places[{i}]) as {cell}"
        for i, cell in enumerate(cell_columns.values())
    )
    cast_exprs = (
        f"{_build_cell_cast_sql(cell_columns[name], data_type)} as {name}"
        for name, data_type in EXTRACT_COLUMNS.items()
    )
    return (
        lookup_join(cells_df, layouts_df, "sheet", "inner", where="row_id != header_id")
        .filter("exists(places, place -> get(cells, place).value != '')")
        .selectExpr("sheet", "row_id", "date1904", *cell_exprs)
        .selectExpr("sheet", "row_id", *cast_exprs)
    )


def _build_cell_cast_sql(cell: str, data_type: str) -> str:
    text_sql, number_sql = (
        build_sql(f"{cell}.value", data_type)
        for build_sql in (typed_text, _build_number_cast_sql)
    )
    return f"case {cell}.kind when 'text' then {text_sql} when 'number' then {number_sql} end"


def _build_number_cast_sql(numeral: str, data_type: str) -> str:
    as_double = f"try_cast({numeral} as double)"
    if data_type == "double":
        return as_double
    if data_type in ("date", "timestamp_ntz"):
        days = f"try_cast({numeral} as decimal(29,22)) + if(date1904, {_DAYS_TO_1904}BD, 0BD)"
        seconds = f"bigint(round(({days}) * {_SECONDS_PER_DAY}))"
        min_seconds = _FIRST_DAY * _SECONDS_PER_DAY
        max_seconds = _DAYS_TO_10000 * _SECONDS_PER_DAY - 1
        as_datetime = (
            f"cast({_EXCEL_EPOCH} + interval '1' second * {seconds} as {data_type})"
        )
        return f"if({seconds} between {min_seconds} and {max_seconds}, {as_datetime}, null)"
    as_decimal = f"try_cast({numeral} as decimal(38,23))"
    as_bigint = f"bigint({as_decimal})"
    return f"if({as_bigint} = {as_decimal} and {as_bigint} = {as_double}, cast({as_bigint} as {data_type}), null)"
