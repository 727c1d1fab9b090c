"""String normalization, formatting and validation helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns, keeping whitespace-only values."""
    return df.selectExpr(
        *(
            (
                f"if({name} = '', null, {name}) as {name}"
                if data_type == "string"
                else name
            )
            for name, data_type in df.dtypes
        )
    )


def build_full_name() -> Column:
    """Concatenate last name, first name and patronymic, skipping nulls; null if all are null."""
    name_columns = "last_name, first_name, patronymic"
    return F.expr(
        f"if(coalesce({name_columns}) is null, null, concat_ws(' ', {name_columns}))"
    )


def concat_attributes(columns: Iterable[str]) -> Column:
    """Concatenate attribute values with ``|``, so versions of any dimension fit in one column."""
    value_exprs = ", ".join(
        f"coalesce(cast({column} as string), '')" for column in columns
    )
    return F.expr(f"concat_ws('|', {value_exprs})")


def any_longer_than(max_length: int, *columns: str) -> str:
    """Return a SQL predicate that checks whether any column exceeds ``max_length`` characters.

    The result is never null. Counting characters is slower, so a byte-length check rules out
    most rows first.
    """

    def greatest_length(length_func: str) -> str:
        return f"greatest({', '.join(f'{length_func}({column})' for column in columns)}, 0)"

    return f"({greatest_length('octet_length')} > {max_length} and {greatest_length('length')} > {max_length})"


def matches_fully(column: str, pattern: str) -> str:
    """Return SQL for a full regex match. Avoids ``$``, which would accept a trailing newline."""
    return rf"{column} rlike r'\A(?:{pattern})\z'"


def decode_path(path: Column) -> Column:
    """Percent-decode a file path, treating ``+`` as a literal rather than a space."""
    return F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def normalize_digits(column: str) -> Column:
    """Strip non-digits and leading zeros from a passport or phone number."""
    return F.expr(f"trim(leading '0' from regexp_replace({column}, '[^0-9]', ''))")
