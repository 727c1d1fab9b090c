"""Validate a table's declared row-level constraints, which Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import any_longer_than
from cardloom.schema import MAX_TEXT_LENGTH, Table


class RowChecks:
    """Row-level checks for required values and maximum text length."""

    def __init__(
        self, table: Table, required: Sequence[str], length_limited: Sequence[str] = ()
    ):
        self._faults = {(name, "missing"): is_missing(table, name) for name in required}
        # A single length check per row keeps the generated code small enough to compile.
        self._any_fault = " or ".join(self._faults.values())
        if length_limited:
            self._any_fault += (
                f" or {any_longer_than(MAX_TEXT_LENGTH, *length_limited)}"
            )
        for name in length_limited:
            self._faults[name, "too_long"] = any_longer_than(MAX_TEXT_LENGTH, name)

    @classmethod
    def declared(cls, table: Table) -> RowChecks:
        return cls(table, table.required, table.text_columns)

    def passed(self) -> Column:
        return F.expr(f"not ({self._any_fault})")

    def violations(self) -> Column:
        """Return an array of (column_name, violation) structs, or null for a valid row."""
        violation_exprs = ", ".join(
            f"if({condition}, {_violation_struct(column, violation_type)}, null)"
            for (column, violation_type), condition in self._faults.items()
        )
        return F.when(
            ~self.passed(), F.expr(f"array_compact(array({violation_exprs}))")
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into valid and invalid rows, adding ``violations`` to the invalid ones.

        Invalid rows are rebalanced to avoid writing one small file per task.
        """
        is_valid = self.passed()
        invalid_df = df.filter(~is_valid).hint("rebalance")
        return df.filter(is_valid), invalid_df.withColumn(
            "violations", self.violations()
        )


def single_violation(column: str, violation_type: str) -> Column:
    """Build the ``violations`` array for a row rejected for a single reason."""
    return F.expr(f"array({_violation_struct(column, violation_type)})")


def _violation_struct(column: str, violation_type: str) -> str:
    return f"struct('{column}' as column_name, '{violation_type}' as violation)"


def is_missing(table: Table, column: str) -> str:
    """Return a SQL predicate that is true when the column is null or an empty string."""
    return (
        f"coalesce({column}, '') = ''"
        if column in table.text_columns
        else f"{column} is null"
    )
