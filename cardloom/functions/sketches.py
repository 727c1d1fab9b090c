"""Fixed-size sketches that can be merged across tasks and runs."""

from __future__ import annotations

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> str:
    """Return SQL that aggregates a column's non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch supports only a few types and skips empty strings.
    """
    return f"hll_sketch_agg(if({column} is null, null, xxhash64({column})), {_REGISTER_BITS})"
