"""An exact similarity self-join for strings within an edit distance of two.

Comparing all strings in a block would be quadratic. Instead, the shorter string of a pair is split
into segments. Two edits affect at most two segments, so for some pair of segments, the substrings
before, between and after them also occur in the other string, at offsets known to within one
character. Hashing those three substrings gives signatures that similar strings are guaranteed to
share, and only strings with a common signature are compared. This is the partition filter from
Li et al., "Pass-Join" (2011), with more segments for larger blocks.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.operators.joins import lookup_join
from cardloom.session import get_shuffle_partitions
from cardloom.sources.scratch import materialize

MAX_EDITS = 2

# A signature covers a third of a string with three segments, and three quarters with eight. More
# segments mean more signatures but fewer false positives, so each 10x in block size adds two.
MIN_SEGMENTS = 3

# Rows with identical text are salted into tiles of about this many rows before being paired.
TILE_SIZE = 1000


def fuzzy_self_join(
    df: DataFrame,
    key: str,
    block: str,
    text: str,
    min_segments: int = MIN_SEGMENTS,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return each block's row pairs within an edit distance of two, as ``a``, ``b``, ``distance``.

    Only distinct strings are compared. The full rows are joined back at the end, where every pair
    produced is an output row. Pairs for a very frequent string are spread across all tasks.
    """
    text_counts = df.groupBy(block, F.col(text).alias("text")).agg(
        F.expr("count(1) as copies")
    )
    blocks = text_counts.groupBy(block).agg(
        F.expr("count(1) texts"), F.expr("sum(copies) members")
    )
    num_segments = f"greatest({min_segments}, int(2 * log10(texts)) - 2) as pieces"
    candidates = lookup_join(text_counts, blocks.filter("members > 1"), block, "inner")
    texts = materialize(
        candidates.selectExpr(block, "text", "copies", num_segments), "texts"
    )
    exact_matches = texts.filter("copies > 1").selectExpr(
        block, "text as text_a", "text as text_b", "copies", "0 as distance"
    )
    num_tiles = f"ceil(copies / {tile})"
    tiled_pairs = (
        _find_similar_text_pairs(_repartition_for_fanout(texts, [block, "text"]), block)
        .unionByName(exact_matches)
        .selectExpr("*", f"explode(sequence(0, {num_tiles} - 1)) as tile")
    )
    records = df.selectExpr(block, f"{text} as text", "struct(*) as row")
    left = records.selectExpr(block, "text as text_a", "row as a")
    right = lookup_join(records, texts, [block, "text"], "inner").selectExpr(
        block,
        "text as text_b",
        f"pmod(xxhash64(row.{key}), {num_tiles}) as tile",
        "row as b",
    )
    tile_keys = [block, "text_b", "tile"]
    return (
        _repartition_for_fanout(
            lookup_join(left, tiled_pairs, [block, "text_a"], "inner"), tile_keys
        )
        .join(right, tile_keys)
        .filter(f"distance > 0 or a.{key} < b.{key}")
        .select("a", "b", "distance")
    )


def _repartition_for_fanout(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Repartition before a fan-out, as Spark would otherwise coalesce the small partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *partition_cols)


def _find_similar_text_pairs(texts: DataFrame, block: str) -> DataFrame:
    """Return each block's pairs of distinct, similar strings, with the ``copies`` of the second."""
    # An edit changes its segment's length by -1, 0 or 1, and the second string is never shorter.
    length_deltas = [pair for pair in product((-1, 0, 1), repeat=2) if sum(pair) >= 0]
    shorter = _generate_signatures(texts.drop("copies"), [(0, 0)]).withColumnRenamed(
        "text", "text_a"
    )
    longer = _generate_signatures(texts, length_deltas).withColumnRenamed(
        "text", "text_b"
    )
    is_ordered = "length(text_a) < length(text_b) or text_a < text_b"
    distance = f"levenshtein(text_a, text_b, {MAX_EDITS}) as distance"
    # Force a sort-merge join: Spark sizes signatures by their small input and might broadcast them.
    return (
        lookup_join(
            longer,
            shorter.hint("merge"),
            ["signature", "size", block],
            "inner",
            where=is_ordered,
        )
        .selectExpr(block, "text_a", "text_b", "copies", distance)
        .filter("distance > 0")
        .distinct()
    )


def _generate_signatures(
    texts: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Generate a signature for each string, segment pair and entry in ``length_deltas``.

    ``size`` is the string's length before the two segments changed by those deltas.
    """

    def segment_start(index: str) -> str:
        return f"int(({index}) * size div pieces)"

    prefix = f"left(text, {segment_start('i')})"
    middle = f"substr(text, {segment_start('i + 1')} + grow_i + 1, {segment_start('j')} - {segment_start('i + 1')})"
    suffix = f"right(text, size - {segment_start('j + 1')})"
    return (
        texts.selectExpr("*", "explode(sequence(0, pieces - 2)) as i")
        .selectExpr("*", "explode(sequence(i + 1, pieces - 1)) as j")
        .selectExpr(
            "*",
            f"inline(array({', '.join(map(str, length_deltas))})) as (grow_i, grow_j)",
        )
        .selectExpr("*", "length(text) - grow_i - grow_j as size")
        .selectExpr("*", f"xxhash64(i, j, {prefix}, {middle}, {suffix}) as signature")
        .drop("pieces", "i", "j", "grow_i", "grow_j")
    )
