"""Set-based updates of slowly changing dimensions (SCD).

A database tracks history row by row with an update trigger. Here each key's stored row is unioned
with its incoming row images, and a window derives the versions: the latest becomes the current
row and the rest become history. This works for a single extract or for many at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardloom.operators.picking import last_per_key
from cardloom.schema import Dimension


def project_dimension(
    extract_df: DataFrame, dimension: Dimension, *extra_cols: str
) -> DataFrame:
    """Select ``extra_cols`` and the dimension's key and attributes, dropping null-key rows."""
    columns = (dimension.key, *dimension.attributes)
    projected = extract_df.selectExpr(
        *extra_cols, *(f"{dimension.source(name)} as {name}" for name in columns)
    )
    return projected.filter(f"{dimension.key} is not null")


def get_latest_images(extract_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest row image per key and extract.

    Each image is valid from ``load_dt``, the start of the extract date.
    """
    order_cols = ["trans_date", "trans_id", "row_id"]
    projected = project_dimension(extract_df, dimension, "extract_date", *order_cols)
    latest = last_per_key(projected, [dimension.key, "extract_date"], order_cols)
    with_load_dt = latest.selectExpr(
        "*", "cast(extract_date as timestamp_ntz) as load_dt"
    )
    return with_load_dt.selectExpr("*", "struct(load_dt, trans_date, trans_id) as seen")


def apply_images(
    stored: DataFrame,
    images: DataFrame,
    dimension: Dimension,
    capture_unchanged: bool = False,
) -> DataFrame:
    """Apply ``images`` in chronological order and return all resulting versions of each key.

    The result has the columns of both the current and history tables. A version with an
    ``end_date`` is superseded; the one without is the key's new current row. An image identical to
    the previous version is skipped, unless ``capture_unchanged`` is set to record it as an update.

    Each key has one stored row and one image per extract, so windows stay small even for hot keys.
    """
    key_window = Window.partitionBy(dimension.key).orderBy("load_dt")
    image = F.struct(*dimension.attributes)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    time_cols = "seen", "load_dt", "load_dt as create_dt"
    incoming = images.selectExpr(dimension.key, *dimension.attributes, *time_cols)
    versions = stored.unionByName(incoming, allowMissingColumns=True).withColumns(
        {
            "image": image,
            "old_image": F.lag(image).over(key_window),
            "create_dt": F.first("create_dt").over(key_window),
            "seen": F.last("seen").over(full_window),
        }
    )
    if not capture_unchanged:
        versions = versions.filter("not (image <=> old_image)")
    update_dt = "if(old_image is null, update_dt, load_dt)"
    return versions.withColumn(
        "end_date", F.lead("load_dt").over(key_window)
    ).selectExpr(
        dimension.key,
        *dimension.attributes,
        "create_dt",
        f"{update_dt} as update_dt",
        f"coalesce({update_dt}, create_dt) as start_date",
        "end_date",
        "seen",
    )


def apply_extract(
    stored: DataFrame, extract_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Apply a single extract, like ``apply_images``. ``stored`` must have a ``seen`` column.

    With at most one image per key, the join with the stored rows can reuse the partitioning from
    deduplication. This avoids a second shuffle and sort of the images, and windows over all rows.
    """
    # Card and account numbers share prefixes, so sorting by hash first avoids most key comparisons.
    join_keys = ["_hash", dimension.key]
    hash_col = {"_hash": F.xxhash64(dimension.key)}
    order_cols = ["extract_date", "trans_date", "trans_id", "row_id"]
    image = f"struct({', '.join(dimension.attributes)})"
    projected = project_dimension(extract_df, dimension, *order_cols).withColumns(
        hash_col
    )
    incoming = last_per_key(projected, join_keys, order_cols).selectExpr(
        *join_keys,
        *order_cols,
        f"{image} as new",
        "cast(extract_date as timestamp_ntz) as load_dt",
    )
    existing = stored.withColumns(hash_col).selectExpr(
        *join_keys, f"{image} as old", "create_dt", "update_dt", "seen"
    )
    create_dt = "if(old is null, load_dt, create_dt)"
    update_dt = "if(changes and is_new, load_dt, update_dt)"
    return (
        existing.join(incoming, join_keys, "full")
        .selectExpr("*", "(old != new) is true as changes")
        .selectExpr(
            "*",
            "explode(if(changes, array(false, true), array(old is null))) as is_new",
        )
        .selectExpr(
            dimension.key,
            *(
                f"if(is_new, new.{name}, old.{name}) as {name}"
                for name in dimension.attributes
            ),
            f"{create_dt} as create_dt",
            f"{update_dt} as update_dt",
            f"coalesce({update_dt}, {create_dt}) as start_date",
            "if(changes and not is_new, load_dt, null) as end_date",
            "if(new is null, seen, struct(load_dt, trans_date, trans_id)) as seen",
        )
    )


def apply_late_images(
    stored: DataFrame, images: DataFrame, dimension: Dimension
) -> DataFrame:
    """Apply images that may arrive out of order. ``stored`` must have a ``seen`` column.

    Like ``apply_images``, but skips images older than the last one applied to their key. A newer
    image from the same day overwrites the current row without creating a zero-length history row.
    """
    valid_from = "coalesce(update_dt, create_dt) as held_since"
    watermarks = stored.selectExpr(dimension.key, valid_from, "seen as last_seen")
    is_newer = "(load_dt >= held_since and seen > last_seen) is not false"
    updates = images.join(watermarks, dimension.key, "left").filter(is_newer)
    update_dt = F.expr("if(seen is null, update_dt, nullif(update_dt, create_dt))")
    versions = apply_images(stored, updates, dimension).filter(
        "(start_date < end_date) is not false"
    )
    return versions.withColumn("update_dt", update_dt)


def build_timeline(current: DataFrame, history: DataFrame) -> DataFrame:
    """Union history and current rows with an ``is_current`` flag. Stored dates are not adjusted."""
    return history.selectExpr("*", "false as is_current").unionByName(
        current.selectExpr(
            "* except (create_dt, update_dt)",
            "coalesce(update_dt, create_dt) as start_date",
            "cast(null as timestamp_ntz) as end_date",
            "true as is_current",
        )
    )


def filter_valid_periods(versions: DataFrame) -> DataFrame:
    """Keep versions with a non-empty validity period. Only current rows may be open-ended."""
    has_valid_period = (
        "start_date < end_date or (is_current and start_date is not null)"
    )
    return versions.filter(has_valid_period).drop("is_current")
