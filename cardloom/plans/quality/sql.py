"""DuckDB reference queries for the data quality jobs, with exact results for approximate jobs."""

from __future__ import annotations

from cardloom.plans.sql import FEED, union_all
from cardloom.schema import DIMENSIONS, EXTRACT_COLUMNS, LANDING, STAR_TABLES

_DIMENSION_KEYS = {dimension.current.name: dimension.key for dimension in DIMENSIONS}

CHECK_NOT_NULL_SQL = union_all(f"""
    select extract_date, '{name}' as column_name, count(*) as total_rows,
        count(*) - count({name}) as null_rows,
        count(*) filter (cast({name} as varchar) = '') as empty_rows,
        null_rows = 0 and empty_rows = 0 as passed
    from src_increment group by extract_date""" for name in LANDING.required)

CHECK_STORED_NULLS_SQL = union_all(f"""
    select '{table.name}' as table_name, '{name}' as column_name,
        {name in table.required} as is_required,
        count(*) - count(nullif(cast({name} as varchar), '')) as missing_rows,
        count(*) as total_rows, not is_required or missing_rows = 0 as passed
    from {table.name}""" for table in STAR_TABLES for name in table.columns)


def _build_duplicate_keys_sql(
    table: str, key: str, date_expr: str = "cast(null as date)", projection: str = "*"
) -> str:
    return f"""
    select '{table}' as table_name, {date_expr} as extract_date, cast({key} as varchar) as key_value,
        cast(sum(copies) as bigint) as occurrences, count(*) as variants
    from (select {projection}, count(*) as copies from {table} group by all)
    where {key} is not null
    group by all having occurrences > 1"""


CHECK_UNIQUE_KEYS_SQL = union_all(
    [
        _build_duplicate_keys_sql(
            "src_increment", "trans_id", "extract_date", "* exclude (row_id)"
        ),
        _build_duplicate_keys_sql("fact_transactions", "trans_id"),
        *(
            _build_duplicate_keys_sql(table, key)
            for table, key in _DIMENSION_KEYS.items()
        ),
    ]
)

CHECK_FOREIGN_KEYS_SQL = union_all(f"""
    select '{table.name}' as child_table, '{column}' as child_column, '{parent}' as parent_table,
        count(held) as checked_rows, count(orphan) as orphan_rows,
        count(distinct orphan) as orphan_keys, min(orphan) as first_orphan
    from (
        select c.{column} as held,
            if(c.{column} in (select {_DIMENSION_KEYS[parent]} from {parent}), null, c.{column}) as orphan
        from {table.name} c
    )""" for table in STAR_TABLES for column, parent in table.references.items())

CHECK_TEXT_LENGTH_SQL = union_all(
    f"""
    select '{table.name}' as table_name, '{name}' as column_name,
        cast(max(length({name})) as integer) as max_chars,
        count(*) filter (length({name}) > 255) as over_chars,
        count(*) filter (strlen({name}) > 255) as over_bytes
    from {table.name}"""
    for table in (LANDING, *STAR_TABLES)
    for name in table.text_columns
)

_CONSTRAINT_VIOLATIONS = union_all(
    f"""select row_id, extract_date, '{name}' as column_name, '{violation}' as violation
    from feed where {predicate.format(name)}"""
    for violation, predicate, columns in (
        ("missing", "{} is null", LANDING.required),
        ("too_long", "length({}) > 255", LANDING.text_columns),
    )
    for name in columns
)
FEED_QUARANTINE_SQL = f"""
with {FEED}, faults as ({_CONSTRAINT_VIOLATIONS})
select * from faults
union all
select row_id, extract_date, 'trans_id', 'duplicate_key'
from feed anti join faults using (row_id)
qualify row_number() over (partition by extract_date, trans_id order by row_id) > 1"""

FEED_ATTRIBUTE_CONFLICTS_SQL = f"with {FEED}\n" + union_all(f"""
    select extract_date, '{dimension.name}' as dimension,
        {dimension.source(dimension.key)} as dim_key, count(*) as feed_rows,
        count(distinct row({", ".join(map(dimension.source, dimension.attributes))})) as variants,
        concat_ws(',', {", ".join(
            f"if(count(distinct [{dimension.source(name)}]) > 1, '{name}', null)"
            for name in dimension.attributes
        )}) as differing
    from feed where dim_key is not null
    group by extract_date, dim_key having variants > 1""" for dimension in DIMENSIONS)

EXACT_FEED_PROFILE_SQL = f"with {FEED}\n" + union_all(
    f"""select extract_date, '{name}' as column_name, count({name}) as filled_rows,
        count(distinct {name}) as distinct_values
    from feed group by extract_date""" for name in EXTRACT_COLUMNS
)

EXACT_KEY_COUNTS_SQL = f"with {FEED}\n" + union_all(
    f"""select '{name}' as column_name, {name} as key_value, count(*) as true_rows,
        (select count({name}) from feed) as filled_rows
    from feed where {name} is not null group by {name}"""
    for name in ("card", "client", "terminal")
)
