"""DuckDB SQL equivalents of the loading jobs."""

from __future__ import annotations

from cardloom.plans.fraud.sql import build_hits_ctes
from cardloom.plans.sql import (
    FACT_PROJECTION,
    DECIMAL_AMOUNT,
    FACT_COLUMNS,
    FEED,
    FULL_NAME,
    IS_FIRST_DELIVERY,
    union_all,
)
from cardloom.schema import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    HEADER_NAMES,
    LANDING,
    STAR_TABLES,
    TERMINALS,
    WAREHOUSE_TABLES,
    Dimension,
)
from cardloom.sources.office_files import CELL_FORMATS

IS_VALID = " and ".join(
    [
        *(f"{name} is not null" for name in LANDING.required),
        *(f"coalesce(length({name}), 0) <= 255" for name in LANDING.text_columns),
    ]
)
_LATEST_FIRST = "trans_date desc, trans_id desc nulls last, row_id desc"
_IS_LAST_DELIVERY = "row_number() over (partition by trans_id order by extract_date desc, row_id desc) = 1"


def _build_staging_ctes(source: str) -> str:
    """Build the ``marked`` and ``staged`` CTEs, which add the watermark and filter on it."""
    return f"""marked as (
        select *,
            (select max(trans_date) from {source} e where e.extract_date < r.extract_date) as mark
        from {source} r
    ), staged as (select * from marked where trans_date > coalesce(mark, timestamp '-infinity'))"""


_STAGED = f"{FEED}, {_build_staging_ctes('feed')}"
_STAGED_VALID = f"{FEED}, valid as (select * from feed where {IS_VALID}), {_build_staging_ctes('valid')}"
_LOADED = (
    f"{_STAGED_VALID}, loaded as (select * from staged qualify {IS_FIRST_DELIVERY})"
)

LANDING_REPLACE_SQL = f"""
with {FEED}
select {", ".join(LANDING.columns)} from feed
where extract_date = (select max(extract_date) from feed)"""

UNLOADED_TRANSACTIONS_SQL = f"""
with {_LOADED}
select trans_id,
    if(trans_id in (select trans_id from valid), 'behind_mark', 'invalid') as reason,
    count(*) over (partition by trans_id) as deliveries, extract_date, trans_date, card,
    {DECIMAL_AMOUNT} as amt
from feed anti join loaded using (trans_id)
where trans_id is not null
qualify {_IS_LAST_DELIVERY}"""

INCREMENT_STAGING_SQL = f"""
with {_STAGED} select row_id, extract_date, trans_id, trans_date, mark from staged"""

INCREMENT_MARK_LEDGER_SQL = f"""
with {_STAGED}, sorted as (
    select *, case
        when trans_date is null then 'undated'
        when mark is null or trans_date > mark then 'staged'
        when exists (
            select 1 from feed e where e.trans_id = m.trans_id and e.extract_date < m.extract_date
        ) then 'resent'
        else 'late' end as fate
    from marked m
)
select extract_date, mark as mark_before, greatest(mark, max(trans_date)) as mark_after,
    count(*) as landed, count(*) filter (fate = 'undated') as undated,
    count(*) filter (fate = 'staged') as staged, count(*) filter (fate = 'resent') as resent,
    count(*) filter (fate = 'late') as late
from sorted group by extract_date, mark"""

INCREMENT_LATE_RECOVERY_SQL = f"""
with {_STAGED}
select trans_id, row_id, extract_date, trans_date, mark,
    (epoch_us(mark) - epoch_us(trans_date)) // 1000000 as seconds_behind,
    seconds_behind <= 172800 as recovered
from marked
where trans_id is not null and trans_date is not null
qualify {IS_FIRST_DELIVERY} and trans_date <= mark"""

FACT_APPEND_SQL = f"""
with {FEED}, delivered as (
    select * from feed where trans_id is not null and card is not null qualify {IS_FIRST_DELIVERY}
)
select * from fact_transactions
union all
select * from (select {FACT_PROJECTION} from delivered) anti join fact_transactions using (trans_id)"""

FACT_MERGE_CORRECTIONS_SQL = f"""
with {FEED}, delivered as (
    select * from feed
    where trans_id is not null and trans_date is not null and card is not null
        and amount is not null and oper_result is not null and terminal is not null
    qualify {_IS_LAST_DELIVERY}
), stored as (select *, count(*) over (partition by trans_id) as copies from fact_transactions),
changed as (
    select {FACT_PROJECTION} from delivered except select {FACT_COLUMNS} from stored where copies = 1
)
select changed.*, if(copies is null, 'insert', 'update') as change_type,
    coalesce(copies, 0) as replaced_rows
from changed left join (select distinct trans_id, copies from stored) using (trans_id)"""

FACT_DEDUPLICATE_SQL = """
select *, count(*) over (partition by trans_id) as stored_rows
from fact_transactions
where trans_id is not null
qualify row_number() over (
    partition by trans_id
    order by trans_date desc nulls last, card_num desc, oper_type desc nulls last,
        amt desc nulls last, oper_result desc nulls last, terminal desc nulls last
) = 1"""

FEED_FACT_RECONCILIATION_SQL = f"""
with {FEED}, delivered as (
    select * from feed where trans_id is not null and trans_date is not null
    qualify {_IS_LAST_DELIVERY}
), sent as (select {FACT_PROJECTION}, cast(trans_date as date) as trans_day from delivered),
stored as (
    select *, cast(trans_date as date) as trans_day from fact_transactions
    where trans_id is not null and trans_date is not null
), counted as (
    select coalesce(s.trans_day, f.trans_day) as trans_day,
        count(distinct s.trans_id) filter (f.trans_id is null) as feed_only,
        count(distinct f.trans_id) filter (s.trans_id is null) as fact_only,
        count(distinct s.trans_id) filter (f.trans_id is not null) as matched,
        count(distinct s.trans_id)
            filter (f.trans_id is not null and f.amt is distinct from s.amt) as mismatched
    from sent s full join stored f on f.trans_id = s.trans_id and f.trans_day = s.trans_day
    group by 1
)
select *,
    (select coalesce(sum(amt), 0) from sent where trans_day = counted.trans_day) as feed_total,
    (select coalesce(sum(amt), 0) from stored where trans_day = counted.trans_day) as fact_total
from counted"""


def _states(dimension: Dimension, source: str, on_stored: bool = True) -> str:
    """Build SQL for each key's stored row and latest state per extract, with change detection."""
    key = dimension.key
    attributes = ", ".join(dimension.attributes)
    source_columns = ", ".join(
        dimension.source(name) for name in (key, *dimension.attributes)
    )
    as_text = ", ".join(
        f"coalesce(cast({name} as varchar), '')" for name in dimension.attributes
    )
    has_changed = " or ".join(
        f"{name} is distinct from lag({name}) over in_turn"
        for name in dimension.attributes
    )
    return f"""
    select *, concat_ws('|', {as_text}) as image, row_number() over in_turn as step,
        {has_changed} as changed,
        if(step = 1, coalesce(update_dt, create_dt), load_dt) as start_date
    from (
        select {key}, {attributes}, create_dt, update_dt, cast(null as timestamp) as load_dt
        from {dimension.current.name} where {on_stored}
        union all
        select {source_columns}, cast(extract_date as timestamp), null, cast(extract_date as timestamp)
        from {source} where {dimension.source(key)} is not null
        qualify row_number() over (
            partition by {dimension.source(key)}, extract_date order by {_LATEST_FIRST}
        ) = 1
    )
    window in_turn as (partition by {key} order by load_dt nulls first)"""


def _build_versions_sql(
    dimension: Dimension, source: str, on_stored: bool = True
) -> str:
    return f"""
    select *, lead(load_dt) over in_turn as end_date, first(create_dt) over in_turn as created
    from ({_states(dimension, source, on_stored)})
    where step = 1 or changed
    window in_turn as (partition by {dimension.key} order by step)"""


def _build_upsert_sql(dimension: Dimension) -> str:
    return f"""
    with {_STAGED}
    select {dimension.key}, {", ".join(dimension.attributes)}, created as create_dt,
        if(step = 1, update_dt, load_dt) as update_dt
    from ({_build_versions_sql(dimension, "staged")}) where end_date is null"""


def _build_history_capture_sql(dimension: Dimension) -> str:
    return f"""
    with {_STAGED}
    select {", ".join(dimension.history.columns)}
    from ({_build_versions_sql(dimension, "staged")}) where end_date is not null"""


DIM_CLIENTS_UPSERT_SQL = _build_upsert_sql(CLIENTS)
DIM_ACCOUNTS_UPSERT_SQL = _build_upsert_sql(ACCOUNTS)
DIM_CARDS_UPSERT_SQL = _build_upsert_sql(CARDS)
DIM_TERMINALS_UPSERT_SQL = _build_upsert_sql(TERMINALS)
CLIENT_HISTORY_CAPTURE_SQL = _build_history_capture_sql(CLIENTS)
ACCOUNT_HISTORY_CAPTURE_SQL = _build_history_capture_sql(ACCOUNTS)
CARD_HISTORY_CAPTURE_SQL = _build_history_capture_sql(CARDS)
TERMINAL_HISTORY_CAPTURE_SQL = _build_history_capture_sql(TERMINALS)

UPDATE_CAPTURE_IMAGES_SQL = f"with {_STAGED}\n" + union_all(f"""
    select '{dimension.name}' as dimension, {dimension.key} as dim_key,
        lag(image) over in_turn as old_image, image as new_image, changed,
        lag(start_date) over in_turn as start_date, load_dt as end_date
    from ({_states(dimension, "staged")})
    window in_turn as (partition by {dimension.key} order by step)
    qualify step > 1""" for dimension in DIMENSIONS)


def _build_all_versions_cte(on_stored: bool) -> str:
    versions = union_all(
        f"""
        select '{dimension.name}' as dimension, {dimension.key} as dim_key, image, start_date,
            end_date, step, load_dt
        from ({_build_versions_sql(dimension, "loaded", on_stored)})"""
        for dimension in DIMENSIONS
    )
    return f"versions as ({versions})"


WAREHOUSE_BACKFILL_SQL = f"""
with {_LOADED}, {_build_all_versions_cte(on_stored=False)}
select dimension, dim_key, image, start_date, end_date from versions"""

LOAD_RESTART_RECOVERY_SQL = f"""
with {_LOADED}, {_build_all_versions_cte(on_stored=False)}
select e.extract_date,
    (select max(trans_date) from staged s where s.extract_date <= e.extract_date) as max_date,
    count(trans_id) as facts, count(distinct client) as clients,
    count(distinct account) as accounts, count(distinct card) as cards,
    count(distinct terminal) as terminals,
    (select count(*) from versions where end_date <= e.extract_date) as history_rows
from (select distinct extract_date from feed) e
left join loaded l on l.extract_date <= e.extract_date
group by e.extract_date"""

_INITIAL_ROW_COUNTS = union_all(
    f"select '{table.name}' as table_name, count(*) as given from {table.name}"
    for table in STAR_TABLES
)
WAREHOUSE_INCREMENT_LOAD_SQL = f"""
with {_STAGED_VALID}, loaded as (
    select * from staged s
    where trans_date > (select coalesce(max(trans_date), '-infinity') from fact_transactions)
        and not exists (select 1 from fact_transactions f where f.trans_id = s.trans_id::varchar)
    qualify {IS_FIRST_DELIVERY}
), {_build_all_versions_cte(on_stored=True)}, changes as (
    select 'fact_transactions' as table_name, extract_date as load_dt, true as is_insert from loaded
    union all
    select 'dim_' || dimension, load_dt, step = 1 from versions
    union all
    select 'dim_' || dimension || '_history', load_dt, true from versions where step > 1
)
select extract_date, table_name,
    count(*) filter (load_dt = extract_date and is_insert) as inserted,
    count(*) filter (load_dt = extract_date and not is_insert) as updated,
    given + count(*) filter (load_dt <= extract_date and is_insert) as rows_after
from (select *, unnest((select list(distinct extract_date) from feed)) as extract_date
    from ({_INITIAL_ROW_COUNTS}))
left join changes using (table_name)
group by extract_date, table_name, given"""

DAILY_LOAD_REPORT_SQL = f"""
with {_LOADED}, activity as (
    select extract_date, trans_id, trans_date, client as client_id, city, oper_result,
        if(isnan(amount), null, amount) as amt, passport_valid_to, account_valid_to as valid_to,
        first(passport) over latest as passport, first({FULL_NAME}) over latest as fio,
        first(phone) over latest as phone
    from loaded
    window latest as (partition by client, extract_date order by {_LATEST_FIRST})
), {build_hits_ctes("trans_date, trans_id")}
select trans_date as fraud_dt, passport, fio, phone, fraud_type,
    cast(extract_date + 1 as timestamp) as report_dt
from hits"""

_ORPHANS = " union all by name ".join(
    f"""select '{dimension.name}' as dimension, c.{column} as dim_key, c.*
    from {table.name} c anti join {parent} p on p.{dimension.key} = c.{column}"""
    for dimension in DIMENSIONS
    for table in STAR_TABLES
    for column, parent in table.references.items()
    if parent == dimension.current.name
)
DIM_MISSING_MEMBERS_SQL = f"""
select dimension, dim_key,
    coalesce(max(end_date), min(trans_date), min(create_dt)) as create_dt,
    count(*) as referring_rows
from ({_ORPHANS}) where dim_key is not null group by dimension, dim_key"""

_ROW_COUNT_SUBQUERIES = {
    table: f"(select count(*) from {table.name})" for table in (LANDING, *STAR_TABLES)
}
WAREHOUSE_RESET_SQL = union_all(
    f"""
    select '{table.name}' as table_name,
        cast({_ROW_COUNT_SUBQUERIES.get(table, "null")} as bigint) as rows_before,
        cast(0 as bigint) as rows_after, '{",".join(table.columns)}' as column_names"""
    for table in WAREHOUSE_TABLES
)


def build_text_cast_sql(cell: str, dtype: str) -> str:
    if dtype == "string":
        return f"nullif({cell}, '')"
    value = f"try_cast(replace({cell}, ',', '.') as {dtype.removesuffix('_ntz')})"
    return f"if(regexp_full_match({cell}, '{CELL_FORMATS[dtype]}'), {value}, null)"


def _build_cell_cast_sql(name: str, dtype: str) -> str:
    cell = f"cells[list_position(header, '{HEADER_NAMES[name]}')]"
    number = value = f"try_cast({cell}.value as double)"
    if dtype in ("date", "timestamp_ntz"):
        epoch = "if(date1904, timestamp '1904-01-01', timestamp '1899-12-30')"
        timestamp = (
            f"try({epoch} + to_seconds(cast(round({number} * 86400) as bigint)))"
        )
        is_in_range = f"{timestamp} between '1900-03-01' and '9999-12-31 23:59:59'"
        value = f"if({is_in_range}, cast({timestamp} as {dtype.removesuffix('_ntz')}), null)"
    elif dtype != "double":
        is_safe_integer = f"{number} = floor({number}) and abs({number}) < 1e15"
        value = f"if({is_safe_integer}, cast(try_cast({number} as bigint) as {dtype}), null)"
    text_cast = build_text_cast_sql(f"{cell}.value", dtype)
    return f"case {cell}.kind when 'text' then {text_cast} when 'number' then {value} end as {name}"


DELIVERY_LEDGER_LOAD_SQL = f"""
with sheets as (
    select delivery_id, min(row_id) as header_id, list(cells order by row_id) as content,
        [cell.value for cell in content[1]] as header
    from workbook_rows where sheet_no = 1 group by delivery_id
), files as (
    select *, case
        when file_name like '%/%' or lower(file_name) not like '%.xlsx' then 'ignored'
        when list_sort([name for name in header if name != ''])
            is distinct from {sorted(HEADER_NAMES.values())} then 'refused'
        when row_number() over (
            partition by file_name, date1904, content order by received_at, delivery_id
        ) > 1 then 'repeat'
        else 'loaded' end as status
    from workbook_files left join sheets using (delivery_id)
), typed as (
    select delivery_id, received_at, row_id,
        {", ".join(_build_cell_cast_sql(name, dtype) for name, dtype in LANDING.columns.items())}
    from workbook_rows join files using (delivery_id)
    where status = 'loaded' and sheet_no = 1 and row_id > header_id and list_bool_or(
        [header[n] != '' and cells[n].value != '' for n in generate_series(1, len(header))]
    )
), judged as (
    select delivery_id, {IS_VALID} as is_valid, row_number() over (
        partition by trans_id, is_valid order by received_at, delivery_id, row_id
    ) as turn
    from typed
)
select delivery_id, file_name, status, count(turn) as data_rows,
    count(*) filter (not is_valid) as invalid_rows,
    count(*) filter (is_valid and turn = 1) as new_facts
from files left join judged using (delivery_id)
group by delivery_id, file_name, status"""


def _build_rollback_sql(dimension: Dimension) -> str:
    sort_columns = ("end_date", "start_date", *dimension.attributes)
    image = " || '|' || ".join(
        f"coalesce(cast(if(undone is null, c.{name}, h.{name}) as varchar), '')"
        for name in dimension.attributes
    )
    return f"""
    select '{dimension.name}' as dimension, {dimension.key} as dim_key, {image} as image, create_dt,
        if(undone is null, update_dt, nullif(start_date, create_dt)) as update_dt,
        coalesce(undone, 0) as undone
    from {dimension.current.name} c left join (
        select *, count(*) over (partition by {dimension.key}) as undone
        from {dimension.history.name} where end_date >= '2024-02-26'
        qualify row_number() over (
            partition by {dimension.key}
            order by {", ".join(f"{name} nulls first" for name in sort_columns)}
        ) = 1
    ) h using ({dimension.key})"""


WAREHOUSE_ROLLBACK_SQL = union_all(map(_build_rollback_sql, DIMENSIONS))
