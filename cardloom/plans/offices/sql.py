"""DuckDB SQL equivalents of the office file jobs."""

from __future__ import annotations

from cardloom.plans.fraud.sql import build_hits_ctes
from cardloom.plans.loading.sql import IS_VALID, build_text_cast_sql
from cardloom.plans.sql import FACT_PROJECTION, FULL_NAME, STAR
from cardloom.schema import EXTRACT_COLUMNS, HEADER_NAMES

_FILES = f"""files as (
    select file_name, min(line_id) as header_id, list(line_text order by line_id) as lines,
        string_split(lines[1], ';') as header,
        file_name like '%.csv' and file_name not like '%/%' as is_extract,
        list_sort(header) = {sorted(HEADER_NAMES.values())} as is_proper
    from extract_lines group by file_name
)"""

EXTRACT_FILE_INTAKE_SQL = f"""
with {_FILES}, compared as (
    select *, min(file_name) over (partition by is_extract, lines) as original from files
)
select file_name,
    case when not is_extract then 'ignored' when not is_proper then 'bad_header'
        when len(lines) = 1 then 'empty' when original < file_name then 'repeat' else 'new'
    end as status,
    len(lines) - 1 as data_lines, if(status = 'repeat', original, null) as repeat_of
from compared"""


def _cell(name: str) -> str:
    return f"nullif(cells[list_position(header, '{HEADER_NAMES[name]}')], '')"


def _build_column_cast_sql(name: str) -> str:
    return build_text_cast_sql(_cell(name), EXTRACT_COLUMNS[name])


_PARSE_ERRORS = ", ".join(
    f"if({_cell(name)} is not null and {name} is null, '{HEADER_NAMES[name]}', null)"
    for name in sorted(EXTRACT_COLUMNS, key=HEADER_NAMES.get)
)
_PARSED = f"""{_FILES}, split as (
    select line_id, file_name, line_text, header, string_split(line_text, ';') as cells
    from extract_lines join files using (file_name)
    where is_extract and is_proper and line_id > header_id
), typed as (
    select *, {", ".join(f"{_build_column_cast_sql(name)} as {name}" for name in EXTRACT_COLUMNS)} from split
), parsed as (
    select *, cast(len(cells) as integer) as cell_count, concat_ws(',', {_PARSE_ERRORS}) as faults,
        case when cell_count != 20 then 'cell_count'
            when faults != '' then 'bad_value' end as reason
    from typed
)"""

EXTRACT_PARSE_TYPED_SQL = f"""
with {_PARSED}
select line_id, file_name, {", ".join(EXTRACT_COLUMNS)} from parsed where reason is null"""

EXTRACT_PARSE_REJECTS_SQL = f"""
with {_PARSED}
select line_id, file_name, line_text, cell_count, reason,
    if(reason = 'bad_value', faults, null) as bad_columns
from parsed where reason is not null"""

_VALID_LINES = f"""{_PARSED}, good as (
    select * from parsed where reason is null and {IS_VALID}
    qualify row_number() over (partition by trans_id order by file_name, line_id) = 1
)"""

EXTRACT_FILES_TO_WAREHOUSE_SQL = (
    f"with {_VALID_LINES} select {FACT_PROJECTION}, file_name from good"
)

_ACTIVITY_ORDER = """trans_date, trans_id nulls first, city nulls first, oper_result nulls first,
    amt nulls first"""
_HIT_COLUMNS = "client_id, fraud_type, trans_date, trans_id, city, oper_result, amt"
EXTRACT_FILES_TO_REPORT_SQL = f"""
with {_VALID_LINES}, {STAR}, loaded as (
    select *, coalesce(
        try_cast(regexp_extract(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') as date),
        cast(trans_date as date)
    ) as extract_date
    from good anti join fact_transactions f on f.trans_id = cast(good.trans_id as varchar)
), delivered as (
    select extract_date, trans_id, trans_date, client as client_id, city, oper_result,
        amount as amt, passport_valid_to, account_valid_to as valid_to
    from loaded
), stored as (
    select try_cast(trans_id as bigint) as trans_id, trans_date, client_id, terminal_city as city,
        oper_result, cast(amt as double) as amt, null::date as passport_valid_to,
        null::date as valid_to
    from (select distinct * from star where trans_date is not null)
), hits_before as (
    with activity as (from stored), {build_hits_ctes(_ACTIVITY_ORDER)} from hits
), hits_after as (
    with activity as (from delivered union all by name from stored), {build_hits_ctes(_ACTIVITY_ORDER)}
    from hits
), caused as (
    select {_HIT_COLUMNS} from hits_after where extract_date is null
    except all select {_HIT_COLUMNS} from hits_before
), reported as (
    select {_HIT_COLUMNS}, extract_date from hits_after where extract_date is not null
    union all
    select *, (select max(extract_date) from loaded where client = client_id) from caused
), contacts as (
    select client as client_id, extract_date, passport, {FULL_NAME} as fio, phone from loaded
    qualify row_number() over (
        partition by client, extract_date order by trans_date desc, trans_id desc
    ) = 1
)
select trans_date as fraud_dt, passport, fio, phone, fraud_type,
    cast(extract_date + 1 as timestamp) as report_dt
from reported join contacts using (client_id, extract_date)"""
