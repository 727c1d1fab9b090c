"""DuckDB reference queries for the streaming jobs' output after all files are processed."""

from __future__ import annotations

from cardloom.plans.fraud.sql import build_hits_ctes
from cardloom.plans.loading.sql import DAILY_LOAD_REPORT_SQL
from cardloom.plans.sql import (
    ACTIVITY,
    FACT_PROJECTION,
    DECIMAL_AMOUNT,
    FEED,
    IS_FIRST_DELIVERY,
)


def _build_valid_rows_cte(*required_columns: str) -> str:
    not_null_predicate = " and ".join(
        f"{name} is not null" for name in required_columns
    )
    return f"{FEED}, usable as (select * from feed where {not_null_predicate})"


_FIRST_DELIVERY_CTE = f"delivered as (select * from usable qualify {IS_FIRST_DELIVERY})"
_ON_TIME_ROWS_CTE = """fresh as (
    select * from usable u
    where trans_date > (
        select coalesce(max(trans_date), '-infinity') from usable e
        where e.client = u.client and e.extract_date < u.extract_date
    )
)"""
_DEDUPLICATED_CTE = f"""{_ON_TIME_ROWS_CTE}, kept as (
    select * from fresh
    qualify row_number() over (partition by client, trans_date, trans_id order by row_id) = 1
)"""
_CLIENT_WINDOW = "window in_turn as (partition by client order by trans_date, trans_id)"

FOLDER_WATCH_REPORT_SQL = DAILY_LOAD_REPORT_SQL

STREAM_FACT_INGEST_SQL = f"""
with {_build_valid_rows_cte("trans_id", "trans_date", "card")}, {_FIRST_DELIVERY_CTE}
select {FACT_PROJECTION}, extract_date from delivered"""

STREAM_TERMINAL_HOURS_SQL = f"""
with {_build_valid_rows_cte("trans_id", "trans_date", "terminal")}, {_FIRST_DELIVERY_CTE}
select terminal, date_trunc('hour', trans_date) as hour_start, count(*) as transactions,
    count(*) filter (oper_result = 'REJECT') as rejected,
    coalesce(sum({DECIMAL_AMOUNT}) filter (oper_result = 'SUCCESS'), 0) as success_amt
from delivered group by terminal, hour_start"""

STREAM_CITY_HOP_SQL = f"""
with {_build_valid_rows_cte("trans_id", "trans_date", "client", "city")}, {_DEDUPLICATED_CTE}
select row_id, trans_id, client, trans_date, city, lag(trans_id) over in_turn as prev_trans_id,
    lag(trans_date) over in_turn as prev_date, lag(city) over in_turn as prev_city
from kept
{_CLIENT_WINDOW}
qualify city != prev_city and trans_date <= prev_date + interval 1 hour"""

STREAM_DECLINE_RUN_SQL = f"""
with {_build_valid_rows_cte("trans_id", "trans_date", "client", "amount", "oper_result")}, {_DEDUPLICATED_CTE}
select row_id, trans_id, client, trans_date, amount,
    lag(trans_id, 2) over in_turn as first_trans_id, lag(trans_date, 2) over in_turn as first_date,
    lag(amount, 2) over in_turn as first_amount
from kept
{_CLIENT_WINDOW}
qualify lag(oper_result, 2) over in_turn = 'REJECT' and lag(oper_result) over in_turn = 'REJECT'
    and oper_result = 'SUCCESS' and isfinite(first_amount) and isfinite(amount)
    and first_amount > lag(amount) over in_turn and lag(amount) over in_turn > amount
    and trans_date <= first_date + interval 24 hour"""

STREAM_CLIENT_VERSIONS_SQL = f"""
with {_build_valid_rows_cte("client", "trans_date", "passport", "passport_valid_to", "phone")}, {_ON_TIME_ROWS_CTE},
sightings as (
    select * from fresh
    qualify row_number() over (partition by client, trans_date order by row_id desc) = 1
), openings as (
    select * from sightings
    {_CLIENT_WINDOW}
    qualify passport is distinct from lag(passport) over in_turn
        or passport_valid_to != lag(passport_valid_to) over in_turn
        or phone != lag(phone) over in_turn
)
select client as client_id, passport, passport_valid_to, phone, trans_date as start_date,
    lead(trans_date) over in_turn as end_date
from openings
{_CLIENT_WINDOW}"""

STREAM_EXPIRY_ALERTS_SQL = f"""
with {ACTIVITY}, {build_hits_ctes()}
select client_id, fraud_type, cast(trans_date as date) as fraud_day, count(*) as hits,
    min(trans_date) as first_date, max(trans_date) as last_date
from hits where fraud_type like 'expired%'
group by client_id, fraud_type, fraud_day"""
