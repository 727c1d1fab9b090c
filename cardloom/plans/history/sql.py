"""DuckDB reference queries defining the expected output of the history jobs."""

from __future__ import annotations

from cardloom.plans.sql import union_all
from cardloom.schema import ACCOUNTS, CARDS, CLIENTS, DIMENSIONS, TERMINALS, Dimension

_CLIENT_ATTRIBUTES = ", ".join(CLIENTS.attributes)


def build_timeline_sql(dimension: Dimension) -> str:
    return f"""
    select *, false as is_current from {dimension.history.name}
    union all
    select * exclude (create_dt, update_dt), coalesce(update_dt, create_dt), null, true
    from {dimension.current.name}"""


def _build_as_of_lookup_sql(dimension: Dimension, key: str, as_of_expr: str) -> str:
    tiebreakers = ", ".join(
        f"v.{name} desc nulls last" for name in dimension.attributes
    )
    return f"""lateral (
        select v.* from ({build_timeline_sql(dimension)}) v
        where v.{dimension.key} = {key} and v.start_date <= {as_of_expr}
            and (v.is_current or {as_of_expr} < v.end_date)
        order by v.start_date desc, {tiebreakers} limit 1
    )"""


AS_OF = f"""as_of as (
    select f.*, k.account_num, a.valid_to, a.client as client_id, c.passport_num,
        c.passport_valid_to, c.phone, t.terminal_city, c.client_id is not null as has_client
    from fact_transactions f
    left join {_build_as_of_lookup_sql(CARDS, "f.card_num", "f.trans_date")} k on true
    left join {_build_as_of_lookup_sql(ACCOUNTS, "k.account_num", "f.trans_date")} a on true
    left join {_build_as_of_lookup_sql(CLIENTS, "a.client", "f.trans_date")} c on true
    left join {_build_as_of_lookup_sql(TERMINALS, "f.terminal", "f.trans_date")} t on true
)"""

FACT_AS_OF_JOIN_SQL = f"""
with {AS_OF}
select trans_id, trans_date, card_num, terminal, amt, account_num, valid_to, client_id,
    passport_num, passport_valid_to, phone, terminal_city
from as_of"""

WAREHOUSE_SNAPSHOT_AS_OF_SQL = f"""
select k.card_num, k.account_num, a.valid_to, a.client as client_id, c.last_name, c.passport_num,
    c.passport_valid_to, c.phone
from (
    select distinct card_num, timestamp '2024-02-15' as instant from ({build_timeline_sql(CARDS)})
) known
join {_build_as_of_lookup_sql(CARDS, "known.card_num", "known.instant")} k on true
left join {_build_as_of_lookup_sql(ACCOUNTS, "k.account_num", "known.instant")} a on true
left join {_build_as_of_lookup_sql(CLIENTS, "a.client", "known.instant")} c on true"""

CLIENT_TIMELINE_SQL = f"""
select *, cast(row_number() over (
    partition by client_id
    order by is_current, start_date nulls first, end_date nulls first,
        {", ".join(f"{name} nulls first" for name in CLIENTS.attributes)}
) as integer) as version_no
from (select distinct * from ({build_timeline_sql(CLIENTS)}))"""

CLIENT_CHANGE_LOG_SQL = union_all(
    f"""
    select distinct h.client_id, h.end_date as changed_at, '{name}' as column_name,
        cast(h.{name} as varchar) as old_value, cast(s.{name} as varchar) as new_value
    from dim_clients_history h
    join ({build_timeline_sql(CLIENTS)}) s on s.client_id = h.client_id and s.start_date = h.end_date
    where h.start_date < h.end_date and h.{name} is distinct from s.{name}"""
    for name in CLIENTS.attributes
)


def _build_merge_periods_sql(periods_sql: str, keys: str) -> str:
    """Build a query that merges adjacent or overlapping periods with the same ``keys``."""
    return f"""
    select {keys}, min(start_date) as start_date, max(end_date) as end_date, count(*) as merged_rows
    from (
        select *, count(*) filter (start_date > reach)
            over (partition by {keys} order by start_date, end_date) as island
        from (
            select *, max(end_date) over (
                partition by {keys} order by start_date, end_date
                rows between unbounded preceding and 1 preceding
            ) as reach
            from ({periods_sql})
            where start_date < end_date
        )
    )
    group by {keys}, island"""


CLIENT_HISTORY_COMPACTION_SQL = _build_merge_periods_sql(
    "select * from dim_clients_history", f"client_id, {_CLIENT_ATTRIBUTES}"
)


def _build_periods_sql(dimension: Dimension) -> str:
    return f"""
    select * replace (if(is_current, timestamp 'infinity', end_date) as end_date)
    from ({build_timeline_sql(dimension)})"""


_OWNERSHIP_PERIODS = f"""
    select k.card_num, k.account_num, a.client as client_id,
        greatest(k.start_date, a.start_date) as start_date,
        least(k.end_date, a.end_date) as end_date
    from ({_build_periods_sql(CARDS)}) k
    join ({_build_periods_sql(ACCOUNTS)}) a on a.account_num = k.account_num
    where a.client is not null and k.start_date < k.end_date and a.start_date < a.end_date"""

CARD_OWNERSHIP_PERIODS_SQL = f"""
select card_num, account_num, client_id, start_date,
    nullif(end_date, timestamp 'infinity') as end_date
from ({_build_merge_periods_sql(_OWNERSHIP_PERIODS, "card_num, account_num, client_id")})"""

HISTORY_INTERVAL_AUDIT_SQL = union_all(f"""
    with periods as (
        select *, {dimension.key} as dim_key, count(*) as copies
        from ({_build_periods_sql(dimension)}) group by all
    ), ordered as (
        select dim_key, start_date, max(end_date) over (
            partition by dim_key order by start_date, end_date
            rows between unbounded preceding and 1 preceding
        ) as reach
        from periods where start_date < end_date
    ), issues as (
        select dim_key, 'repeated' as issue, copies - 1 as found from periods where copies > 1
        union all
        select dim_key, 'missing_date', 1 from periods where start_date is null or end_date is null
        union all
        select dim_key, 'empty_period', 1 from periods where end_date <= start_date
        union all
        select dim_key, if(start_date < reach, 'overlap', 'gap'), 1
        from ordered where start_date != reach
    )
    select '{dimension.name}' as dimension, dim_key, issue,
        cast(sum(found) as bigint) as occurrences
    from issues group by dim_key, issue""" for dimension in DIMENSIONS)
