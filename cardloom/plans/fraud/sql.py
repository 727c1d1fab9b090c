"""DuckDB reference queries defining the expected output of the fraud jobs."""

from __future__ import annotations

from cardloom.plans.history.sql import AS_OF, build_timeline_sql
from cardloom.plans.sql import ACTIVITY, FEED, FULL_NAME, IS_FIRST_DELIVERY, IS_FRAUD
from cardloom.schema import CLIENTS

_FACT_ORDER = """trans_date, trans_id nulls first, card_num, oper_type nulls first,
    amt nulls first, oper_result nulls first, terminal nulls first"""
_TOTAL_AMT = "cast(coalesce(sum(amt), 0) as decimal(38,2)) as total_amt"


def build_hits_ctes(order_by: str = _FACT_ORDER) -> str:
    """Build the ``flagged`` CTE (``activity`` with one flag per rule) and the ``hits`` CTE."""
    return f"""sequenced as (
        select *, row_number() over client as position, lag(trans_id) over client as prev_trans_id,
            lag(trans_date) over client as prev_date, lag(city) over client as prev_city,
            lag(trans_date, 2) over client as first_date,
            lag(amt, 2) over client as first_amt, lag(amt) over client as second_amt,
            lag(oper_result, 2) over client as first_result,
            lag(oper_result) over client as second_result
        from activity
        window client as (partition by client_id order by {order_by})
    ), flagged as (
        select *,
            cast(trans_date as date) > passport_valid_to as expired_passport,
            cast(trans_date as date) > valid_to as expired_account,
            city != prev_city and trans_date <= prev_date + interval 1 hour as city_hop,
            first_result = 'REJECT' and second_result = 'REJECT' and oper_result = 'SUCCESS'
                and first_amt > second_amt and second_amt > amt
                and trans_date <= first_date + interval 24 hour as decline_run
        from sequenced
    ), hits as (
        select *, 'expired_passport' as fraud_type from flagged where expired_passport
        union all select *, 'expired_account' from flagged where expired_account
        union all select *, 'city_hop' from flagged where city_hop
        union all select *, 'decline_run' from flagged where decline_run
    )"""


_HITS = f"{ACTIVITY}, {build_hits_ctes()}"

RULE_EXPIRED_PASSPORT_SQL = f"""
with {_HITS}
select trans_id, trans_date, card_num, amt, client_id, passport_num, passport_valid_to,
    cast(cast(trans_date as date) - passport_valid_to as integer) as days_expired
from flagged where expired_passport"""

RULE_EXPIRED_ACCOUNT_SQL = f"""
with {_HITS}
select trans_id, trans_date, card_num, amt, client_id, account_num, valid_to,
    cast(cast(trans_date as date) - valid_to as integer) as days_expired
from flagged where expired_account"""

RULE_CITY_HOP_SQL = f"""
with {_HITS}
select client_id, trans_id, trans_date, card_num, city, prev_trans_id, prev_date, prev_city,
    (epoch_us(trans_date) - epoch_us(prev_date)) // 1000000 as gap_seconds
from flagged where city_hop"""

RULE_DECLINE_RUN_SQL = f"""
with {_HITS}
select client_id, trans_id, trans_date, card_num, amt, first_date, first_amt, second_amt
from flagged where decline_run"""

FRAUD_REPORT_SQL = f"""
with {_HITS}
select trans_date as fraud_dt, try_cast(passport_num as bigint) as passport, fio, phone,
    fraud_type, timestamp '2024-03-01' as report_dt
from hits
where regexp_full_match(passport_num, '[0-9]{{1,18}}') and fio != '' and phone != ''"""

FRAUD_REPORT_AS_OF_SQL = f"""
with {AS_OF},
activity as (select distinct *, terminal_city as city from as_of where has_client),
{build_hits_ctes()}
select trans_id, trans_date as fraud_dt, card_num, fraud_type, client_id, passport_num, phone
from hits"""

REPORT_SUMMARY_SQL = f"""
with {_HITS}
select fraud_type, cast(trans_date as date) as fraud_day, count(*) as hits,
    count(distinct passport_num) as passports, {_TOTAL_AMT}
from hits
group by grouping sets ((fraud_type, fraud_day), (fraud_type))"""

FRAUD_CASES_SQL = f"""
with {_HITS}, spaced as (
    select *, trans_date > lag(trans_date) over client + interval 24 hour as opens_case,
        position is distinct from lag(position) over client as is_first_hit
    from hits
    window client as (partition by client_id order by position, fraud_type)
), cases as (
    select * replace (if(is_first_hit, amt, null) as amt), count(*) filter (opens_case)
        over (partition by client_id order by position, fraud_type) as case_no
    from spaced
)
select client_id, min(trans_date) as opened_at, max(trans_date) as closed_at, count(*) as hits,
    string_agg(distinct fraud_type, ',' order by fraud_type) as fraud_types, {_TOTAL_AMT}
from cases group by client_id, case_no"""

RULE_BACKTEST_SQL = f"""
with {_HITS}, counted as (
    select fraud_type, count(client_id) as hits, count(*) filter (is_fraud) as confirmed_hits
    from (values ('expired_passport'), ('expired_account'), ('city_hop'), ('decline_run'))
        rules(fraud_type)
    left join (select *, {IS_FRAUD} as is_fraud from hits) using (fraud_type)
    group by fraud_type
)
select *, confirmed_hits / nullif(hits, 0) as hit_precision,
    confirmed_hits / nullif((select count(*) from activity where {IS_FRAUD}), 0) as hit_recall
from counted"""

CITY_HOP_LIMIT_SWEEP_SQL = f"""
with {_HITS}, moves as (select *, {IS_FRAUD} as is_fraud from sequenced where city != prev_city)
select limit_minutes, count(client_id) as hits, count(distinct client_id) as clients,
    count(*) filter (is_fraud) as confirmed_hits
from (values (5), (15), (30), (60), (120), (240)) limits(limit_minutes)
left join moves on epoch_us(trans_date) - epoch_us(prev_date) <= limit_minutes * 60000000::bigint
group by limit_minutes"""

CITY_HOP_LATE_REVISIONS_SQL = f"""
with {FEED}, delivered as (
    select * from feed
    where trans_id is not null and trans_date is not null and client is not null
        and city is not null
    qualify {IS_FIRST_DELIVERY}
), standings as (
    select e.extract_date, trans_id, client, trans_date, coalesce(
        city != lag(city) over known and trans_date <= lag(trans_date) over known + interval 1 hour,
        false
    ) as is_hop
    from (select distinct extract_date from feed) e
    join delivered d on d.extract_date <= e.extract_date
    window known as (partition by e.extract_date, client order by trans_date, trans_id)
)
select extract_date, trans_id, if(is_hop, 'added', 'withdrawn') as revision, client, trans_date
from standings
qualify is_hop != lag(is_hop, 1, false) over (partition by trans_id order by extract_date)"""

CARD_VELOCITY_ALERTS_SQL = """
select card_num, cast(trans_date as date) as alert_day, count(*) as flagged,
    max(burst) as max_burst, min(trans_date) as first_date
from (
    select *, count(*) over (
        partition by card_num order by trans_date
        range between interval 600 second preceding and current row
    ) as burst
    from (select distinct * from fact_transactions where trans_date is not null)
)
where burst >= 5
group by card_num, alert_day"""

DOUBLE_CHARGES_SQL = """
select trans_id, trans_date, card_num, terminal, amt, lag(trans_id) over same as prev_trans_id,
    (epoch_us(trans_date) - epoch_us(lag(trans_date) over same)) // 1000000 as gap_seconds,
    exists (select 1 from chargebacks b where b.trans_id = f.trans_id and reason = 'CHARGED_TWICE')
        as is_disputed
from (
    select distinct trans_id, trans_date, card_num, terminal, amt from fact_transactions
    where oper_result = 'SUCCESS' and oper_type in ('PAYMENT', 'WITHDRAWAL') and amt > 0
        and trans_id is not null and trans_date is not null and terminal is not null
) f
window same as (partition by card_num, terminal, amt order by trans_date, trans_id)
qualify trans_id != prev_trans_id
    and trans_date <= lag(trans_date) over same + interval 10 minute"""

SPEND_AFTER_PHONE_CHANGE_SQL = f"""
with {ACTIVITY}, changes as (
    select distinct h.client_id, h.end_date as changed_at
    from dim_clients_history h
    join ({build_timeline_sql(CLIENTS)}) s on s.client_id = h.client_id and s.start_date = h.end_date
    where s.phone != h.phone
)
select client_id, changed_at, count(*) as transactions, {_TOTAL_AMT}, min(trans_date) as first_date
from changes join activity using (client_id)
where oper_result = 'SUCCESS'
    and trans_date >= changed_at and trans_date < changed_at + interval 24 hour
group by client_id, changed_at"""

COMPROMISED_TERMINALS_SQL = f"""
with defrauded as (
    select card_num, min(trans_date) as first_fraud
    from fact_transactions where {IS_FRAUD} group by card_num
), terminals as (
    select terminal, count(distinct card_num) as cards, count(distinct card_num) filter (
        trans_date < first_fraud and first_fraud <= trans_date + interval 168 hour
    ) as victims
    from fact_transactions left join defrauded using (card_num)
    where trans_date is not null and terminal is not null
    group by terminal
)
select *, victims / cards as victim_share, rank() over (order by victims desc) as victim_rank
from terminals"""

_RISK_PROPAGATION_CTES = ",\n".join(f"""terminals_{step} as materialized (
        select terminal, avg(risk) as risk from edges join cards_{step - 1} using (card_num)
        group by terminal
    ), cards_{step} as materialized (
        select card_num, 0.15 * max(flag) + 0.85 * avg(risk) as risk
        from edges join terminals_{step} using (terminal) group by card_num
    )""" for step in range(1, 11))
FRAUD_RISK_PROPAGATION_SQL = f"""
with cards_0 as materialized (
    select card_num, max(cast({IS_FRAUD} as double)) as risk
    from fact_transactions group by card_num
), edges as materialized (
    select distinct card_num, terminal, risk as flag
    from fact_transactions join cards_0 using (card_num) where terminal is not null
), {_RISK_PROPAGATION_CTES}
select 'card' as kind, card_num as node_id, risk from cards_10
union all
select 'terminal', terminal, risk from terminals_10"""

REPORT_APPEND_EXPORT_SQL = f"""
with {FEED}, reportable as (
    select *, {FULL_NAME} as fio from feed
    where trans_id is not null and trans_date is not null and passport is not null
        and last_name is not null and first_name is not null and phone is not null
    qualify {IS_FIRST_DELIVERY}
), hits as (select * from reportable where cast(trans_date as date) > passport_valid_to)
select 'report_' || (run.extract_date + 1) || '_6-5-9' as export_name,
    count(passport) as total_rows,
    count(*) filter (hits.extract_date = run.extract_date) as new_rows,
    count(distinct passport) as passports, max(trans_date) as last_fraud_dt
from (select distinct extract_date from feed) run
left join hits on hits.extract_date <= run.extract_date
group by run.extract_date"""
