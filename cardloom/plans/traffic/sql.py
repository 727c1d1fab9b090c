"""DuckDB reference queries for the traffic reports, with exact results for approximate reports."""

from __future__ import annotations

TURNOVER_ROLLUP_SQL = """
with placed as (
    select f.*, cast(trans_date as date) as trans_day, terminal_city as city
    from (select distinct * from fact_transactions where trans_date is not null) f
    left join dim_terminals on terminal_id = terminal
)
select cast(3 - grouping(trans_day) - grouping(city) - grouping(oper_type) as integer) as depth,
    trans_day, city, oper_type, count(*) as transactions,
    count(*) filter (oper_result = 'REJECT') as rejected, count(distinct card_num) as cards,
    coalesce(sum(amt) filter (oper_result = 'SUCCESS'), 0) as success_amt
from placed
group by rollup (trans_day, city, oper_type)
having count(*) > 0"""

EXACT_ACTIVE_CARDS_SQL = """
with uses as (
    select distinct terminal_city as city, cast(trans_date as date) as trans_day, card_num
    from fact_transactions join dim_terminals on terminal_id = terminal
)
select d.city, d.trans_day,
    count(distinct card_num) filter (u.trans_day = d.trans_day) as day_cards,
    count(distinct card_num) as week_cards
from (select distinct city, trans_day from uses) d
join uses u on u.city = d.city and u.trans_day between d.trans_day - 6 and d.trans_day
group by d.city, d.trans_day"""

SORTED_AMOUNTS_SQL = """
select terminal_type, oper_type, list(amt order by amt) as amounts
from fact_transactions left join dim_terminals on terminal_id = terminal
where amt is not null and oper_result = 'SUCCESS'
group by terminal_type, oper_type"""
