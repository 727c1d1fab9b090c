"""What the star join returns, and the building blocks of the other ``sql`` modules.

Each ``sql`` module states the results of the jobs beside it in the plainest DuckDB SQL, with no
thought of scale. The statements are a second, independent description of the jobs, and the tests
hold the two against each other. Names without ``_SQL`` are parts of statements.
"""

from __future__ import annotations

from collections.abc import Iterable

from cardloom.schema import FACTS, LANDING


def union_all(selects: Iterable[str]) -> str:
    return "\nunion all\n".join(f"({select})" for select in selects)


FACT_COLUMNS = ", ".join(FACTS.columns)
DECIMAL_AMOUNT = "try_cast(cast(amount as varchar) as decimal(18,2))"
FULL_NAME = """case when coalesce(last_name, first_name, patronymic) is not null
    then concat_ws(' ', last_name, first_name, patronymic) end"""
FACT_PROJECTION = f"""cast(trans_id as varchar) as trans_id, trans_date, card as card_num, oper_type,
    {DECIMAL_AMOUNT} as amt, oper_result, terminal"""
IS_FIRST_DELIVERY = (
    "row_number() over (partition by trans_id order by extract_date, row_id) = 1"
)
IS_FRAUD = "coalesce(trans_id in (select trans_id from chargebacks where reason = 'FRAUD'), false)"

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') as {name}" for name in LANDING.text_columns
)
FEED = f"feed as (select * replace ({_EMPTY_AS_NULL}) from src_increment)"

STAR = f"""star as (
    select f.*, a.account_num, a.valid_to, c.client_id, c.passport_num, c.passport_valid_to,
        c.phone, {FULL_NAME} as fio, t.terminal_type, t.terminal_city
    from fact_transactions f
    join dim_cards k on k.card_num = f.card_num
    join dim_accounts a on a.account_num = k.account_num
    join dim_clients c on c.client_id = a.client
    left join dim_terminals t on t.terminal_id = f.terminal
)"""
ACTIVITY = f"""{STAR},
activity as (select distinct *, terminal_city as city from star where trans_date is not null)"""

FACT_STAR_JOIN_SQL = f"with {STAR} select * from star"
