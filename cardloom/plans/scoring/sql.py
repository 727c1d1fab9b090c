"""DuckDB reference query for the set of scored transactions, excluding the learned scores."""

from __future__ import annotations

from cardloom.plans.sql import IS_FRAUD

SCORED_TRANSACTIONS_SQL = f"""
select trans_id, trans_date, card_num, {IS_FRAUD} as is_fraud
from fact_transactions
where trans_id is not null and trans_date is not null
qualify row_number() over (partition by trans_id order by trans_date, card_num) = 1"""
