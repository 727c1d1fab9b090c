"""DuckDB reference queries for the client jobs."""

from __future__ import annotations

from cardloom.plans.history.sql import build_timeline_sql
from cardloom.plans.sql import ACTIVITY, FULL_NAME
from cardloom.schema import CLIENTS

CLIENT_ACTIVITY_PROFILE_SQL = f"""
with {ACTIVITY}, usual as (
    select client_id, city as usual_city from activity where city is not null
    group by client_id, city
    qualify row_number() over (partition by client_id order by count(*) desc, city) = 1
)
select c.client_id,
    (select count(*) from dim_accounts where client = c.client_id) as accounts,
    (select count(*) from dim_accounts join dim_cards using (account_num)
        where client = c.client_id) as cards,
    count(trans_date) as transactions,
    count(*) filter (oper_result = 'REJECT') as rejected,
    coalesce(sum(amt) filter (oper_result = 'SUCCESS'), 0) as success_amt,
    count(distinct cast(trans_date as date)) as active_days,
    max(trans_date) as last_date, usual_city
from dim_clients c
left join activity a on a.client_id = c.client_id
left join usual u on u.client_id = c.client_id
group by c.client_id, usual_city"""

EXPIRY_WATCHLIST_SQL = """
with subjects as (
    select 'passport' as kind, client_id as subject_id, passport_valid_to as last_valid_day,
        client_id, phone
    from dim_clients
    union all
    select 'account', account_num, valid_to, client, phone
    from dim_accounts left join dim_clients on client_id = client
), owned as (
    select account_num, client, trans_date
    from (select distinct * from fact_transactions)
    join dim_cards using (card_num) join dim_accounts using (account_num)
), uses as (
    select 'passport' as kind, client as subject_id, trans_date from owned
    union all
    select 'account', account_num, trans_date from owned
)
select s.kind, s.subject_id, last_valid_day,
    cast(last_valid_day - date '2024-03-01' as integer) as days_left, client_id, phone,
    count(u.kind) as transactions, max(trans_date) as last_used
from subjects s left join uses u on u.kind = s.kind and u.subject_id = s.subject_id
where last_valid_day <= date '2024-03-31'
group by all"""

# DuckDB's levenshtein works on bytes, so each pair is first re-encoded with one byte per character.
CLIENT_FUZZY_DUPLICATES_SQL = f"""
with persons as (
    select client_id, passport_num, date_of_birth,
        trim(regexp_replace(lower({FULL_NAME}), ' +', ' ', 'g'), ' ') as name,
        list_transform(range(length(name)), lambda i: name[i + 1]) as letters
    from dim_clients where name != ''
), pairs as (
    select a.client_id as client_a, b.client_id as client_b, a.letters as left_letters,
        b.letters as right_letters, list_distinct(a.letters || b.letters) as alphabet,
        coalesce(a.passport_num = b.passport_num, false) as same_passport
    from persons a join persons b on a.date_of_birth = b.date_of_birth and a.client_id < b.client_id
)
select client_a, client_b, cast(levenshtein(
    array_to_string([chr(list_position(alphabet, letter)) for letter in left_letters], ''),
    array_to_string([chr(list_position(alphabet, letter)) for letter in right_letters], '')
) as integer) as distance, same_passport
from pairs where distance <= 2"""

CLIENT_IDENTITY_GROUPS_SQL = f"""
with recursive versions as ({build_timeline_sql(CLIENTS)}), held as (
    select * from (
        select client_id, 'passport ' || ltrim(regexp_replace(passport_num, '[^0-9]', '', 'g'), '0')
            as number
        from versions
        union
        select client_id, 'phone ' || ltrim(regexp_replace(phone, '[^0-9]', '', 'g'), '0')
        from versions
    ) where number not like '% '
), links as (
    select distinct a.client_id, b.client_id as neighbour from held a join held b using (number)
), reached(client_id, other) as (
    select distinct client_id, client_id from versions
    union
    select r.client_id, l.neighbour from reached r join links l on l.client_id = r.other
)
select client_id, min(other) as group_id, count(*) as group_size from reached group by client_id"""

CLIENT_FEATURES_SQL = f"""
with {ACTIVITY}
select client_id, ln(count(*)) as log_count, avg(ln(1 + abs(cast(amt as double)))) as log_amount,
    count(*) filter (oper_type in ('WITHDRAWAL', 'DEPOSIT')) / count(*) as cash_share
from activity where amt is not null group by client_id"""
