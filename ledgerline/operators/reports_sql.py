"""Reference SQL (DuckDB dialect) stating what each report returns.

Tests run these over the same Parquet tables registered as views under their
table names and compare the results with the Spark reports. ``{city}``,
``{state_id}``, ``{account_id}`` and ``{card_id}`` are filled with SQL literals.
"""

BANKS_IN_CITY_SQL = """
select distinct b.name
from banks b
where b.id in (
  select bb.bank_id from bank_branches bb
  where bb.id in (
    select cbb.bank_branch_id from city_bank_branches cbb
    where cbb.city_id in (select c.id from cities c where c.name = {city})))
"""

BANKS_IN_CITY_ANY_CASE_SQL = """
select distinct b.name
from banks b
where b.id in (
  select bb.bank_id from bank_branches bb
  where bb.id in (
    select cbb.bank_branch_id from city_bank_branches cbb
    where cbb.city_id in (
      select c.id from cities c where lower(rtrim(c.name)) = lower(rtrim({city})))))
"""

CARDS_PER_SOCIAL_STATE_SQL = """
select s.name as social_state, count(x.card_id) as cards_count
from social_states s
left join (
  select cr.id as card_id, cl.social_state_id
  from cards cr
  join accounts a on a.id = cr.account_id
  join bank_clients cl on cl.id = a.client_id) x on x.social_state_id = s.id
group by s.name
"""

FREE_MONEY_PER_ACCOUNT_SQL = """
select a.id as account_id, cl.full_name as client,
       cast(a.balance - t.total as decimal(19,4)) as free_money
from accounts a
join bank_clients cl on cl.id = a.client_id
left join (select account_id, sum(balance) as total from cards group by account_id) t
  on t.account_id = a.id
"""

FREE_MONEY_SQL = """
select distinct client, free_money
from ({per_account}) f
where exists (select 1 from cards)
""".replace("{per_account}", FREE_MONEY_PER_ACCOUNT_SQL)

ACCOUNT_CARDS_SQL = """
select cl.full_name as client, a.balance as account_money, cr.balance as card_balance
from accounts a
join bank_clients cl on cl.id = a.client_id
join cards cr on cr.account_id = a.id
where a.id = {account_id}
"""

CARD_POSITION_SQL = """
select a.balance as account_balance, cr.id as card_id, cr.balance as card_balance
from cards cr
join accounts a on a.id = cr.account_id
where cr.id = {card_id}
"""

BANKS_PER_CITY_SQL = """
select c.id as city_id, c.name as city,
       count(distinct b.id) as banks_count,
       count(distinct bb.id) as branches_count
from cities c
left join city_bank_branches cbb on cbb.city_id = c.id
left join bank_branches bb on bb.id = cbb.bank_branch_id
left join banks b on b.id = bb.bank_id
group by c.id, c.name
"""

ACCOUNTS_WITHOUT_CARDS_SQL = """
select a.id as account_id, a.client_id, a.bank_id, a.balance
from accounts a
where not exists (select 1 from cards cr where cr.account_id = a.id)
"""

ACCOUNT_ALLOCATION_STATUS_SQL = """
select a.id as account_id, a.balance,
       coalesce(t.n, 0) as cards_count,
       t.total as cards_total,
       case when coalesce(t.n, 0) = 0 then 'no_cards'
            when a.balance is null or t.total is null then 'unknown'
            when t.total < a.balance then 'below'
            when t.total = a.balance then 'equal'
            else 'above' end as allocation
from accounts a
left join (select account_id, count(*) as n, cast(sum(balance) as decimal(19,4)) as total
           from cards group by account_id) t on t.account_id = a.id
"""

INVARIANT_VIOLATIONS_SQL = """
select a.id as account_id, a.balance, t.total as cards_total,
       cast(t.total - a.balance as decimal(19,4)) as excess
from accounts a
join (select account_id, cast(sum(balance) as decimal(19,4)) as total
      from cards group by account_id) t on t.account_id = a.id
where t.total > a.balance
"""

CLIENT_PORTFOLIO_SQL = """
select cl.id as client_id, cl.full_name,
       count(a.id) as accounts_count,
       cast(sum(a.balance) as decimal(19,4)) as total_balance,
       coalesce(sum(t.n), 0) as cards_count,
       cast(sum(t.total) as decimal(19,4)) as cards_total
from bank_clients cl
left join accounts a on a.client_id = cl.id
left join (select account_id, count(*) as n, sum(balance) as total
           from cards group by account_id) t on t.account_id = a.id
group by cl.id, cl.full_name
"""

BANK_EXPOSURE_SQL = """
with acc as (
  select a.bank_id, count(*) as accounts_count, count(distinct a.client_id) as clients_count,
         sum(a.balance) as total_balance, sum(t.total) as cards_total
  from accounts a
  left join (select account_id, sum(balance) as total from cards group by account_id) t
    on t.account_id = a.id
  group by a.bank_id),
br as (select bank_id, count(*) as branches_count from bank_branches group by bank_id),
ct as (
  select bb.bank_id, count(distinct cbb.city_id) as cities_count
  from city_bank_branches cbb
  join bank_branches bb on bb.id = cbb.bank_branch_id
  where cbb.city_id in (select id from cities)
  group by bb.bank_id)
select b.id as bank_id, b.name as bank,
       coalesce(acc.accounts_count, 0) as accounts_count,
       coalesce(acc.clients_count, 0) as clients_count,
       cast(acc.total_balance as decimal(19,4)) as total_balance,
       cast(acc.cards_total as decimal(19,4)) as cards_total,
       coalesce(br.branches_count, 0) as branches_count,
       coalesce(ct.cities_count, 0) as cities_count
from banks b
left join acc on acc.bank_id = b.id
left join br on br.bank_id = b.id
left join ct on ct.bank_id = b.id
"""

SOCIAL_STATE_BALANCES_SQL = """
select s.id as social_state_id, s.name as social_state,
       count(distinct cl.id) as clients_count,
       count(a.id) as accounts_count,
       cast(sum(a.balance) as decimal(19,4)) as total_balance,
       coalesce(sum(t.n), 0) as cards_count
from social_states s
left join bank_clients cl on cl.social_state_id = s.id
left join accounts a on a.client_id = cl.id
left join (select account_id, count(*) as n from cards group by account_id) t
  on t.account_id = a.id
group by s.id, s.name
"""
