"""Reference SQL (DuckDB dialect) for the inserts; ``{names}`` is a list literal."""

ISSUE_CARDS_SQL = """
with cand as (
  select a.id as account_id,
         (select coalesce(max(id), 0) from cards) + row_number() over (order by a.id) as id
  from accounts a
  where not exists (select 1 from cards c where c.account_id = a.id)
    and (a.balance is null or a.balance >= 0)),
new as (select id, lpad(cast(id as varchar), 16, '0') as number, account_id,
               cast(0 as decimal(19,4)) as balance from cand)
select * from new where not exists (select 1 from new n join cards c on c.number = n.number)
"""

OPEN_ACCOUNTS_FOR_SOCIAL_STATE_SQL = """
select (select coalesce(max(id), 0) from accounts) + row_number() over (order by cl.id) as id,
       cl.id as client_id, cast({bank_id} as bigint) as bank_id, cast(0 as decimal(19,4)) as balance
from bank_clients cl
where cl.social_state_id = {state_id}
  and exists (select 1 from social_states where id = {state_id})
  and exists (select 1 from banks where id = {bank_id})
"""

INSERT_CITIES_SQL = """
with new as (select unnest({names}) as name, unnest(range(len({names}))) as pos),
refused as (
  select 1 from new where length(rtrim(name)) > 20
  union all select 1 from new n join cities c on c.name is not distinct from n.name
  union all select 1 from new group by name having count(*) > 1)
select (select coalesce(max(id), 0) from cities) + pos + 1 as id, name
from new where not exists (select 1 from refused)
"""
