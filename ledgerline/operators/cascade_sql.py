"""Reference SQL (DuckDB dialect) for cascades and orphan pruning.

Both are written as the loop they describe, a recursive query over removed
rows, to check the single-pass Spark plans against it.
"""

CASCADE_DELETE_SQL = """
with recursive removed(table_name, id) as (
  select '{table}', id from {table} where id in ({ids})
  union
  select c.table_name, c.id from removed r join (
    select 'bank_clients' as table_name, id, 'social_states' as parent, social_state_id as pid from bank_clients
    union all select 'accounts', id, 'bank_clients', client_id from accounts
    union all select 'accounts', id, 'banks', bank_id from accounts
    union all select 'cards', id, 'accounts', account_id from cards
    union all select 'bank_branches', id, 'banks', bank_id from bank_branches
    union all select 'city_bank_branches', id, 'cities', city_id from city_bank_branches
    union all select 'city_bank_branches', id, 'bank_branches', bank_branch_id from city_bank_branches
  ) c on c.parent = r.table_name and c.pid = r.id)
select distinct table_name, id from removed
"""

_EDGES = """
    select 'bank_clients' as table_name, id, 'social_states' as parent, social_state_id as pid from bank_clients
    union all select 'accounts', id, 'bank_clients', client_id from accounts
    union all select 'accounts', id, 'banks', bank_id from accounts
    union all select 'cards', id, 'accounts', account_id from cards
    union all select 'bank_branches', id, 'banks', bank_id from bank_branches
    union all select 'city_bank_branches', id, 'cities', city_id from city_bank_branches
    union all select 'city_bank_branches', id, 'bank_branches', bank_branch_id from city_bank_branches
"""

PRUNE_ORPHANS_SQL = """
with recursive edges as (""" + _EDGES + """),
parents as (
    select 'social_states' as t, id from social_states union all select 'cities', id from cities
    union all select 'banks', id from banks union all select 'bank_clients', id from bank_clients
    union all select 'accounts', id from accounts union all select 'bank_branches', id from bank_branches),
removed(table_name, id, round) as (
  select distinct e.table_name, e.id, 1 from edges e
  where e.pid is null or not exists (select 1 from parents p where p.t = e.parent and p.id = e.pid)
  union
  select e.table_name, e.id, r.round + 1 from removed r join edges e on e.parent = r.table_name and e.pid = r.id)
select table_name, id, min(round) as round from removed group by table_name, id
"""
