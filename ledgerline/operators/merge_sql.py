"""Reference SQL for merging rows by name, in the DuckDB dialect."""

MERGE_DUPLICATE_NAMES_SQL = """
with named as (
  select 'social_states' as table_name, id, name from social_states
  union all select 'cities', id, name from cities
  union all select 'banks', id, name from banks
  union all select 'bank_clients', id, full_name from bank_clients
), kept as (
  select *, min(id) over (partition by table_name, name) as kept_id from named where name is not null
), pointing as (
  select 'social_states' as table_name, social_state_id as id from bank_clients
  union all select 'bank_clients', client_id from accounts
  union all select 'banks', bank_id from accounts
  union all select 'banks', bank_id from bank_branches
  union all select 'cities', city_id from city_bank_branches
)
select table_name, id as removed_id, kept_id,
  (select count(*) from pointing p where p.table_name = kept.table_name and p.id = kept.id) as references_moved
from kept where id <> kept_id
"""
