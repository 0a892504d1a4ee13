"""DuckDB SQL that states which rows each bank's database holds."""

BANK_DATABASES_SQL = """
with held as (
    select a.bank_id, a.id as account_id, c.id as client_id, s.id as state_id
    from accounts a, banks b, bank_clients c, social_states s
    where b.id = a.bank_id and c.id = a.client_id and s.id = c.social_state_id
), placed as (
    select r.bank_id, l.id as link_id, t.id as city_id
    from bank_branches r, banks b, city_bank_branches l, cities t
    where b.id = r.bank_id and l.bank_branch_id = r.id and t.id = l.city_id
)
select id as bank_id, 'banks' as table_name, id from banks
union select bank_id, 'accounts', account_id from held
union select bank_id, 'bank_clients', client_id from held
union select bank_id, 'social_states', state_id from held
union select bank_id, 'cards', k.id from held join cards k using (account_id)
union select bank_id, 'bank_branches', id from bank_branches where bank_id in (select id from banks)
union select bank_id, 'city_bank_branches', link_id from placed
union select bank_id, 'cities', city_id from placed
"""
