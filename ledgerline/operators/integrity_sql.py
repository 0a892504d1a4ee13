"""Reference SQL (DuckDB dialect) for the integrity checks.

``{table}`` and ``{column}`` are filled with identifiers.
"""

CHECK_PRIMARY_KEY_SQL = """
select id, count(*) as occurrences from {table}
group by id having id is null or count(*) > 1
"""

CHECK_UNIQUE_SQL = """
select {column} as value, count(*) as occurrences, list_sort(list(id)) as ids
from {table} group by {column} having count(*) > 1
"""

CHECK_UNIQUE_ANY_CASE_SQL = """
select lower(rtrim({column})) as value, count(*) as occurrences, list_sort(list(id)) as ids
from {table} group by lower(rtrim({column})) having count(*) > 1
"""

CHECK_LENGTH_SQL = """
select id, {column} as value, length(rtrim({column})) as length
from {table} where length(rtrim({column})) > {limit}
"""

CHECK_NOT_NULL_ACCOUNTS_SQL = """
select id, 'client_id' as column_name from accounts where client_id is null
union all
select id, 'bank_id' as column_name from accounts where bank_id is null
"""

CHECK_NOT_NULL_CARDS_SQL = """
select id, 'number' as column_name from cards where number is null
union all
select id, 'account_id' as column_name from cards where account_id is null
"""

CHECK_FOREIGN_KEYS_SQL = """
select 'bank_clients' as child_table, 'social_state_id' as column_name, id as child_id, social_state_id as missing_id
from bank_clients where social_state_id is not null and social_state_id not in (select id from social_states where id is not null)
union all
select 'accounts', 'client_id', id, client_id from accounts
where client_id is not null and client_id not in (select id from bank_clients where id is not null)
union all
select 'accounts', 'bank_id', id, bank_id from accounts
where bank_id is not null and bank_id not in (select id from banks where id is not null)
union all
select 'cards', 'account_id', id, account_id from cards
where account_id is not null and account_id not in (select id from accounts where id is not null)
union all
select 'bank_branches', 'bank_id', id, bank_id from bank_branches
where bank_id is not null and bank_id not in (select id from banks where id is not null)
union all
select 'city_bank_branches', 'city_id', id, city_id from city_bank_branches
where city_id is not null and city_id not in (select id from cities where id is not null)
union all
select 'city_bank_branches', 'bank_branch_id', id, bank_branch_id from city_bank_branches
where bank_branch_id is not null and bank_branch_id not in (select id from bank_branches where id is not null)
"""


def _pk(table: str) -> str:
    return f"""
select '{table}' as table_name, 'primary_key' as rule, 'id' as column_name, id, cast(null as varchar) as value
from {table} t where t.id is null or (select count(*) from {table} u where u.id = t.id) > 1"""


def _not_null(table: str, column: str) -> str:
    return f"""
select '{table}', 'not_null', '{column}', id, cast(null as varchar) from {table} where {column} is null"""


def _length(table: str, column: str, limit: int) -> str:
    return f"""
select '{table}', 'length', '{column}', id, cast({column} as varchar) from {table}
where length(rtrim({column})) > {limit}"""


def _unique(table: str, column: str) -> str:
    return f"""
select '{table}', 'unique', '{column}', id, cast({column} as varchar) from {table} t
where (select count(*) from {table} u where u.{column} is not distinct from t.{column}) > 1"""


def _fk(table: str, column: str, parent: str) -> str:
    return f"""
select '{table}', 'foreign_key', '{column}', id, cast({column} as varchar) from {table}
where {column} is not null and {column} not in (select id from {parent} where id is not null)"""


def _validate_sql() -> str:
    from ledgerline.schema import FOREIGN_KEYS, REQUIRED_COLUMNS, TABLE_ORDER, UNIQUE_COLUMNS, WIDTHS

    parts = []
    for table in TABLE_ORDER:
        parts.append(_pk(table))
        parts += [_not_null(table, c) for c in REQUIRED_COLUMNS.get(table, ())]
        parts += [_length(t, c, n) for (t, c), n in WIDTHS.items() if t == table]
        if table in UNIQUE_COLUMNS:
            parts.append(_unique(table, UNIQUE_COLUMNS[table]))
        parts += [_fk(fk.child, fk.column, fk.parent) for fk in FOREIGN_KEYS if fk.child == table]
    return "\nunion all".join(parts)


VALIDATE_BANK_TABLES_SQL = _validate_sql()
