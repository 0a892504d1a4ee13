"""Reference SQL (DuckDB dialect) for the guards and the bulk change."""

_DEDUPED = "(select distinct on (seq) * from balance_adjustments where seq is not null order by seq)"

GUARD_ACCOUNT_BALANCE_SQL = f"""
with d as (select account_id as id, sum(delta) as delta from {_DEDUPED} r
           where account_id is not null and card_id is null and delta is not null group by account_id),
t as (select account_id, sum(balance) as total from cards group by account_id)
select a.id as account_id, cast(a.balance + d.delta as decimal(19,4)) as new_balance,
       cast(t.total as decimal(19,4)) as cards_total
from accounts a join d on d.id = a.id join t on t.account_id = a.id
where a.balance + d.delta < t.total
"""

GUARD_CARD_BALANCE_SQL = f"""
with d as (select card_id as id, sum(delta) as delta from {_DEDUPED} r
           where card_id is not null and account_id is null and delta is not null group by card_id),
nc as (select c.account_id, case when d.id is null then c.balance else c.balance + d.delta end as balance,
              d.id is not null as changed
       from cards c left join d on d.id = c.id),
t as (select account_id, sum(balance) as total, bool_or(changed) as touched from nc group by account_id)
select a.id as account_id, a.balance, cast(t.total as decimal(19,4)) as cards_total
from accounts a join t on t.account_id = a.id
where t.touched and a.balance < t.total
"""

BULK_ADJUST_ALL_OR_NOTHING_SQL = f"""
with r as (select * from {_DEDUPED} x where delta is not null and (account_id is null) <> (card_id is null)),
ad as (select account_id as id, sum(delta) as delta from r where account_id is not null group by account_id),
cd as (select card_id as id, sum(delta) as delta from r where card_id is not null group by card_id),
na as (select a.id, a.balance as old_balance, cast(a.balance + ad.delta as decimal(19,4)) as new_balance
       from accounts a join ad on ad.id = a.id),
nc as (select c.id, c.account_id, c.balance as old_balance,
              cast(case when cd.id is null then c.balance else c.balance + cd.delta end as decimal(19,4)) as new_balance,
              cd.id is not null as changed
       from cards c left join cd on cd.id = c.id),
touched as (select id from na union select account_id from nc where changed),
bal as (select a.id, coalesce(na.new_balance, case when na.id is null then a.balance end) as balance
        from accounts a left join na on na.id = a.id),
tot as (select account_id, sum(new_balance) as total from nc group by account_id),
verdict as (select not exists (select 1 from bal join touched on touched.id = bal.id
                               join tot on tot.account_id = bal.id where bal.balance < tot.total) as accepted)
select 'account' as target, id, old_balance, new_balance, (select accepted from verdict) as accepted from na
union all
select 'card', id, old_balance, new_balance, (select accepted from verdict) from nc where changed
"""
