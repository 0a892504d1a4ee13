"""Reference SQL (DuckDB dialect) for the order-independent settlement results.

Credits only raise balances and cards never change, so a state's requests
are all accepted or all refused; that closed form is stated here. Transfers
and adjustments depend on order and are checked against a one-by-one
implementation in the tests instead.
"""

_CREDITS = "(select distinct on (seq) seq, social_state_id from credit_requests where seq is not null order by seq)"

CREDIT_SOCIAL_STATE_SQL = f"""
with t as (select account_id, sum(balance) as total from cards group by account_id),
short as (select distinct cl.social_state_id from accounts a
          join bank_clients cl on cl.id = a.client_id
          join t on t.account_id = a.id
          where a.balance + 10 < t.total)
select r.seq, r.social_state_id,
       case when r.social_state_id is null
                 or r.social_state_id not in (select id from social_states where id is not null)
              then 'no_such_social_state'
            when r.social_state_id in (select social_state_id from short) then 'insufficient_funds'
            else 'ok' end as status
from {_CREDITS} r
"""

CREDIT_BEFORE_AFTER_SQL = f"""
with s as ({CREDIT_SOCIAL_STATE_SQL}),
n as (select social_state_id, count(*) as credits from s where status = 'ok' group by social_state_id)
select a.id as account_id, cl.full_name as client_name, cl.social_state_id, a.balance as balance_before,
       n.credits, cast(a.balance + 10 * n.credits as decimal(19,4)) as balance_after
from accounts a
join bank_clients cl on cl.id = a.client_id
join n on n.social_state_id = cl.social_state_id
"""

TRANSFER_VOLUME_HOURLY_SQL = """
select time_bucket(interval 1 hour, requested_at) as hour_start, count(*) as requests,
       cast(sum(amount) as decimal(19,4)) as amount_total
from (select distinct on (seq) * from transfer_requests where seq is not null order by seq) r
group by 1
"""
