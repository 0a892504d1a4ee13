"""All three feeds settled together, in the one order in which their requests arrived.

Credits, transfers and adjustments change the same balances, so each must see
what the earlier ones of every feed left. Taken one by one that is a single
queue for the whole bank. Two facts part it into one queue for each account:

* A credit is refused while an account of its social state is short, that is
  below its cards by more than the credit. Nothing reaches a short account until
  the first of its own requests that would end the shortage, and from then on
  the card rule keeps it from becoming short again. So each state has one
  position from which all of its credits pass, found by aggregation.
* With the credits decided, accounts no longer affect each other. What credits
  have added before a request is a running count per state.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import running
from ledgerline.functions.keys import dedupe_by_seq
from ledgerline.functions.money import card_totals, money
from ledgerline.operators import settlement
from ledgerline.operators.folds import FOLD_LIMIT, INSUFFICIENT, OK, busy_accounts, settle_in_order
from ledgerline.schema import CREDIT_AMOUNT, MONEY
from ledgerline.sources.tables import Bank
from ledgerline.sources.writer import materialize

NOT_ARRIVED = "not_arrived"

#: Each feed and the column of the arrivals that holds its seq.
SEQ_COLUMNS = {"credit_requests": "credit_seq", "transfer_requests": "transfer_seq", "balance_adjustments": "adjustment_seq"}


@dataclass(frozen=True)
class Feeds:
    """The three request feeds and the order in which their rows arrived."""

    credit_requests: DataFrame
    transfer_requests: DataFrame
    balance_adjustments: DataFrame
    arrivals: DataFrame


def positions(arrivals: DataFrame, feed: str) -> DataFrame:
    """The first ``arrival_no`` of every request of a feed: seq, position.

    Rows that name no request, or several, are left out.
    """
    named = [F.col(c).isNotNull() if name == feed else F.col(c).isNull() for name, c in SEQ_COLUMNS.items()]
    rows = arrivals.where(reduce(and_, named)).select(F.col(SEQ_COLUMNS[feed]).alias("seq"), "arrival_no")
    return rows.groupBy("seq").agg(F.min("arrival_no").alias("position"))


def _with_states(bank: Bank) -> Bank:
    """The snapshot with the social state that credits each account, ``_state``, beside the accounts."""
    clients = bank.bank_clients.select(F.col("id").alias("client_id"), F.col("social_state_id").alias("_state"))
    return bank.with_tables(accounts=bank.accounts.join(clients, "client_id", "left"))


def _openings(bank: Bank, pending: DataFrame, amount: int) -> DataFrame:
    """Social states with short accounts, and the position from which their credits pass: social_state_id, _opens.

    ``_opens`` is NULL if some account stays short. ``bank`` has the accounts' states.
    """
    totals = card_totals(bank.cards).select(F.col("account_id").alias("_account"), "cards_total")
    accounts = bank.accounts.select(F.col("id").alias("_account"), "balance", F.col("_state").alias("social_state_id"))
    short = accounts.join(totals, "_account").where(F.col("balance") + F.lit(amount) < F.col("cards_total"))
    ends_it = (F.col("_room") + F.col("_change") >= 0) & F.coalesce(F.col("_card_room") + F.col("_change") >= 0, F.lit(True))
    of_short = pending.where(F.col("_room") + F.lit(amount) < 0)
    ended = of_short.where(ends_it).groupBy("_account").agg(F.min("position").alias("_ended"))
    return (
        short.where("social_state_id is not null")
        .join(ended, "_account", "left")
        .groupBy("social_state_id")
        .agg(F.when(F.count("*") == F.count("_ended"), F.max("_ended")).alias("_opens"), F.lit(True).alias("_short"))
    )


def _credit_statuses(bank: Bank, credits: DataFrame, openings: DataFrame) -> DataFrame:
    known = bank.social_states.select(F.col("id").alias("social_state_id"), F.lit(True).alias("_known")).distinct()
    waits = F.col("_short") & F.coalesce(F.col("position") < F.col("_opens"), F.lit(True))
    status = (
        F.when(F.col("position").isNull(), NOT_ARRIVED)
        .when(F.col("_known").isNull(), settlement.NO_SUCH_SOCIAL_STATE)
        .when(waits, INSUFFICIENT)
        .otherwise(OK)
    )
    joined = credits.join(known, "social_state_id", "left").join(openings, "social_state_id", "left")
    return joined.select("seq", "position", "social_state_id", status.alias("status"))


def _with_credits(requests: DataFrame, credits: DataFrame, amount: int) -> DataFrame:
    """Add ``_credited``: what passed credits of ``_state`` have added to the request's account before it.

    Each state's credits are counted by blocks of positions, and each block lists its own. That is a small
    table beside the requests, which are joined to it by block.
    """
    place = F.pmod("position", F.lit(running.BLOCK))
    block = F.col("position") - place
    passed = credits.where(F.col("status") == OK).select(
        F.col("social_state_id").alias("_state"), block.alias("_block"), place.cast("int").alias("_at")
    )
    asked = requests.where("_state is not null").select("_state", block.alias("_block")).distinct()
    blocks = passed.unionByName(asked, allowMissingColumns=True).groupBy("_state", "_block").agg(F.collect_list("_at").alias("_credits"))
    earlier = Window.partitionBy("_state").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counted = materialize(blocks.withColumn("_before", F.coalesce(F.sum(F.size("_credits")).over(earlier), F.lit(0))), "credits-by-block")
    here = F.size(F.filter("_credits", lambda at: at < place))
    credited = F.coalesce((F.col("_before") + here) * F.lit(amount), F.lit(0)).cast(MONEY)
    joined = requests.withColumn("_block", block).join(counted, ["_state", "_block"], "left")
    return joined.select(*requests.columns, credited.alias("_credited"))


def all_statuses(bank: Bank, feeds: Feeds, amount: int = CREDIT_AMOUNT) -> DataFrame:
    """The status of every request of the three feeds, see :func:`settle_all_feeds`."""
    bank = _with_states(bank)

    def placed(feed: str) -> DataFrame:
        requests = dedupe_by_seq(getattr(feeds, feed)).drop("requested_at")
        return requests.join(positions(feeds.arrivals, feed), "seq", "left")

    asked = ["feed", "seq", "position", "account_id", "card_id", "amount"]
    transfers = settlement.checked_transfers(bank, placed("transfer_requests"), ("_state",)).withColumn("_on_balance", F.lit(False))
    adjustments = settlement.checked_adjustments(bank, placed("balance_adjustments"), ("_state",)).withColumnRenamed("delta", "amount")
    adjustments = adjustments.withColumn("_on_balance", F.col("card_id").isNull())
    checked = materialize(
        transfers.withColumn("feed", F.lit("transfer_requests"))
        .unionByName(adjustments.withColumn("feed", F.lit("balance_adjustments")))
        .withColumn("_pre", F.when(F.col("position").isNull(), NOT_ARRIVED).otherwise(F.col("_pre"))),
        "requests-checked",
    )
    pending = checked.where(F.col("_pre").isNull()).drop("_pre")
    credits = materialize(_credit_statuses(bank, placed("credit_requests"), _openings(bank, pending, amount)), "credit-statuses")
    settled = settle_in_order(_with_credits(pending, credits, amount), order="position")
    decided = checked.where(F.col("_pre").isNotNull()).withColumn("status", F.col("_pre"))
    is_transfer = F.col("feed") == "transfer_requests"
    decided = settlement.with_missing_accounts(bank, decided.where(is_transfer)).unionByName(decided.where(~is_transfer))
    touched = [F.when(F.col("account_id").isNull(), F.col("_account")).alias("card_owner"), F.col("_state").alias("credited_state")]
    rest = credits.withColumn("feed", F.lit("credit_requests"))
    return decided.select(*asked, "status", *touched).unionByName(settled.select(*asked, "status", *touched)).unionByName(
        rest, allowMissingColumns=True
    )


def settle_all_feeds(bank: Bank, feeds: Feeds, amount: int = CREDIT_AMOUNT) -> settlement.Settlement:
    """Settle credits, transfers and adjustments one after another in order of arrival.

    A request's position is the lowest ``arrival_no`` that names it; without one
    it is ``not_arrived`` and changes nothing. All others have the status and
    effect that the job of their feed gives them, each on the balances that
    every earlier request of any feed left.

    ``statuses`` has feed, seq, position and status, and what the request asked
    for: social_state_id, account_id, card_id and amount. For transfers and
    adjustments, ``card_owner`` is the account of a card named without one, and
    ``credited_state`` the social state whose credits reach the account.
    """
    statuses = materialize(all_statuses(bank, feeds, amount), "all-statuses")
    return settlement.Settlement(statuses, settled_bank(bank, statuses, amount))


def settled_bank(bank: Bank, statuses: DataFrame, amount: int = CREDIT_AMOUNT) -> Bank:
    """The snapshot with the effect of every passed request."""
    passed = statuses.where(F.col("status") == OK)
    of = lambda feed: passed.where(F.col("feed") == feed)
    cards = passed.where(F.col("card_id").isNotNull()).groupBy(F.col("card_id").alias("id")).agg(F.sum("amount").alias("delta"))
    own = of("balance_adjustments").where(F.col("card_id").isNull()).groupBy(F.col("account_id").alias("id"))
    credited = settlement.credited_accounts(bank, of("credit_requests"), amount).select("id", "delta")
    accounts = own.agg(F.sum("amount").alias("delta")).unionByName(credited).groupBy("id").agg(F.sum("delta").alias("delta"))
    return bank.with_tables(
        cards=settlement.apply_sums(bank.cards, cards), accounts=settlement.apply_sums(bank.accounts, accounts)
    )


def account_statements(bank: Bank, statuses: DataFrame, amount: int = CREDIT_AMOUNT) -> DataFrame:
    """Every passed transfer and adjustment with the balances it left.

    ``bank`` is the snapshot before, ``statuses`` come from
    :func:`settle_all_feeds`. ``card_before`` and ``card_after`` are NULL for a
    change of the account itself; ``account_money`` is the account's balance
    just after the request, with all credits until then.
    """
    credits = statuses.where(F.col("feed") == "credit_requests")
    passed = statuses.where((F.col("status") == OK) & (F.col("feed") != "credit_requests"))
    account = F.coalesce("account_id", "card_owner").alias("_account")
    rows = passed.select("position", "feed", "seq", account, "card_id", "amount", F.col("credited_state").alias("_state"))
    # What accounts and cards held at first comes before all requests, so that sums over both are balances.
    first = F.lit(-(2**63)).cast("long").alias("position")
    held = bank.accounts.select(first, F.col("id").alias("_account"), F.col("balance").alias("amount")).unionByName(
        bank.cards.select(first, F.col("account_id").alias("_account"), F.col("id").alias("card_id"), F.col("balance").alias("amount")),
        allowMissingColumns=True,
    )
    moves = _with_credits(rows, credits, amount).drop("_state").unionByName(held, allowMissingColumns=True)
    balances = _with_balances(moves, busy_accounts(rows, FOLD_LIMIT)).where("feed is not null")
    is_card = F.col("card_id").isNotNull()
    after = F.when(is_card & (F.col("_cards_given") > 0), F.col("_on_card"))
    return balances.select(
        "position",
        "feed",
        "seq",
        F.col("_account").alias("account_id"),
        "card_id",
        "amount",
        money(after - F.col("amount")).alias("card_before"),
        money(after).alias("card_after"),
        money(F.when(F.col("_accounts_given") > 0, F.col("_on_account") + F.col("_credited"))).alias("account_money"),
    )


def _with_balances(moves: DataFrame, busy: DataFrame) -> DataFrame:
    """Running sums of each account and card. One task takes an account's moves, except for those of ``busy`` accounts."""
    busy = F.broadcast(materialize(busy, "busy-accounts"))
    sums = {
        ("_account",): {"_on_account": "_to_account", "_accounts_given": "_account_given"},
        ("_account", "_card"): {"_on_card": "_to_card", "_cards_given": "_card_given"},
    }
    is_card, is_first = F.col("card_id").isNotNull(), F.col("feed").isNull() & F.col("amount").isNotNull()
    columns = {
        "_card": F.coalesce("card_id", F.lit(-1)),
        "_to_card": F.when(is_card, F.col("amount")),
        "_to_account": F.when(~is_card, F.col("amount")),
        "_card_given": (is_card & is_first).cast("int"),
        "_account_given": (~is_card & is_first).cast("int"),
    }
    few = moves.join(busy, "_account", "left_anti").repartition("_account").withColumns(columns)
    many = moves.join(busy, "_account", "left_semi").withColumns(columns)
    for keys, added in sums.items():
        upto = Window.partitionBy(*keys).orderBy("position")
        few = few.select("*", *[F.coalesce(F.sum(value).over(upto), F.lit(0)).alias(name) for name, value in added.items()])
        many = running.running_sums(many, list(keys), "position", added)
    return few.unionByName(many)
