"""Requests settled one after another, each account on its own.

A refused request uses no funds, so whether a request passes depends on which
earlier ones passed. That is neither a running sum (a window would accept too
much) nor a step that composes, so requests whose outcome bounds can't decide
are folded in ``seq`` order.

Every rule here has one form. An account has *room*: its balance less the money
on its cards. A request changes the room by ``change`` and is refused if the room
would then be negative. A transfer must also leave room on its card alone.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.keys import join_busy
from ledgerline.functions.running import running_sums
from ledgerline.schema import MONEY
from ledgerline.sources.writer import materialize

OK = "ok"
INSUFFICIENT = "insufficient_funds"

#: Undecided requests of one account that a single task takes without more ado.
FOLD_LIMIT = 200_000

_CTX = decimal.Context(prec=60)
_ZERO = decimal.Decimal(0)
_NO_LIMIT = decimal.Decimal("Infinity")
_ROOM = "decimal(38,4)"


def _pack(batches: Iterator[pa.RecordBatch], order: str) -> Iterator[pa.RecordBatch]:
    """Turn rows sorted by ``_task`` and order into one compressed row for each task and batch."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        tasks = batch.column("_task").to_numpy()
        ends = [*(np.flatnonzero(np.diff(tasks)) + 1), len(tasks)] if len(tasks) else []
        packed = []
        for start, end in zip([0, *ends], ends):
            rows = batch.slice(start, end - start).drop_columns(["_task"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
                stream.write_batch(rows)
            packed.append((int(tasks[start]), rows.column(order)[0].as_py(), sink.getvalue().to_pybytes()))
        columns = list(zip(*packed)) or [(), (), ()]
        types = (pa.int32(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["_task", "_first", "_rows"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of packed pieces, with their ``_task``."""
    for batch in batches:
        for task, packed in zip(batch.column("_task"), batch.column("_rows")):
            for rows in pa.ipc.open_stream(packed.as_buffer()):
                tasks = pa.repeat(task, rows.num_rows)
                yield pa.RecordBatch.from_arrays([*rows.columns, tasks], names=[*rows.schema.names, "_task"])


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``_task`` of rows sorted by task and order with ``status``; state is the room of the task's accounts and of their cards."""
    task, accounts = None, {}
    for batch in batches:
        tasks = batch.column("_task").to_numpy()
        ends = [*(np.flatnonzero(np.diff(tasks)) + 1), len(tasks)] if len(tasks) else []
        for start, end in zip([0, *ends], ends):
            if tasks[start] != task:
                task, accounts = tasks[start], {}
            rows = batch.slice(start, end - start).drop_columns(["_task"])
            statuses = pa.array(_decide(rows, accounts), pa.string())
            yield pa.RecordBatch.from_arrays([*rows.columns, statuses], names=[*rows.schema.names, "status"])


def _decide(rows: pa.RecordBatch, accounts: dict) -> list[str]:
    """The statuses of rows in order; ``accounts`` holds each account's room, raise of the balance and changes by card."""
    names = ("_account", "_room", "_change", "card_id", "_card_room", "_credited", "_on_balance")
    statuses = []
    for account, first_room, change, card, card_room, credited, on_balance in zip(*(rows.column(c).to_pylist() for c in names)):
        if account not in accounts:
            accounts[account] = [_NO_LIMIT if first_room is None else first_room, _ZERO, {}]
        state = accounts[account]
        room, raised, cards = state
        left = _CTX.add(room, change)
        refused = _CTX.add(left, credited) < 0
        if card_room is not None and not refused:
            card_left = _CTX.add(_CTX.add(card_room, cards.get(card, _ZERO)), change)
            refused = _CTX.add(card_left, _CTX.add(raised, credited)) < 0
        if refused:
            statuses.append(INSUFFICIENT)
            continue
        state[0] = left
        if on_balance:
            state[1] = _CTX.add(raised, change)
        else:
            cards[card] = _CTX.add(cards.get(card, _ZERO), change)
        statuses.append(OK)
    return statuses


def _queued(requests: DataFrame) -> DataFrame:
    """Requests with ``_task``, the fold task that takes their account."""
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return requests.withColumn("_task", F.pmod(F.xxhash64("_account"), F.lit(tasks)).cast("int"))


def _pieces(queued: DataFrame, order: str) -> DataFrame:
    return queued.mapInArrow(lambda batches: _pack(batches, order), "_task int, _first long, _rows binary")


def _packed(requests: DataFrame, order: str) -> DataFrame:
    """Requests as compressed pieces of the queue of each fold task: _task, _first (the piece's lowest order), _rows.

    Ranges of ``order`` are packed apart, so that a busy account's requests are dealt over many tasks.
    """
    return _pieces(_queued(requests).repartitionByRange(order).sortWithinPartitions("_task", order), order)


def _fold_accounts(requests: DataFrame, order: str) -> DataFrame:
    """Decide requests one after another, each account in one task, which sorts them.

    They travel there in compressed pieces, which take a fraction of the rows' space.
    """
    queued = _queued(requests)
    pieces = _pieces(queued.sortWithinPartitions("_task", "_account"), order).repartition("_task")
    return pieces.mapInArrow(_unpack, queued.schema).sortWithinPartitions("_task", order).mapInArrow(_fold, _with_status(requests))


def _fold_busy(requests: DataFrame, order: str) -> DataFrame:
    """As :func:`_fold_accounts`, for accounts with very many requests.

    The task sorts packed pieces, not requests, so its memory stays small however busy an account is.
    """
    pieces = _packed(requests, order).repartition("_task").sortWithinPartitions("_task", "_first")
    return pieces.mapInArrow(lambda batches: _fold(_unpack(batches)), _with_status(requests))


def _with_status(requests: DataFrame) -> StructType:
    return requests.withColumn("status", F.lit(OK)).schema


def _up_to_refusal(requests: DataFrame, order: str) -> tuple[DataFrame, DataFrame]:
    """Each account's requests up to the first refused one, with ``status``, and the later ones with the room left.

    Until a request is refused all have passed, so running sums give the room exactly.
    """
    on_balance = F.when(F.col("_on_balance"), F.col("_change"))
    on_card = F.when(~F.col("_on_balance"), F.col("_change"))
    rows = requests.withColumns({"_card": F.coalesce("card_id", F.lit(-1)), "_raise": on_balance, "_load": on_card})
    rows = running_sums(rows, ["_account"], order, {"_changed": "_change", "_raised": "_raise"})
    rows = running_sums(rows, ["_account", "_card"], order, {"_loaded": "_load"})
    left = F.col("_room") + F.col("_credited") + F.col("_changed")
    card_left = F.col("_card_room") + F.col("_credited") + F.col("_raised") + F.col("_loaded")
    short = F.coalesce(left < 0, F.lit(False)) | F.coalesce(card_left < 0, F.lit(False))
    rows = materialize(rows.withColumn("_short", short), "running-room")

    stops = rows.where("_short").groupBy("_account").agg(F.min(order).alias("_stop"))
    rows = join_busy(rows, stops, "_account", order, "left")
    passed = rows.where(F.col("_stop").isNull() | (F.col(order) < F.col("_stop")))
    refused = rows.where(F.col(order) == F.col("_stop"))
    account_sums = passed.groupBy("_account").agg(F.sum("_change").alias("_spent"), F.sum("_raise").alias("_lifted"))
    card_sums = passed.groupBy("_account", "_card").agg(F.sum("_load").alias("_filled"))
    added = lambda *names: sum((F.coalesce(name, F.lit(0)) for name in names), F.lit(0))
    later = (
        rows.where(F.col(order) > F.col("_stop"))
        .transform(join_busy, account_sums, "_account", order, "left")
        .join(card_sums, ["_account", "_card"], "left")
        .withColumn("_room", (F.col("_room") + added("_spent")).cast(_ROOM))
        .withColumn("_card_room", (F.col("_card_room") + added("_lifted", "_filled")).cast(_ROOM))
    )
    decided = passed.withColumn("status", F.lit(OK)).unionByName(refused.withColumn("status", F.lit(INSUFFICIENT)))
    return decided.select(*requests.columns, "status"), materialize(later.select(*requests.columns), "requests-after-refusal")


def _short_accounts(requests: DataFrame) -> DataFrame:
    """Accounts whose room, or that of a card, may not outlast all requests that take some: _account, _gain, _requests."""
    loss = F.least("_change", F.lit(0))
    by_card = requests.groupBy("_account", "card_id").agg(
        F.first("_room").alias("_room"),
        F.min("_card_room").alias("_card_room"),
        F.sum(loss).alias("_loss"),
        F.sum(F.when(F.col("_on_balance"), loss)).alias("_lowered"),
        F.sum(F.greatest("_change", F.lit(0))).alias("_gain"),
        F.count("*").alias("_requests"),
    )
    over = (F.first("_room") + F.sum("_loss") < 0) | (
        F.min(F.col("_card_room") + F.col("_loss")) + F.coalesce(F.sum("_lowered"), F.lit(0)) < 0
    )
    accounts = by_card.groupBy("_account").agg(over.alias("_over"), F.sum("_gain").alias("_gain"), F.sum("_requests").alias("_requests"))
    return accounts.where("_over").drop("_over")


def busy_accounts(requests: DataFrame, limit: int) -> DataFrame:
    """Accounts with more than ``limit`` requests. There are few: no more than all requests divided by the limit.

    Groups of accounts are counted first, so that only accounts of full groups are counted one by one.
    """
    grouped = requests.select("_account", F.pmod(F.xxhash64("_account"), F.lit(1 << 16)).alias("_group"))
    full = grouped.groupBy("_group").count().where(F.col("count") > limit).select("_group")
    counts = grouped.join(F.broadcast(full), "_group", "left_semi").groupBy("_account").count()
    return counts.where(F.col("count") > limit).select("_account")


def settle_in_order(requests: DataFrame, order: str = "seq", fold_limit: int = FOLD_LIMIT, busiest: float = inf) -> DataFrame:
    """Decide valid requests in ascending ``order`` and add ``status``.

    Needs ``card_id``, ``_account``, ``_room`` (before any request; NULL never
    refuses), ``_change`` and ``_card_room`` (NULL: no rule for the card
    alone). Where credits and changes of the balance itself mix with those of
    cards, ``_credited`` is what credits have added before the request and
    ``_on_balance`` tells that it changes the balance, which gives room to all
    cards. The rooms that come back are of no use; all other columns pass
    through unchanged.

    Requests are folded, one account in one task, unless an account has more
    than ``fold_limit`` of them. Two bounds decide most requests of such busy
    accounts with sums that Spark combines before the shuffle. If the room of an
    account and of its cards outlasts all requests that take some, they all
    pass. Elsewhere, a request that fails even if all that add room had passed is
    refused, and the first bound is applied again.

    If more than ``fold_limit`` requests of an account are still left, running
    sums decide them up to the first refusal, and the bounds are applied again to
    the rest: whatever asks for more than the little room left then fails at
    once. This goes on while it at least halves the requests of the busiest
    account; ``busiest`` is their number in the pass before.
    """
    columns = requests.columns
    if "_credited" not in columns:
        requests = requests.withColumn("_credited", F.lit(0).cast(MONEY)).withColumn("_on_balance", F.lit(False))
    busy = materialize(busy_accounts(requests, fold_limit), "busy-accounts")
    if busy.isEmpty():
        return _fold_accounts(requests, order).select(*columns, "status")
    others = requests.join(F.broadcast(busy), "_account", "left_anti").select(*requests.columns)
    requests = requests.join(F.broadcast(busy), "_account", "left_semi").select(*requests.columns)
    short = materialize(_short_accounts(requests), "short-accounts")
    sure = join_busy(requests, short, "_account", order, "left_anti").withColumn("status", F.lit(OK))
    best = F.col("_room") + F.col("_credited") + F.col("_gain") + F.least("_change", F.lit(0))
    bounded = join_busy(requests, short, "_account", order).withColumn("_hopeless", F.coalesce(best < 0, F.lit(False)))
    bounded = materialize(bounded.select(*requests.columns, "_hopeless"), "requests-of-short-accounts")
    possible = bounded.where(~F.col("_hopeless")).drop("_hopeless")
    contended = materialize(_short_accounts(possible), "contended-accounts")
    refused = bounded.where("_hopeless").withColumn("status", F.lit(INSUFFICIENT))
    passed = join_busy(possible, contended, "_account", order, "left_anti").withColumn("status", F.lit(OK)).unionByName(sure)
    undecided = join_busy(possible, contended, "_account", order, "left_semi")
    most = contended.agg(F.max("_requests")).first()[0] or 0
    if most <= fold_limit:
        rest = _fold_accounts(undecided.unionByName(others), order)
    elif 2 * most > busiest:
        rest = _fold_busy(undecided, order).unionByName(_fold_accounts(others, order))
    else:
        decided, later = _up_to_refusal(undecided, order)
        rest = decided.unionByName(settle_in_order(later.unionByName(others), order, fold_limit, most))
    return refused.unionByName(passed, allowMissingColumns=True).unionByName(rest, allowMissingColumns=True).select(*columns, "status")
