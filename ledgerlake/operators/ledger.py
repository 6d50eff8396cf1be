"""Ledger posting, transfers, account opening and status changes as table
operators: a table of requests in, accepted and rejected rows out.

Checks that do not depend on order (parsing, repeats, unknown accounts,
status, amount, type) are plain column expressions and joins. Only the
balance check depends on order: a refused debit changes what later lines may
do. Transfers are decided in rounds from bounds of the balances (see
:func:`decide_transfers`). Postings need an ordered fold per account, which
streams through sorted partitions with ``mapInPandas``, keeping only running
balances; they are further split into segments of
one account that fold in parallel and are stitched together exactly (see
:func:`_parallel_postings`).
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.components import connected_components
from ledgerlake.functions.expressions import TRANSACTION_TYPES, attach_scalars, conform
from ledgerlake.functions.ranking import global_row_number
from ledgerlake.session import checkpoint_root
from ledgerlake.sources.feed import ARRIVAL_ORDER, mark_repeats, parse_feed

POSTING_SCHEMA = (
    "source_file string, line_no bigint, transaction_id string, account_id bigint, accepted boolean, "
    "reason string, balance_after decimal(28,2)"
)
DEBIT_TYPES = ("Withdrawal", "Payment")


SEGMENT_SCHEMA = (
    "source_file string, line_no bigint, arrived_at timestamp, transaction_id string, account_id bigint, seg int, "
    "transaction_type string, amount decimal(18,2), start decimal(28,2), accepted boolean, reason string, "
    "balance_after decimal(28,2)"
)


def fold_segments(batches):
    """Fold lines sorted by (account, segment, arrival) from each segment's
    ``start`` balance: refuse debits above the balance."""
    current, balance = None, None
    for pdf in batches:
        accepted, reasons, after = [], [], []
        for acct, seg, start, reason, typ, amount in zip(
            pdf["account_id"], pdf["seg"], pdf["start"], pdf["static_reason"], pdf["transaction_type"], pdf["amount"]
        ):
            if (acct, seg) != current:
                current, balance = (acct, seg), Decimal(start)
            if reason is None:
                if typ in DEBIT_TYPES and amount > balance:
                    reason = "insufficient_funds"
                elif typ == "Deposit":
                    balance += amount
                elif typ in DEBIT_TYPES:
                    balance -= amount
            accepted.append(reason is None)
            reasons.append(reason)
            after.append(balance)
        out = pdf[["source_file", "line_no", "arrived_at", "transaction_id", "account_id", "seg", "transaction_type",
                   "amount", "start"]]
        yield out.assign(accepted=accepted, reason=reasons, balance_after=after)


def _fold(rows: DataFrame) -> DataFrame:
    ordered = rows.sortWithinPartitions("account_id", "seg", *ARRIVAL_ORDER)
    return ordered.mapInPandas(fold_segments, SEGMENT_SCHEMA)


def _segment_summaries(folded: DataFrame) -> DataFrame:
    """Per segment: the start it was folded from, the window of start
    balances that keep every decision unchanged, and its net movement.

    With ``r`` the balance after a line minus the start, an accepted debit
    stays accepted while start >= -r, and a refused debit stays refused while
    start < amount - r. Inside the window the whole segment simply shifts.
    """
    r = F.col("balance_after") - F.col("start")
    debit = F.col("transaction_type").isin(*DEBIT_TYPES)
    return folded.groupBy("account_id", "seg").agg(
        F.first("start").alias("start"),
        F.max(F.when(F.col("accepted") & debit, -r)).alias("lo"),
        F.min(F.when(F.col("reason") == "insufficient_funds", F.col("amount") - r)).alias("hi"),
        F.max_by(r, F.struct(*ARRIVAL_ORDER)).alias("end_rel"),
    )


CHAIN_SCHEMA = "account_id bigint, seg int, status string, exact_start decimal(28,2)"


def _chain(pdf: pd.DataFrame) -> pd.DataFrame:
    """Exact start balance of each segment of one account, in order: a
    segment whose window holds its exact start is resolved; the first one
    that does not must be folded again from that start."""
    pdf = pdf.sort_values("seg")
    status, exact = [], []
    balance = Decimal(pdf["opening"].iloc[0])
    blocked = False
    for start, lo, hi, end_rel in zip(pdf["start"], pdf["lo"], pdf["hi"], pdf["end_rel"]):
        if blocked:
            status.append("pending")
            exact.append(None)
            continue
        inside = Decimal(start) == balance or (
            (lo is None or pd.isna(lo) or balance >= lo) and (hi is None or pd.isna(hi) or balance < hi)
        )
        exact.append(balance)
        if inside:
            status.append("resolved")
            balance = balance + (Decimal(end_rel) if end_rel is not None and not pd.isna(end_rel) else Decimal(0))
        else:
            status.append("refold")
            blocked = True
    return pd.DataFrame({"account_id": pdf["account_id"].to_numpy(), "seg": pdf["seg"].to_numpy(),
                         "status": status, "exact_start": exact})


def _parallel_postings(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Ordered per-account fold in parallel, also within one busy account.

    Lines are range-partitioned on (account, arrival), so an account's lines
    may span several consecutive partitions (segments). Every segment is
    folded at once from a guess of its start: the opening balance plus the
    net of earlier segments as if all their lines were accepted (a lower
    bound, as refusals only keep money in). Only accounts spanning several
    segments (at most one per partition boundary, plus very busy accounts)
    are then chained: segments whose exact start lies in their window shift
    as a whole; others are folded again from the exact start, round by round.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        rows.repartitionByRange(n, "account_id", *ARRIVAL_ORDER)
        .withColumn("seg", F.spark_partition_id())
        .checkpoint()
    )
    net_all = (
        F.when(F.col("static_reason").isNotNull(), F.lit(0))
        .when(F.col("transaction_type") == "Deposit", F.col("amount"))
        .when(F.col("transaction_type").isin(*DEBIT_TYPES), -F.col("amount"))
        .otherwise(F.lit(0))
    )
    segs = ranged.groupBy("account_id", "seg").agg(F.sum(net_all).alias("net"), F.first("opening").alias("opening"))
    per_account = Window.partitionBy("account_id")
    # Accounts crossing a partition boundary: at most two segments per
    # boundary, so this table is bounded by the partition count.
    multi = segs.withColumn("_segs", F.count(F.lit(1)).over(per_account)).where(F.col("_segs") > 1)
    before = per_account.orderBy("seg").rowsBetween(Window.unboundedPreceding, -1)
    multi = multi.withColumn(
        "guess", (F.col("opening") + F.coalesce(F.sum("net").over(before), F.lit(0))).cast("decimal(28,2)")
    ).checkpoint()
    guesses = multi.select("account_id", "seg", "guess")
    first = _fold(
        ranged.join(F.broadcast(guesses), ["account_id", "seg"], "left").withColumn(
            "start", F.coalesce(F.col("guess"), F.col("opening")).cast("decimal(28,2)")
        )
    ).checkpoint()
    multi_keys = multi.select("account_id", "seg")
    summaries = _segment_summaries(first.join(F.broadcast(multi_keys), ["account_id", "seg"], "left_semi"))
    summaries = summaries.join(F.broadcast(multi.select("account_id", "seg", "opening")), ["account_id", "seg"]).checkpoint()
    redone = None
    redone_keys = spark.createDataFrame([], "account_id bigint, seg int")
    chain = None
    for _ in range(n + 1):
        chain = summaries.groupBy("account_id").applyInPandas(_chain, CHAIN_SCHEMA).checkpoint()
        todo = chain.where(F.col("status") == "refold").select("account_id", "seg", "exact_start")
        if not todo.take(1):
            break
        again = _fold(
            ranged.join(F.broadcast(todo), ["account_id", "seg"]).withColumn("start", F.col("exact_start"))
        ).checkpoint()
        redone = again if redone is None else redone.unionByName(again)
        keys = todo.select("account_id", "seg")
        redone_keys = redone_keys.unionByName(keys)
        fresh = _segment_summaries(again).join(F.broadcast(multi.select("account_id", "seg", "opening")), ["account_id", "seg"])
        summaries = summaries.join(F.broadcast(keys), ["account_id", "seg"], "left_anti").unionByName(fresh).checkpoint()
    result = first.join(F.broadcast(redone_keys), ["account_id", "seg"], "left_anti")
    if redone is not None:
        result = result.unionByName(redone)
    shift = chain.select("account_id", "seg", "exact_start")
    result = result.join(F.broadcast(shift), ["account_id", "seg"], "left").withColumn(
        "balance_after",
        (F.col("balance_after") + F.coalesce(F.col("exact_start") - F.col("start"), F.lit(0))).cast("decimal(28,2)"),
    )
    return conform(result, POSTING_SCHEMA)


def with_static_reasons(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's ``opening`` balance, whether it is ``known``, and ``static_reason``:
    why a line is refused whatever the balance is, or null."""
    acc = accounts.select(
        "account_id", F.col("balance").cast("decimal(28,2)").alias("opening"), F.col("status").alias("_status")
    )
    x = lines.join(acc, "account_id", "left").withColumn("known", F.col("parsed") & F.col("opening").isNotNull())
    static = (
        F.when(~F.col("parsed"), "unparseable")
        .when(F.col("is_repeat"), "duplicate")
        .when(~F.col("known"), "unknown_account")
        .when(F.coalesce(F.col("_status") != "Active", F.lit(True)), "not_active")
        .when(F.col("amount") <= 0, "bad_amount")
        .when(~F.coalesce(F.col("transaction_type").isin(*TRANSACTION_TYPES), F.lit(False)), "bad_type")
    )
    return x.withColumn("static_reason", static).drop("_status")


def post_lines(lines: DataFrame, accounts: DataFrame, partitions: int | None = None) -> DataFrame:
    """Post parsed lines (from :func:`parse_feed` plus ``is_repeat``) against
    account balances in arrival order per account."""
    x = with_static_reasons(lines, accounts)
    direct = x.where(~F.col("known")).select(
        "source_file",
        "line_no",
        "transaction_id",
        "account_id",
        F.lit(False).alias("accepted"),
        "static_reason",
        F.lit(None).cast("decimal(28,2)").alias("balance_after"),
    ).withColumnRenamed("static_reason", "reason")
    to_fold = x.where(F.col("known")).select(
        "source_file", "line_no", "transaction_id", "account_id", "transaction_type", "amount", "opening",
        "static_reason", "arrived_at",
    )
    return conform(direct, POSTING_SCHEMA).unionByName(_parallel_postings(to_fold, partitions))


def post_transactions(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """One result row per feed line: accepted or the first failing reason,
    and the account balance after the line."""
    lines = mark_repeats(parse_feed(feed))
    return post_lines(lines, accounts)


def transaction_log(accepted: DataFrame, user: str, at) -> DataFrame:
    """Audit rows for accepted postings with who and when."""
    return accepted.select(
        "transaction_id", "account_id", "transaction_type", "amount",
        F.lit(user).alias("logged_by"), F.lit(at).cast("timestamp").alias("logged_at"),
    )


# ---- transfers ------------------------------------------------------------------

TRANSFER_SCHEMA = (
    "source_file string, line_no bigint, transaction_id string, from_account_id bigint, to_account_id bigint, "
    "amount decimal(18,2), accepted boolean, reason string, from_balance_after decimal(28,2), "
    "to_balance_after decimal(28,2)"
)


PLAIN_ROUNDS = 12  # rounds over balance bounds before the transfers still open are replayed


def _balances_before(transfers: DataFrame) -> DataFrame:
    """Both sides of each transfer, with what is known of the account's balance before it.

    ``settled`` counts accepted transfers only. ``going`` and ``coming`` add up
    earlier transfers still open, out of and into the account. Sums run over
    one delivery at a time and over one row per earlier delivery, so a very
    busy account is spread over many tasks.
    """
    sides = [
        transfers.withColumns(
            {"account_id": F.col(f"{side}_account_id"), "opening": F.col(f"{side}_open"), "is_source": F.lit(side == "from")}
        )
        for side in ("from", "to")
    ]
    amount, is_open, is_source = F.col("amount").cast("decimal(28,2)"), F.col("accepted").isNull(), F.col("is_source")
    parts = {
        "settled": F.when(F.col("accepted"), F.when(is_source, -amount).otherwise(amount)),
        "going": F.when(is_open & is_source, amount),
        "coming": F.when(is_open & ~is_source, amount),
    }
    entries = sides[0].unionByName(sides[1]).where("account_id is not null").withColumns({f"_{n}": F.coalesce(v, F.lit(0)) for n, v in parts.items()})
    delivery = ["account_id", "arrived_at", "source_file"]
    earlier = Window.partitionBy("account_id").orderBy("arrived_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    carried = entries.groupBy(*delivery).agg(*[F.sum(f"_{n}").alias(n) for n in parts])
    carried = carried.select(*delivery, *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_earlier_{n}") for n in parts])
    before = Window.partitionBy(*delivery).orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    sums = {n: F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)) + F.col(f"_earlier_{n}") for n in parts}
    sums["settled"] = sums["settled"] + F.col("opening")
    out = entries.join(carried, delivery).withColumns({n: v.cast("decimal(28,2)") for n, v in sums.items()})
    return out.drop(*[f"{p}_{n}" for n in parts for p in ("", "_earlier")])


def _replay(batches):
    """Decide open transfers in order: what they move comes on top of the settled balance."""
    group, moved = None, {}
    for pdf in batches:
        accepted = []
        for of, source, target, amount, settled in zip(
            pdf["component"], pdf["from_account_id"], pdf["to_account_id"], pdf["amount"], pdf["settled"]
        ):
            if of != group:
                group, moved = of, {}
            enough = settled + moved.get(source, 0) >= amount
            accepted.append(enough)
            if enough:
                moved[source] = moved.get(source, 0) - amount
                moved[target] = moved.get(target, 0) + amount
        yield pdf.drop(columns=["component", "settled"]).assign(accepted=accepted)


def decide_transfers(transfers: DataFrame) -> DataFrame:
    """Which transfers their source account can pay for, one after the other in arrival order.

    A transfer is accepted if its source has enough even when every earlier
    open transfer out of it goes through and none into it does. It is refused if
    the source has too little even in the opposite case. The others stay open
    for the next round, which knows more. The first open transfer of any account
    whose sources are all settled is always decided, and most rounds decide
    nearly all. What is left after ``PLAIN_ROUNDS`` is replayed by groups of
    accounts that open transfers link.
    """
    columns = transfers.columns
    state = transfers.withColumn("accepted", F.lit(None).cast("boolean")).checkpoint()
    for _ in range(PLAIN_ROUNDS):
        low, high = F.col("settled") - F.col("going"), F.col("settled") + F.col("coming")
        verdict = F.when(low >= F.col("amount"), True).when(high < F.col("amount"), False)
        known = _balances_before(state).where("is_source")
        state = known.select(*columns, F.coalesce("accepted", verdict).alias("accepted")).checkpoint()
        if state.where("accepted is null").isEmpty():
            return state
    left = _balances_before(state).where("is_source and accepted is null").select(*state.columns, "settled").checkpoint()
    groups = connected_components(left.select(F.col("from_account_id").alias("a"), F.col("to_account_id").alias("b")))
    ordered = left.join(groups.withColumnRenamed("node", "from_account_id"), "from_account_id").select(*state.columns, "settled", "component")
    ordered = ordered.repartition("component").sortWithinPartitions("component", *ARRIVAL_ORDER)
    return state.where("accepted is not null").unionByName(ordered.mapInPandas(_replay, state.schema)).checkpoint()


def account_groups(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``label`` (smallest member) of the groups of accounts that transfers link."""
    linked = connected_components(edges).withColumnRenamed("component", "label")
    alone = nodes.select("node").distinct().join(linked, "node", "left_anti")
    return linked.unionByName(alone.withColumn("label", F.col("node")))


def apply_transfers(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Execute Transfer lines as if one at a time in arrival order, but in parallel."""
    lines = parse_feed(feed).where(F.col("parsed") & (F.col("transaction_type") == "Transfer"))
    bal = accounts.select("account_id", F.col("balance").cast("decimal(28,2)").alias("bal"))
    x = (
        lines.select(
            *ARRIVAL_ORDER, "transaction_id",
            F.col("account_id").alias("from_account_id"), F.col("related_account_id").alias("to_account_id"), "amount",
        )
        .join(bal.withColumnRenamed("account_id", "from_account_id").withColumnRenamed("bal", "from_open"), "from_account_id", "left")
        .join(bal.withColumnRenamed("account_id", "to_account_id").withColumnRenamed("bal", "to_open"), "to_account_id", "left")
    )
    static = (
        F.when(F.col("amount") <= 0, "bad_amount")
        .when(F.col("to_account_id") == F.col("from_account_id"), "same_account")
        .when(F.col("from_open").isNull() | F.col("to_open").isNull(), "unknown_account")
    )
    checkpoint_root(feed.sparkSession)
    x = x.withColumn("static_reason", static).checkpoint()
    decided = decide_transfers(x.where("static_reason is null"))
    refused = x.where("static_reason is not null").withColumn("accepted", F.lit(False))
    # The balance after a line is the one before it plus what the line moves.
    sides = _balances_before(decided.unionByName(refused.select(*decided.columns)))
    moves = F.when(~F.col("accepted"), 0).when(F.col("is_source"), -F.col("amount")).otherwise(F.col("amount"))
    after = F.col("settled") + moves
    kept = ["transaction_id", "from_account_id", "to_account_id", "amount", "accepted", "static_reason"]
    out = sides.withColumn("after", after).groupBy("source_file", "line_no").agg(
        F.max(F.struct(*kept)).alias("line"),
        F.max(F.when(F.col("is_source"), F.col("after"))).alias("from_balance_after"),
        F.max(F.when(~F.col("is_source"), F.col("after"))).alias("to_balance_after"),
    )
    reason = F.when(~F.col("accepted"), F.coalesce("static_reason", F.lit("insufficient_funds")))
    return conform(out.select("*", "line.*").withColumn("reason", reason), TRANSFER_SCHEMA)


def transfer_ledger_rows(transfers: DataFrame) -> DataFrame:
    """One Transfer row on the source account per accepted request."""
    return transfers.where(F.col("accepted")).select(
        "transaction_id", F.col("from_account_id").alias("account_id"), F.lit("Transfer").alias("transaction_type"),
        "amount", F.col("to_account_id").alias("related_account_id"),
    )


def balances_after_transfers(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """New account balances: opening balance plus net accepted transfers.
    Sums are order-free, so this is a plain aggregate."""
    ok = transfers.where(F.col("accepted"))
    moves = ok.select(F.col("from_account_id").alias("account_id"), (-F.col("amount")).alias("d")).unionByName(
        ok.select(F.col("to_account_id").alias("account_id"), F.col("amount").alias("d"))
    ).groupBy("account_id").agg(F.sum("d").alias("net"))
    return accounts.join(moves, "account_id", "left").withColumn(
        "balance", (F.col("balance") + F.coalesce("net", F.lit(0))).cast("decimal(28,2)")
    ).drop("net")


# ---- account lifecycle ---------------------------------------------------------------


def distinct_requests(requests: DataFrame, actions) -> DataFrame:
    """Requests with the given actions, one row per request id."""
    return requests.where(F.col("action").isin(*actions)).dropDuplicates(["request_id"])


def open_accounts(requests: DataFrame, customers: DataFrame, branches: DataFrame, accounts: DataFrame) -> DataFrame:
    """Open accounts from requests: check customer, branch and type; accepted
    requests get a new 10-digit id after the largest existing one."""
    req = distinct_requests(requests, ["Open"])
    cust = customers.select(F.col("customer_id").alias("_c")).distinct()
    br = branches.select(F.col("branch_id").alias("_b")).distinct()
    x = req.join(cust, req["customer_id"] == cust["_c"], "left").join(F.broadcast(br), req["branch_id"] == br["_b"], "left")
    reason = (
        F.when(F.col("_c").isNull(), "unknown_customer")
        .when(F.col("_b").isNull(), "unknown_branch")
        .when(~F.coalesce(F.col("account_type").isin("Checking", "Savings", "Credit"), F.lit(False)), "bad_type")
    )
    x = x.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    ok = global_row_number(x.where(F.col("accepted")), [F.col("request_id").asc()], "_n")
    base = accounts.agg(F.greatest(F.max("account_id"), F.lit(999_999_999)).cast("long").alias("_base"))
    ok = attach_scalars(ok, base).withColumn("new_account_id", F.col("_base") + F.col("_n"))
    bad = x.where(~F.col("accepted")).withColumn("new_account_id", F.lit(None).cast("long"))
    y = ok.unionByName(bad, allowMissingColumns=True)
    pos = F.coalesce(F.col("amount") > 0, F.lit(False))
    out = y.select(
        "request_id", "customer_id", "branch_id", "account_type", "accepted", "reason", "new_account_id",
        F.when(F.col("accepted"), F.to_date("requested_at")).alias("open_date"),
        F.when(F.col("accepted"), F.when(pos, F.col("amount")).otherwise(F.lit(0))).alias("opening_balance"),
        (F.col("accepted") & pos).alias("deposit_created"),
    )
    return conform(
        out,
        "request_id bigint, customer_id bigint, branch_id bigint, account_type string, accepted boolean, "
        "reason string, new_account_id bigint, open_date date, opening_balance decimal(18,2), deposit_created boolean",
    )


STATUS_OF_ACTION = {"Suspend": "Suspended", "Close": "Closed", "Reactivate": "Active"}


def set_account_status(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Apply status requests; per account the last request (time, then id) wins."""
    req = distinct_requests(requests, list(STATUS_OF_ACTION)).join(accounts.select("account_id"), "account_id", "left_semi")
    last = req.groupBy("account_id").agg(F.max_by("action", F.struct("requested_at", "request_id")).alias("_action"))
    mapping = F.create_map(*[F.lit(x) for kv in STATUS_OF_ACTION.items() for x in kv])
    out = accounts.select("account_id", F.col("status").alias("old_status")).join(last, "account_id", "left")
    out = out.withColumn("new_status", F.coalesce(mapping[F.col("_action")], F.col("old_status")))
    out = out.withColumn("changed", ~F.col("new_status").eqNullSafe(F.col("old_status")))
    return conform(out, "account_id bigint, old_status string, new_status string, changed boolean")


def account_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """INSERT, DELETE and UPDATE audit rows between two account states."""
    b = before.select("account_id", F.col("balance").alias("old_balance"), F.col("status").alias("old_status"))
    a = after.select("account_id", F.col("balance").alias("new_balance"), F.col("status").alias("new_status"))
    j = b.join(a, "account_id", "full_outer")
    j = j.join(before.select("account_id", F.lit(True).alias("_in_b")), "account_id", "left").join(
        after.select("account_id", F.lit(True).alias("_in_a")), "account_id", "left"
    )
    action = (
        F.when(F.col("_in_b").isNull(), "INSERT")
        .when(F.col("_in_a").isNull(), "DELETE")
        .when(
            ~F.col("old_balance").eqNullSafe(F.col("new_balance")) | ~F.col("old_status").eqNullSafe(F.col("new_status")),
            "UPDATE",
        )
    )
    out = j.withColumn("action", action).where(F.col("action").isNotNull())
    return conform(
        out,
        "account_id bigint, action string, old_balance decimal(28,2), new_balance decimal(28,2), "
        "old_status string, new_status string",
    )


def day_end_accounts(feed: DataFrame, requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts after the day's postings (last accepted balance) and status requests."""
    lines = mark_repeats(parse_feed(feed))
    posted = post_lines(lines, accounts)
    order = lines.select("source_file", "line_no", *[c for c in ARRIVAL_ORDER if c not in ("source_file", "line_no")])
    last = (
        posted.where(F.col("accepted"))
        .join(order, ["source_file", "line_no"])
        .groupBy("account_id")
        .agg(F.max_by("balance_after", F.struct(*ARRIVAL_ORDER)).alias("_posted"))
    )
    status = set_account_status(requests, accounts).select("account_id", "new_status")
    return (
        accounts.join(last, "account_id", "left")
        .join(status, "account_id", "left")
        .withColumn("balance", F.coalesce(F.col("_posted").cast("decimal(28,2)"), F.col("balance").cast("decimal(28,2)")))
        .withColumn("status", F.col("new_status"))
        .drop("_posted", "new_status")
    )


def guard_account_status(ct: DataFrame) -> DataFrame:
    """Each transaction accepted only if its account is exactly Active."""
    out = ct.select(
        "transaction_id", "account_id", "account_status",
        F.coalesce(F.col("account_status") == "Active", F.lit(False)).alias("accepted"),
    )
    return conform(out, "transaction_id string, account_id bigint, account_status string, accepted boolean")
