"""Which payment settled which invoice, per account: oldest first, or equal amounts first.

Oldest first, the invoices and the payments of an account are laid end to end on one money axis, each in
its own order, and an invoice and a payment are paired where their intervals overlap. The ends of all
intervals, merged into one sorted list, cut the axis into pieces that belong to one invoice and one payment
each: those after as many invoices and payments as end before the piece. Two running counts therefore name
every pair, and there are never more pieces than intervals, however uneven the amounts.

All running sums and counts are taken over ranges (``operators/fifo``), so no account has to fit into one
task. Everything is whole cents in 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.schema import TOTAL
from .fifo import in_ranges, running

ACCOUNT = ["account_type_code", "account_id"]


def _cents(c: str) -> Column:
    return (F.col(c) * F.lit(100)).cast("long")


def invoices_of(docs: DataFrame) -> DataFrame:
    """Documents with a positive amount and a known account."""
    return docs.where(F.col("current_balance") > 0).dropna(subset=ACCOUNT).select(
        *ACCOUNT, "transaction_id", "transaction_date", "reference_number", "payment_due_date",
        "current_balance")


def receipts_of(payments: DataFrame) -> DataFrame:
    """Payments with a positive amount and a known account."""
    return payments.where(F.col("amount") > 0).dropna(subset=ACCOUNT).select(
        *ACCOUNT, "payment_id", "payment_date", "amount")


def _laid_out(rows: DataFrame, amount: str, order: list[str], prefix: str) -> DataFrame:
    """Number the rows of each account in order and place them end to end, all in cents."""
    by = [F.col(c).asc_nulls_last() for c in order]
    ranged = in_ranges(rows.withColumn("__cents", _cents(amount)).withColumn("__one", F.lit(1)),
                       [*ACCOUNT, *by])
    laid = running(ranged, ACCOUNT, by, {f"{prefix}_end": "__cents", f"{prefix}_no": "__one"})
    return laid.withColumn(f"{prefix}_start", F.col(f"{prefix}_end") - F.col("__cents")).drop(
        "__cents", "__one", "__range")


def match_payments(docs: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoice–payment pairs with the amount applied, oldest invoice and payment first.

    ``docs`` and ``payments`` are de-duplicated, conformed tables. Invoices are documents with a
    positive amount; payments are rows with a positive amount; rows without account type or ID
    take no part.
    """
    inv = _laid_out(invoices_of(docs), "current_balance",
                    ["transaction_date", "reference_number", "transaction_id"], "i")
    pay = _laid_out(receipts_of(payments), "amount", ["payment_date", "payment_id"], "p")
    one, none = F.lit(1), F.lit(0)
    ends = (inv.select(*ACCOUNT, F.col("i_end").alias("__at"), one.alias("__i"), none.alias("__p"))
            .unionByName(pay.select(*ACCOUNT, F.col("p_end").alias("__at"), none.alias("__i"), one.alias("__p")))
            .groupBy(*ACCOUNT, "__at").agg(F.max("__i").alias("__i"), F.max("__p").alias("__p")))
    counted = running(in_ranges(ends, [*ACCOUNT, "__at"]), ACCOUNT, [F.col("__at")],
                      {"__ni": "__i", "__np": "__p"})
    # The piece that ends here belongs to the intervals that end here or later.
    pieces = counted.select(*ACCOUNT, (F.col("__ni") + 1 - F.col("__i")).alias("i_no"),
                            (F.col("__np") + 1 - F.col("__p")).alias("p_no"))
    pairs = pieces.join(inv, [*ACCOUNT, "i_no"]).join(pay, [*ACCOUNT, "p_no"])
    applied = F.least("i_end", "p_end") - F.greatest("i_start", "p_start")
    return pairs.select(*ACCOUNT, "transaction_id", "payment_id",
                        (applied.cast(TOTAL) / F.lit(100)).cast(TOTAL).alias("applied_amount"),
                        "transaction_date", "payment_due_date", "payment_date")


def match_equal_amounts(docs: DataFrame, payments: DataFrame) -> DataFrame:
    """Pairs of a payment and the invoice it probably was meant for: one of exactly its amount.

    Payments are taken by date. Each settles the oldest invoice of its account and amount that is not
    younger than the payment and not settled yet. Rows without a date take no part.

    That is a queue for each account and amount. Along the dates, invoices first, let ``balance`` be the
    payments so far less the invoices so far: a payment that lifts it to a new high above zero has come
    before its invoice and finds none. So the high counts the payments that found none, and the n-th
    payment that finds an invoice settles the n-th invoice.
    """
    queue = [*ACCOUNT, "amount"]
    inv = invoices_of(docs).where(F.col("transaction_date").isNotNull()).select(
        *ACCOUNT, F.col("current_balance").alias("amount"), F.col("transaction_date").alias("__date"),
        F.lit(0).alias("__p"), "reference_number", F.col("transaction_id").alias("__id"))
    pay = receipts_of(payments).where(F.col("payment_date").isNotNull()).select(
        *ACCOUNT, "amount", F.col("payment_date").alias("__date"), F.lit(1).alias("__p"),
        F.lit(None).cast("string").alias("reference_number"), F.col("payment_id").alias("__id"))
    order = [F.col("__date"), F.col("__p"), F.col("reference_number").asc_nulls_last(), F.col("__id")]
    events = in_ranges(inv.unionByName(pay).withColumn("__i", 1 - F.col("__p")), [*queue, *order])
    counted = running(events, queue, order, {"__ni": "__i", "__np": "__p"}).withColumn(
        "__balance", F.greatest(F.col("__np") - F.col("__ni"), F.lit(0)))
    highs = running(counted, queue, order, {"__high": "__balance"}, F.max)
    found = highs.where(F.col("__p") == 1).select(
        *queue, (F.col("__np") - F.col("__high")).alias("__n"), "__high", F.col("__id").alias("payment_id"))
    # Payments that found none repeat the number of the last that did, with a higher count of misses.
    found = found.groupBy(*queue, "__n").agg(F.min_by("payment_id", "__high").alias("payment_id"))
    taken = highs.where(F.col("__p") == 0).select(*queue, F.col("__ni").alias("__n"),
                                                  F.col("__id").alias("transaction_id"))
    return found.join(taken, [*queue, "__n"]).select(
        *ACCOUNT, "transaction_id", "payment_id", F.col("amount").cast(TOTAL).alias("applied_amount"))


def apply_cash(docs: DataFrame, payments: DataFrame) -> DataFrame:
    """Settle invoices of equal amount first, and what is left oldest first; ``rule`` tells which."""
    ensure_checkpoint_dir(docs.sparkSession)
    exact = match_equal_amounts(docs, payments).checkpoint()
    rest = match_payments(docs.join(exact.select("transaction_id"), "transaction_id", "left_anti"),
                          payments.join(exact.select("payment_id"), "payment_id", "left_anti"))
    return exact.withColumn("rule", F.lit("exact")).unionByName(
        rest.select(*exact.columns, F.lit("oldest_first").alias("rule")))
