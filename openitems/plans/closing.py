"""Closing a year: the ledger starts anew with one opening entry per account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import as_date, sum_money
from ..operators.ranking import global_rank
from ..sources.curated import run_folder
from ..sources.published import publish, read_published
from ..sources.schema import SCHEMAS
from ..sources.tables import ErpTables, load_tables

LAST_CLOSED = dt.date(2024, 12, 31)
ACCOUNT = ["account_type_code", "account_id"]
# What closing a year writes: the ledger to use from now on, its opening entries, and what they replace.
LEDGER, OPENING, ARCHIVE = "general_ledger", "opening_entries", "archive"


class BalanceChanged(ValueError):
    """An account's debits or credits differ between the old and the new ledger."""


def opening_entries(closed: DataFrame) -> DataFrame:
    """Debits and credits of each account's closed ledger rows, and how many rows there are."""
    return closed.groupBy(*ACCOUNT).agg(
        sum_money("amount_debit").alias("amount_debit"), sum_money("amount_credit").alias("amount_credit"),
        F.count(F.lit(1)).alias("replaced_rows"), F.max("entered_at").alias("entered_at"))


def require_equal_balances(before: DataFrame, after: DataFrame) -> None:
    """Raise ``BalanceChanged`` unless both ledgers have the same totals for the same accounts."""
    sides = [df.select(*ACCOUNT, *[(F.coalesce(F.col(c), F.lit(0)) * sign).alias(c)
                                   for c in ("amount_debit", "amount_credit")], F.lit(sign).alias("side"))
             for df, sign in ((before, 1), (after, -1))]
    changed = sides[0].unionByName(sides[1]).groupBy(*ACCOUNT).agg(
        F.sum("amount_debit").alias("debit"), F.sum("amount_credit").alias("credit"),
        F.min("side").alias("low"), F.max("side").alias("high")).where(
        (F.col("debit") != 0) | (F.col("credit") != 0) | (F.col("low") == F.col("high"))).limit(5).collect()
    if changed:
        raise BalanceChanged("; ".join(f"account {r.account_type_code}|{r.account_id}: debit off by "
                                       f"{r.debit}, credit by {r.credit}" for r in changed))


def carry_forward(t: ErpTables, folder: str, year_end: dt.date | str = LAST_CLOSED) -> DataFrame:
    """Replace ledger rows posted up to ``year_end`` by one opening entry per account, posted on it.

    The new ledger, its opening entries and an archive of the replaced rows appear in ``folder``
    together, once no account's debits or credits have changed; until then whoever reads the folder
    finds what was there before. The ledger it was made from is left as it is. An opening entry counts
    as entered when the last row it replaces was.
    """
    closed = F.coalesce(F.col("posting_date") <= as_date(year_end), F.lit(False))
    replaced, staying = t.ledger.where(closed), t.ledger.where(~closed)
    last_id = t.ledger.agg(F.coalesce(F.max("ledger_id"), F.lit(0))).first()[0]
    opening = global_rank(opening_entries(replaced), [F.col(c).asc_nulls_last() for c in ACCOUNT], "ledger_id")
    opening = opening.withColumn("ledger_id", F.col("ledger_id") + last_id).withColumn(
        "posting_date", as_date(year_end))
    entries = opening.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[LEDGER].fields])
    publish(t.spark, folder, {LEDGER: staying.unionByName(entries), OPENING: opening, ARCHIVE: replaced},
            check=lambda written: require_equal_balances(t.ledger, written[LEDGER]))
    return read_published(t.spark, folder, OPENING)


def year_end_carry_forward(spark: SparkSession, location: str,
                           year_end: dt.date | str = LAST_CLOSED) -> DataFrame:
    """Close a year in the shared work area, so that later reports read less yet show the same.

    Returns the opening entries.
    """
    return carry_forward(load_tables(spark, location), run_folder(spark, "closed_ledger", location), year_end).select(
        *ACCOUNT, "amount_debit", "amount_credit", "replaced_rows")


YEAR_END_CARRY_FORWARD_SQL = f"""
SELECT account_type_code, rtrim(account_id, ' ') AS account_id, coalesce(sum(amount_debit), 0) AS amount_debit,
       coalesce(sum(amount_credit), 0) AS amount_credit, count(*) AS replaced_rows
FROM (SELECT DISTINCT * FROM general_ledger) WHERE posting_date <= DATE '{LAST_CLOSED}' GROUP BY 1, 2"""
