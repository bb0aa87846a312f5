"""Groups of accounts tied together by vendor links and shared codes, and their exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import net_amount, sum_money
from ..operators.documents import RECONCILED
from ..operators.graph import connected_components
from ..sources.schema import CUSTOMER, TOTAL, VENDOR
from ..sources.tables import ErpTables, load_tables
from .report import report_rows


def _node(type_col: str | F.Column, id_col: str | F.Column) -> F.Column:
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.concat(t.cast("string"), F.lit(":"), F.rtrim(i))


def account_edges(t: ErpTables) -> DataFrame:
    """Edges between accounts: every vendor link, and vendor–customer pairs sharing one code."""
    links = t.relations.select(_node("vendor_type_code", "vendor_code").alias("src"),
                               _node(F.lit(CUSTOMER), "account_id").alias("dst"))
    vendors = t.master.where(F.col("account_type_code") == VENDOR).select("account_id").distinct()
    customers = (t.master.where(F.col("account_type_code") == CUSTOMER)
                 .select("account_id").distinct())
    shared = vendors.join(customers, "account_id").select(
        _node(F.lit(VENDOR), "account_id").alias("src"),
        _node(F.lit(CUSTOMER), "account_id").alias("dst"))
    return links.unionByName(shared)


def components_of(t: ErpTables) -> DataFrame:
    comp = connected_components(account_edges(t))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    parts = F.split(F.col("node"), ":", 2)
    return (comp.join(sizes, "component")
            .select("node", parts[0].cast("int").alias("account_type_code"),
                    parts[1].alias("account_id"), F.col("component").alias("group_id"),
                    "group_size"))


def account_group_components(spark: SparkSession, location: str) -> DataFrame:
    """Each linked account with the connected group it belongs to."""
    return components_of(load_tables(spark, location))


def group_exposure(spark: SparkSession, location: str) -> DataFrame:
    """Consolidated ledger balance and reconciled open amount per group of two or more accounts."""
    t = load_tables(spark, location)
    groups = components_of(t).where(F.col("group_size") >= 2)
    key = ["account_type_code", "account_id"]
    ledger = (t.postings.groupBy(*key)
              .agg(F.sum(net_amount("amount_debit", "amount_credit")).alias("__net")))
    ledger_net = (groups.join(ledger, key, "left").groupBy("group_id", "group_size")
                  .agg(sum_money("__net").alias("ledger_net")))
    open_by = (report_rows(t, mode=RECONCILED, columns=["CustomerCode", "RemainingInvoiceBalance"])
               .groupBy(F.col("CustomerCode").alias("account_id"))
               .agg(F.sum("RemainingInvoiceBalance").alias("__open"))
               .withColumn("account_type_code", F.lit(CUSTOMER)))
    opened = (groups.join(open_by, key).groupBy("group_id")
              .agg(F.sum("__open").alias("__open")))
    return (ledger_net.join(opened, "group_id", "left")
            .select("group_id", "group_size", "ledger_net",
                    F.coalesce(F.col("__open"), F.lit(0)).cast(TOTAL).alias("open_amount")))
