"""The document rows the aging report ages: own customer documents plus linked-vendor documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_blank
from ..sources.schema import CUSTOMER, TOTAL, VENDOR

LITERAL = "literal"
RECONCILED = "reconciled"


def accounts_of_type(master: DataFrame, type_code: int) -> DataFrame:
    """Distinct account IDs of one account type."""
    return (master.where(F.col("account_type_code") == type_code)
            .select("account_id").distinct())


def owned_documents(docs: DataFrame, master: DataFrame, relations: DataFrame,
                    mode: str = LITERAL) -> DataFrame:
    """Tag documents with the customer they are aged under and their owner.

    Customer rows are type-3 documents of a type-3 master account. Vendor rows pair a document with
    every link whose vendor type and code match the document's account and whose vendor code has a
    type-1 master row; they are aged under the linked customer but owned by the vendor. Rows with a
    blank owner are dropped. ``reconciled`` only uses type-1 links and documents.

    Adds ``branch``, ``customer_code``, ``owner_type_code`` and ``owner_id`` to the document columns.
    """
    # One pass over the documents: each document meets a flag for its own customer master row and
    # the list of customers its account is linked to as a vendor, then is exploded to one row per
    # target. Both lookups are tables of accounts, not of documents.
    customers = accounts_of_type(master, CUSTOMER).select(
        F.col("account_id").alias("__cust"), F.lit(True).alias("__is_customer"))
    vendors = accounts_of_type(master, VENDOR).withColumnRenamed("account_id", "__vcode")
    links = relations.select(F.col("vendor_type_code").alias("__vtype"),
                             F.col("vendor_code").alias("__vcode"),
                             F.col("account_id").alias("__customer"))
    if mode == RECONCILED:
        links = links.where(F.col("__vtype") == VENDOR)
    linked = (links.join(vendors, "__vcode", "left_semi").distinct()
              .groupBy("__vtype", "__vcode")
              .agg(F.array_sort(F.collect_list("__customer")).alias("__customers")))

    own_ok = (F.col("account_type_code") == CUSTOMER) & F.col("__is_customer").isNotNull()
    own = F.when(own_ok, F.array(F.struct(
        F.lit("customer").alias("branch"), F.col("account_id").alias("customer_code"),
        F.lit(CUSTOMER).alias("owner_type_code"), F.col("account_id").alias("owner_id"))))
    as_vendor = F.transform(F.col("__customers"), lambda c: F.struct(
        F.lit("vendor").alias("branch"), c.alias("customer_code"),
        F.lit(VENDOR).alias("owner_type_code"), F.col("__vcode").alias("owner_id")))
    empty = F.array().cast("array<struct<branch:string,customer_code:string,"
                           "owner_type_code:int,owner_id:string>>")
    targets = F.concat(F.coalesce(own, empty), F.coalesce(as_vendor, empty))
    joined = (docs.join(customers, F.col("account_id") == F.col("__cust"), "left")
              .join(linked, (F.col("account_type_code") == F.col("__vtype"))
                    & (F.col("account_id") == F.col("__vcode")), "left"))
    return (joined.select(*docs.columns, F.explode(targets).alias("__t"))
            .select(*docs.columns, "__t.*")
            .where(~is_blank("owner_id")))


def consolidated_documents(docs: DataFrame, master: DataFrame, relations: DataFrame,
                           balances: DataFrame, mode: str = LITERAL) -> DataFrame:
    """Documents with customer and owner (:func:`owned_documents`) and a ledger balance.

    In ``literal`` mode the balance is looked up by the owner's code, as the ERP report does, so a
    vendor row takes the balance of whatever customer shares the vendor's code. ``reconciled`` looks
    it up by the customer code the row is aged under.
    """
    rows = owned_documents(docs, master, relations, mode)
    lookup = "customer_code" if mode == RECONCILED else "owner_id"
    bal = balances.select(F.col("customer_code").alias("__bcode"),
                          F.col("total_balance").alias("__total"))
    return (rows.join(bal, F.col(lookup) == F.col("__bcode"), "left")
            .withColumn("total_balance", F.coalesce(F.col("__total"), F.lit(0)).cast(TOTAL))
            .drop("__bcode", "__total"))
