"""The running sum against a plain loop, and how it spreads one customer's busy day."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from openitems.operators.fifo import Level, in_ranges, report_order, running_sum
from openitems.operators.ranking import global_rank
from openitems.sources.schema import MONEY
from erp_builder import D, money


def _rows(n, seed=3):
    """One customer with a single busy day, and small ones with ties and missing values."""
    rng = random.Random(seed)
    busy = [("BIG", D(2025, 5, 5), f"INV-{rng.randrange(n)}", rng.randrange(-50, 100)) for _ in range(n)]
    others = [(rng.choice(["A", "B", None]), rng.choice([None, D(2025, 1, 1), D(2025, 1, 2)]),
               rng.choice([None, "x", "y"]), rng.choice([None, 1, 2])) for _ in range(60)]
    return [(i, c, d, r, money(a)) for i, (c, d, r, a) in enumerate(busy + others)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id long, customer_code string, transaction_date date, "
                                       f"reference_number string, amount {MONEY.simpleString()}")


def test_same_sums_as_a_loop(spark):
    rows = _rows(400)
    got = {r.id: r.running_balance for r in running_sum(
        _frame(spark, rows), ["customer_code"], report_order(), "amount").collect()}
    newest_first = lambda r: (r[2] is None, -r[2].toordinal() if r[2] else 0, r[3] is None,
                              [-ord(c) for c in r[3] or ""] + [1])
    for i, customer, date, reference, _ in rows:
        own = newest_first((i, customer, date, reference))
        frame = [r[4] for r in rows if r[1] == customer and newest_first(r) <= own and r[4] is not None]
        assert got[i] == (sum(frame) if frame else None)
    assert len(got) == len(rows)


def test_one_day_is_summed_by_several_tasks(spark):
    rows = _frame(spark, _rows(4000))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # so few rows would be merged into one range
    try:
        order = ["customer_code", *[lv.order() for lv in report_order()]]
        ranges = {r["__range"]: r["count"] for r in in_ranges(rows, order).where(
            "customer_code = 'BIG'").groupBy("__range").count().collect()}
        assert len(ranges) >= 6 and max(ranges.values()) <= 1500
        ran = running_sum(rows, ["customer_code"], [Level("transaction_date"), Level("id")], "amount")
        run = 0
        for r in ran.where("customer_code = 'BIG'").orderBy("id").collect():
            run += r.amount
            assert r.running_balance == run
    finally:
        spark.conf.unset(merging)


def test_rows_are_ranked_where_their_range_lies(spark):
    """Dealt out again by range, several ranges would fall to one task."""
    ranked = global_rank(spark.range(1000), [F.col("id").desc()], partitions=40)
    assert {tuple(r) for r in ranked.collect()} == {(i, 1000 - i) for i in range(1000)}
    rows_per_task = ranked.groupBy(F.spark_partition_id()).count().select("count").collect()
    assert len(rows_per_task) == 40
