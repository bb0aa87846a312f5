"""Customer balances kept by a stream count every ledger row once, however late it arrives."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

from erp_builder import ledger
from openitems.sources.schema import SCHEMAS
from openitems.streaming import jobs


def test_row_that_arrives_batches_late_counts_once(spark):
    feed, root = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="balances-")
    schema = SCHEMAS["general_ledger"]
    relations = spark.createDataFrame([], SCHEMAS["account_relations"])

    def arrive(*entries):
        """Land one batch of (ledger ID, day of entry) and process it."""
        rows = [ledger(lid, "C1", debit=100) | {"entered_at": dt.datetime(2025, 1, day)}
                for lid, day in entries]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                              schema).coalesce(1).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(schema).parquet(feed)
        jobs.customer_balances_stream(spark, stream, relations, root).awaitTermination()
        return [tuple(r) for r in jobs.read_balances(spark, root).collect()]

    total = lambda n: [("C1", Decimal(n), Decimal(0), Decimal(n))]
    assert arrive((1, 10), (2, 10)) == total(200)
    assert arrive((3, 20)) == total(300)
    assert arrive((4, 30)) == total(400)
    # Entered weeks before the newest row; the second is a copy of one counted long ago.
    assert arrive((5, 2), (1, 10)) == total(500)
    # Only the store on disk writes these files.
    state = [f.suffix for f in Path(root, "checkpoint", "state").rglob("*")]
    assert ".zip" in state or ".changelog" in state
