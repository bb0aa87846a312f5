"""Learned jobs meet their quality bars on held-out invoices; the audit sample obeys its design."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from openitems.operators.settlement import match_payments
from openitems.plans import models, sampling
from openitems.sources.tables import load_tables


def test_late_payment_risk_auc(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    pairs = match_payments(t.documents, t.payments)
    lo, hi = models.RISK_SCORED
    truth = models.late_labels(models.customer_invoices(t)
                               .where(F.col("payment_due_date").between(F.lit(lo), F.lit(hi))), pairs)
    scored = models.late_payment_risk_model(spark, sf_mid)
    joined = scored.join(truth.select("transaction_id", "label"), "transaction_id")
    assert scored.count() == truth.count() == joined.count()
    assert joined.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(joined)
    assert auc >= 0.6, auc


def test_payment_days_beats_median(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    pairs = match_payments(t.documents, t.payments)
    lo, hi = models.DAYS_SCORED
    truth = models.settled_invoices(models.customer_invoices(t).where(
        F.col("transaction_date").between(F.lit(lo), F.lit(hi))), pairs)
    cut_docs, cut_pays = models._cut(t, models.DAYS_CUTOFF)
    train = models.settled_invoices(models.customer_invoices(t).where(
        F.col("transaction_date") < F.lit(models.DAYS_CUTOFF)), match_payments(cut_docs, cut_pays))
    median = train.agg(F.percentile("target", 0.5)).first()[0]
    got = models.payment_days_model(spark, sf_mid).join(truth.select("transaction_id", "target"),
                                                        "transaction_id")
    assert got.count() == truth.count()
    mae = got.agg(F.avg(F.abs(F.col("predicted_days") - F.col("target")))).first()[0]
    base = truth.agg(F.avg(F.abs(F.lit(median) - F.col("target")))).first()[0]
    assert mae <= 0.9 * base, (mae, base)


def test_segments_cover_every_invoicing_customer(spark, sf_small):
    seg = models.customer_payment_segments(spark, sf_small, k=3)
    t = load_tables(spark, sf_small)
    customers = models.customer_invoices(t).select("account_id").distinct().count()
    assert seg.count() == customers
    assert {r["segment"] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2}


def test_audit_sample_hits_add_up(spark, sf_small):
    sample = sampling.audit_sample_open_invoices(spark, sf_small, size=50, seed=3)
    rows = sample.collect()
    assert sum(r["hits"] for r in rows) == 50
    interval = rows[0]["sampling_interval"]
    # Every item at least one interval large is certain to be drawn.
    from openitems.plans.report import report_rows

    big = (report_rows(t := load_tables(spark, sf_small))
           .where(F.col("RemainingInvoiceBalance") >= interval).select("transaction_id", "branch",
                                                                    "CustomerCode").collect())
    drawn = {(r["transaction_id"], r["branch"], r["CustomerCode"]) for r in rows}
    assert all(tuple(b) in drawn for b in big)
    again = sampling.audit_sample_open_invoices(spark, sf_small, size=50, seed=3).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


@pytest.mark.parametrize("job", [models.customer_payment_segments, models.late_payment_risk_model,
                                 models.payment_days_model])
def test_learning_does_not_match_payments_again(spark, sf_small, monkeypatch, job):
    """Training passes over its rows many times, so they must not be derived from the tables each time."""
    read = []

    def fit(_, rows):
        read.extend(rows.inputFiles())
        raise InterruptedError

    monkeypatch.setattr(models.Pipeline, "fit", fit)
    with pytest.raises(InterruptedError):
        job(spark, sf_small)
    assert read == []


@pytest.mark.parametrize("job", [models.late_payment_risk_model, models.payment_days_model])
def test_scoring_does_not_clean_documents_again(spark, sf_small, monkeypatch, job):
    """Finding repeated documents compares whole rows, so it is done once, not for every step of a model."""
    read = []

    class Learned:
        def transform(self, rows):
            read.extend(rows.inputFiles())
            raise InterruptedError

    monkeypatch.setattr(models.Pipeline, "fit", lambda *_: Learned())
    with pytest.raises(InterruptedError):
        job(spark, sf_small)
    assert read and not [f for f in read if "account_transactions" in f]
