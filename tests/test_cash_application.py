"""Settlement by equal amounts and by age, against plain loops over made-up accounts."""

from __future__ import annotations

import random
from collections import defaultdict

from openitems.operators.settlement import apply_cash, match_payments
from openitems.plans import payments as plans
from openitems.sources.schema import MONEY
from erp_builder import D, money


def _accounts(accounts=250, seed=11):
    """Invoices and payments with equal dates, references and amounts, missing dates and odd rows."""
    rng, invoices, payments = random.Random(seed), [], []
    day = lambda: rng.choice([None, *[D(2025, 1, k) for k in range(1, 9)]])
    for k in range(accounts):
        amounts = [rng.choice([-5, 0, None, 10, 10, 20, 30.5]) for _ in range(rng.randrange(9))]
        invoices += [(3, f"C{k}", day(), rng.choice([None, "a", "b"]), money(a)) for a in amounts]
        payments += [(3, f"C{k}", day(), money(rng.choice([None, 0, 10, 10, 20, 7, 45])))
                     for _ in range(rng.randrange(9))]
    # One huge invoice among small ones.
    invoices += [(3, "HUGE", D(2025, 1, 1 + k % 9), str(k), money(10_000 if k == 50 else 1)) for k in range(400)]
    payments += [(3, "HUGE", D(2025, 1, 1 + k % 9), money(13)) for k in range(400)]
    invoices += [(None, "C1", D(2025, 1, 1), "a", money(5)), (3, None, D(2025, 1, 1), "a", money(5))]
    payments += [(None, "C1", D(2025, 1, 1), money(5))]
    ids = rng.sample(range(10 * len(invoices)), len(invoices))
    return ([(i, *row) for i, row in zip(ids, invoices)],
            [(i, *row) for i, row in zip(rng.sample(range(10 * len(payments)), len(payments)), payments)])


def _last(*values):
    return tuple((v is None, v) if v is not None else (True,) for v in values)


def _by_account(invoices, payments):
    found = defaultdict(lambda: ([], []))
    for i, kind, account, date, reference, amount in invoices:
        if kind and account and amount and amount > 0:
            found[account][0].append((_last(date, reference) + (i,), date, amount, i))
    for i, kind, account, date, amount in payments:
        if kind and account and amount and amount > 0:
            found[account][1].append((_last(date) + (i,), date, amount, i))
    return {a: (sorted(x), sorted(y)) for a, (x, y) in found.items()}


def _oldest_first(invoices, payments):
    pairs, left = [], [[i, a] for *_, a, i in invoices]
    for *_, amount, payment in payments:
        while amount and left:
            applied = min(amount, left[0][1])
            pairs.append((left[0][0], payment, applied))
            amount -= applied
            left[0][1] -= applied
            if not left[0][1]:
                left.pop(0)
    return pairs


def _equal_first(invoices, payments):
    exact, taken, used = [], set(), set()
    for _, date, amount, payment in payments:
        for _, issued, owed, invoice in invoices:
            if date and issued and issued <= date and owed == amount and invoice not in taken:
                exact.append((invoice, payment, amount, "exact"))
                taken.add(invoice)
                used.add(payment)
                break
    rest = _oldest_first([x for x in invoices if x[3] not in taken], [x for x in payments if x[3] not in used])
    return exact + [(*pair, "oldest_first") for pair in rest]


def _frames(spark, invoices, payments):
    return (spark.createDataFrame([(*r[:5], None, r[5]) for r in invoices],
                                  "transaction_id long, account_type_code int, account_id string, transaction_date date, "
                                  f"reference_number string, payment_due_date date, current_balance {MONEY.simpleString()}"),
            spark.createDataFrame(payments, "payment_id long, account_type_code int, account_id string, "
                                            f"payment_date date, amount {MONEY.simpleString()}"))


def test_against_plain_loops(spark):
    invoices, payments = _accounts()
    accounts = _by_account(invoices, payments)
    docs, received = _frames(spark, invoices, payments)
    got = {(r.transaction_id, r.payment_id, r.applied_amount) for r in match_payments(docs, received).collect()}
    assert got == {pair for a in accounts.values() for pair in _oldest_first(*a)}
    rows = [(r.transaction_id, r.payment_id, r.applied_amount, r.rule) for r in apply_cash(docs, received).collect()]
    assert sorted(rows) == sorted(pair for a in accounts.values() for pair in _equal_first(*a))


def test_applies_as_much_as_settling_by_age(spark, odd):
    applied = lambda job: {r[0:2]: r[2] for r in job(spark, odd).groupBy("account_type_code", "account_id").agg(
        {"applied_amount": "sum"}).collect()}
    assert applied(plans.cash_application) == applied(plans.match_payments)
