"""Account groups equal the components a plain union-find finds over the same edges."""

from __future__ import annotations

from collections import defaultdict

from openitems.plans import groups
from openitems.sources.tables import load_tables


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


def test_components_match_union_find(spark, odd):
    t = load_tables(spark, odd)
    edges = [(r["src"], r["dst"]) for r in groups.account_edges(t).collect()]
    expected = _union_find(edges)
    got = {r["node"]: (r["group_id"], r["group_size"])
           for r in groups.account_group_components(spark, odd).collect()}
    assert got == expected


def test_chain_converges(spark):
    # A long chain needs pointer jumping to finish in few rounds.
    from openitems.operators.graph import connected_components

    n = 200
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n)], "src string, dst string")
    comp = {r["node"]: r["component"] for r in connected_components(edges, max_rounds=20).collect()}
    assert set(comp.values()) == {"n0000"} and len(comp) == n + 1


def test_group_exposure_ledger_net(spark, sf_small):
    from pyspark.sql import functions as F

    t = load_tables(spark, sf_small)
    comps = {r["node"]: r["group_id"] for r in groups.account_group_components(spark, sf_small)
             .where(F.col("group_size") >= 2).collect()}
    net = defaultdict(int)
    for r in t.ledger.collect():
        node = f"{r['account_type_code']}:{r['account_id']}"
        if node in comps:
            net[comps[node]] += (r["amount_debit"] or 0) - (r["amount_credit"] or 0)
    got = {r["group_id"]: r["ledger_net"] for r in groups.group_exposure(spark, sf_small).collect()}
    assert set(got) == set(comps.values())
    assert all(got[g] == net.get(g, 0) for g in got)
