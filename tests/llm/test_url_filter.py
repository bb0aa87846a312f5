"""URL filter: rules on invented urls, learned verdicts, and no Python in the plan."""

from __future__ import annotations

from openitems.llm.url_filter import Rule, judged_urls, with_rule


def test_rules(spark):
    cases = {
        "https://EXAMPLE.org/a?b#c": ("example.org", "/a", "org/", "allow"),
        "http://m.example.org/es/1": ("m.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12/?q": ("example.org", "/en/12/", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/fr/x": ("a.com", "/fr/x", "com/fr/", "allow"),
        "http://a.com?x=/de/": ("a.com", "", None, None),
        "x://y://z.org/\nq": ("y:", "//z.org/\nq", None, None),
        "http://b.org": ("b.org", "", None, None), "no scheme": ("", "", None, None),
        None: ("", "", None, None), "": ("", "", None, None), "://É.COM/de/": ("É.com", "/de/", "com/de/", "block")}
    urls = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in with_rule(urls).collect()}
    assert got == cases


def test_learned_verdicts(spark):
    # Invented urls: those to block have many digits.
    rows = [(i, f"http://site{i % 7}.net/{'good' if i % 2 else '9' * 8 + str(i)}") for i in range(400)]
    rows += [(1000, None), (1001, "http://other.io/good"), (1002, "http://other.io/99999999123")]
    urls = spark.createDataFrame([(i, u, "x") for i, u in rows], "page_id long, url string, VERDICT string")
    judged = judged_urls(urls, (Rule("net", "/good", "allow"), Rule("net", "/9", "block")))
    got = {r.page_id: r for r in judged.collect()}
    assert len(got) == len(rows)
    assert (got[1001].verdict, got[1002].verdict) == ("allow", "block")
    assert got[1001].rule is None and got[1000].verdict in ("allow", "block")
    assert "Python" not in judged._jdf.queryExecution().toString()


def test_nothing_to_learn_from(spark):
    urls = spark.createDataFrame([(1, "http://a.de/")], "page_id long, url string")
    assert [r.verdict for r in judged_urls(urls).collect()] == ["allow"]
    assert judged_urls(urls.limit(0)).collect() == []
