from tessera.llm import urls
from tests.conftest import assert_same_rows


def judged(spark, values, rules=urls.PAGE_RULES, **extra):
    rows = [(i, u, "x") for i, u in enumerate(values)]
    df = spark.createDataFrame(rows, "page_id long, url string, host string")
    table = urls.rule_table(spark, rules) if rules else spark.createDataFrame([], "host string, path string, verdict string")
    out = urls.judge_urls(df, table).collect()
    return [(r.host, r.path, r.rule, r.verdict) for r in sorted(out, key=lambda r: r.page_id)]


def test_pages_match_reference(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same_rows(urls.page_verdicts(spark, root), urls.PAGE_VERDICTS_SQL, root)


def test_odd_urls(spark):
    got = judged(spark, [None, "", "no scheme", "HTTP://WWW.Example.COM/en/?a=/x", "http://example.com", "a://b://c.net/es/",
                         "http://notexample.com/en/1", "http://m.example.com/en/1#f", "http://x.net/fr", "http://net/fr/"])
    assert got == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"), ("example.com", "", None, "allow"),
        ("b:", "//c.net/es/", None, "allow"), ("notexample.com", "/en/1", "com/", "allow"),
        ("m.example.com", "/en/1", "example.com/en/", "block"), ("x.net", "/fr", None, "allow"),
        ("net", "/fr/", "net/fr/", "block")]


def test_ties_repeats_and_no_rules(spark):
    rules = [("a.b", "/x", "allow"), ("a.b", "/x", "block"), ("b", "/x/yz", "allow"), ("a.b", "/x/y", "block")]
    assert [r[2:] for r in judged(spark, ["s://a.b/xq", "s://a.b/xq", "s://a.b/x/yz" + "z" * 100_000], rules)] == [
        ("a.b/x", "block"), ("a.b/x", "block"), ("a.b/x/y", "block")]
    assert [r[3] for r in judged(spark, ["s://a.b/x"], [])] == ["allow"]
    assert judged(spark, []) == []
