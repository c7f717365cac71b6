from areastats.llm import url_rules
from tests.llm import brute

URLS = ["http://example.org/es/a?b", "HTTP://WWW.Example.ORG/es/", "https://example.org/es", "https://example.org/en/12#x", "x://org",
        "http://org/", "http://notexample.org/es/1", "http://a.b.com/fr/1", "http://com.evil.net/fr/", "http://b.com/de/?u=http://x.org/",
        "http://com/de/", "no scheme", "", None, "http://", "http:///de/", "http://a.com/fr/x\ny", "://q.com?/de/", "http://a..com/de/",
        "http://\u00e9.com/de/", "http://.org/x", "http://.org./x", "http://a.com:80/de/", "http://com\u0001x/de/"]


def judged(spark, urls, rules, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge_urls(pages, "url", url_rules.rule_table(spark, rules), **options)
    return [tuple(r)[2:] for r in found.orderBy("page_id").collect()]


def test_verdicts_equal_brute_force(spark):
    assert judged(spark, URLS, brute.RULES) == [brute.url_verdict(x) for x in URLS]


def test_nested_rules_and_ties(spark):
    rules = [("block", "com/"), ("allow", "a.com/"), ("block", "b.a.com/"), ("allow", "b.a.com/x"), ("block", "com/aaaa"),
             ("allow", "a.com/aa"), ("block", "/q"), ("allow", "net/z"), ("block", "net/z")]
    urls = [f"http://{host}{path}" for host in ("com", "a.com", "b.a.com", "c.b.a.com", "ba.com", "net", "")
            for path in ("", "/", "/x", "/aaaa", "/q", "/z")]
    for lanes in (1, 7):
        assert judged(spark, urls, rules, lanes=lanes, otherwise="block") == [brute.url_verdict(x, rules, "block") for x in urls]


def test_no_rules_repeated_rows_and_clashing_names(spark):
    assert judged(spark, URLS[:3], []) == [brute.url_verdict(x, []) for x in URLS[:3]]
    pages = spark.createDataFrame([(None, "http://a.org/", "x", "y")] * 3, "page_id long, url string, key string, rule string")
    found = url_rules.judge_urls(pages, "url", url_rules.rule_table(spark, brute.RULES)).collect()
    assert [(r.key, r.rule) for r in found] == [("x", "org/")] * 3
    assert judged(spark, [], brute.RULES) == []
