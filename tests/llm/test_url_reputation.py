from stratus.llm.url_reputation import UrlRule, host_reputation, judge_urls

RULES = [UrlRule("allow", "org/"), UrlRule("block", "example.org/es/"), UrlRule("block", "example.org/en/1")]


def judged(spark, urls, outcomes, **options):
    pages = spark.createDataFrame([(i, u, "h", "j") for i, u in enumerate(urls)], "page_id int, url string, host string, judged string")
    known = spark.createDataFrame(outcomes, "url string, good boolean")
    rows = judge_urls(pages, known, RULES, **options).collect()
    assert all((r.row.host, r.row.judged) == ("h", "j") for r in rows)  # columns of the input keep their values
    return {r.row.url: r.judged for r in rows}


def test_hosts_paths_and_longest_rule(spark):
    cases = {
        "http://A.Example.ORG/es/x?y#z": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://notexample.org/es/2": ("notexample.org", "/es/2", "org/", "allow"),
        "x://example.org?a=/es/": ("example.org", "", None, "allow"),
        "x://É.de/a://b.org/": ("É.de", "/a://b.org/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    found = judged(spark, list(cases), [])
    assert {u: (j.host, j.path, j.rule, j.verdict) for u, j in found.items()} == cases


def test_bad_hosts_are_blocked_and_rare_ones_follow_their_domain(spark):
    outcomes = [("http://good.net/", i % 20 > 0) for i in range(200)]
    outcomes += [(f"http://h{i % 5}.bad.net/{i}", i % 20 == 0) for i in range(200)] + [(None, True), ("http://x.net", None)]
    found = judged(spark, ["http://good.net/a", "http://h1.bad.net/", "http://new.bad.net/", "http://new.net/"], outcomes)
    assert [found[u].verdict for u in found] == ["allow", "block", "block", "allow"]
    assert found["http://new.bad.net/"].good_rate < 0.2 < 0.4 < found["http://new.net/"].good_rate


def test_few_outcomes_are_shrunk(spark):
    known = [(f"http://h{i}.com/", i % 10 > 0) for i in range(100)] + [("http://once.com/", False)]
    hosts = spark.createDataFrame([("once.com",), ("h1.com",), ("once.com",)], "host string")
    rates = {r.host: r for r in host_reputation(hosts, spark.createDataFrame(known, "url string, good boolean")).collect()}
    assert rates["once.com"].good_rate > 0.3 and rates["once.com"].outcomes == 1
    assert rates["once.com"].good_rate < rates["h1.com"].good_rate
