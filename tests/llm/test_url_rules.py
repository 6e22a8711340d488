from clicktally.llm import url_rules
from clicktally.llm.url_rules import Rule
from pyspark.sql import functions as F

RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "shop.test", "")]


def test_hosts_and_paths(spark):
    urls = {"http://A.Example.NET/En/x?q=/y#z": ("a.example.net", "/En/x"), "https://host?x": ("host", ""), "ftp://h:80#f/": ("h:80", ""),
            "a://b://c/d": ("b:", "//c/d"), "no scheme/x": ("", ""), None: ("", ""), "://": ("", ""), "x://ÄB\n/p\nq": ("Äb\n", "/p\nq")}
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    host, path = url_rules.host_and_path(F.col("url"))
    assert {r.url: (r.h, r.p) for r in df.select("url", host.alias("h"), path.alias("p")).collect()} == urls


def test_explicit_rules_come_first_and_mined_ones_decide_the_rest(spark):
    urls = [f"http://s{i}.test.net/ads/{i}" for i in range(30)] + [f"http://b{i}.example.net/en/{i}.html" for i in range(30)]
    urls += ["http://other.org/ads/4", "http://other.org/en/4", "http://subshop.example/", "http://x.shop.test", "http://a.net", None, None]
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(df, RULES).collect()}
    assert len(found) == len(urls)
    assert found[0] == ("net/", "block") and found[30] == ("example.net/en/", "allow")
    assert [found[60 + i] for i in range(7)] == [(None, "block"), (None, "allow"), (None, "allow"), ("shop.test", "block"),
                                                 (None, "allow"), (None, "allow"), (None, "allow")]
    assert url_rules.judge_urls(df.limit(0), RULES).count() == 0
    assert url_rules.judge_urls(df.where("url is null"), RULES).count() == 2
