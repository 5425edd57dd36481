"""Url parts, rules and the record of hosts."""

from pyspark.sql import functions as F

from reelmetrics.llm.host_reputation import host_reputation, judge_urls, page_verdicts


def judged(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    outcomes = spark.createDataFrame([], "page_id long, bad int")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, outcomes).collect()}


def test_url_parts_and_rules(spark):
    out = judged(spark, [
        "https://A.Example.org/es/1?x=/en/", "http://example.org/en/12", "http://badexample.org/es/", "http://x.org", "http://x.com/fr/1#a",
        "com/fr/1", None, "http://u.com/de/?q://other.org/", "a://b://c.org/x", "http://Ä.ORG/\n1",
    ])
    assert out == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("example.org", "/en/12", "example.org/en/1", "block"),
        2: ("badexample.org", "/es/", "org/", "allow"), 3: ("x.org", "", None, "allow"), 4: ("x.com", "/fr/1", "com/fr/", "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("u.com", "/de/", "com/de/", "block"),
        8: ("b:", "//c.org/x", None, "allow"), 9: ("Ä.org", "/\n1", "org/", "allow"),
    }


def test_few_judged_pages_lean_on_the_domain(spark):
    seen = [("x.bad.net", 1)] * 90 + [("x.bad.net", 0)] * 10 + [("y.good.net", 0)] * 95 + [("y.good.net", 1)] * 5 + [("new.bad.net", 0)]
    outcomes = spark.createDataFrame(seen + [("y.good.net", None)], "host string, bad int")
    hosts = spark.createDataFrame([("x.bad.net",), ("y.good.net",), ("new.bad.net",), ("new.good.net",), ("other.org",), ("",)], "host string")
    out = {r.host: r for r in host_reputation(outcomes, hosts).collect()}
    assert out["x.bad.net"].judged == 100 and out["y.good.net"].judged == 100
    assert out["x.bad.net"].bad_rate > 0.8 > out["new.bad.net"].bad_rate > out["new.good.net"].bad_rate
    assert out["new.bad.net"].bad_rate_sd > out["x.bad.net"].bad_rate_sd


def test_host_with_a_bad_record_is_blocked(spark):
    hosts = ["bad.net"] * 60 + ["good.net"] * 60
    pages = spark.createDataFrame([(i, f"http://{h}/p{i}") for i, h in enumerate(hosts)], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int(i < 50)) for i in range(120) if i % 60 < 50], "page_id long, bad int")
    out = judge_urls(pages, outcomes).groupBy("host", "verdict").count().collect()
    assert sorted(tuple(r) for r in out) == [("bad.net", "block", 60), ("good.net", "allow", 60)]


def test_all_sample_pages_get_a_verdict(spark, folder_odd):
    pages = spark.read.parquet(f"{folder_odd}/pages.parquet")
    out = page_verdicts(spark, folder_odd)
    assert out.count() == pages.count() and out.where("verdict NOT IN ('allow', 'block') OR verdict IS NULL").count() == 0
