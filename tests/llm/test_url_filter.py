"""Rules and learnt verdicts on made-up URLs."""

import random

from churnlens.llm.url_filter import filter_urls, fit_urls

RULES = {"org/": "allow", "example.org/es/": "block", "com/bad/": "block", "com/good/": "allow"}


def verdicts(spark, urls):
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' text", "'y' host")
    return [tuple(r)[1:5] for r in filter_urls(frame, RULES).orderBy("page_id").collect()]


def test_hosts_paths_and_rules(spark):
    urls = ["HTTPS://A.Example.ORG/es/x?q#f", "http://example.org/Es/", "http://org", "http://org/", "http://myorg/", "x://h?a/b", "x://h#a/b", None, "", "no scheme/", "a://É.org//"]
    got = verdicts(spark, urls)
    assert [g[:3] for g in got] == [
        ("a.example.org", "/es/x", "example.org/es/"), ("example.org", "/Es/", "org/"), ("org", "", None), ("org", "/", "org/"), ("myorg", "/", None),
        ("h", "", None), ("h", "", None), ("", "", None), ("", "", None), ("", "", None), ("É.org", "//", "org/"),
    ]
    assert [g[3] for g in got if g[2]] == ["block", "allow", "allow", "allow"]


def test_undecided_urls_follow_what_they_look_like(spark):
    rng = random.Random(4)
    host = lambda: "".join(rng.choice("abcdef") for _ in range(6))
    urls = [f"http://{host()}.com/{kind}/{rng.randrange(999)}" for kind in ("good", "bad") for _ in range(300)]
    odd = [f"http://{host()}.net/{kind}/{rng.randrange(999)}" for kind in ("good", "bad") for _ in range(50)]
    found = [g[3] for g in verdicts(spark, urls + odd)[600:]]
    assert found[:50].count("allow") >= 48 and found[50:].count("block") >= 48


def test_runs_do_not_share_counts(spark):
    """Made-up texts with some 200000 different runs, and one that has none of them."""
    rng = random.Random(6)
    texts = [("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(60)), i % 2 == 0) for i in range(3000)]
    model = fit_urls(spark.createDataFrame(texts, "text string, accepted boolean"))
    assert not model.seen("0123456789" * 20)[:, :, 5:-1].any()
    assert model.seen(texts[0][0])[:, 0, 5:-1].all()


def test_empty_table(spark):
    assert verdicts(spark, []) == []
