import random

import xxhash

from plinth.llm.queries import URL_VERDICTS_SQL, url_verdicts
from plinth.llm.url_filter import RuleIndex, judge_urls
from tests.oracle import assert_matches_sql

RULES = [("net", "/", True), ("a.net", "/x", False), ("a.net", "/xy", True), ("b.org", "", True)]


def judged(spark, urls):
    pages = spark.createDataFrame([(i, url, "kept") for i, url in enumerate(urls)], "page_id long, url string, rule string")
    rows = judge_urls(pages, RULES).select("row.page_id", "rule", "verdict").collect()
    return [(r.rule, r.verdict) for r in sorted(rows)]


def test_hosts_paths_and_longest_rule(spark):
    cases = {
        "http://q.net/": ("net/", "block"), "http://q.net": (None, "allow"), "https://A.NET/x?y": ("a.net/x", "allow"),
        "ftp://s.a.net/xyz": ("a.net/xy", "block"), "http://xa.net/xyz": ("net/", "block"), "http://b.org#f": ("b.org", "block"),
        "b.org/x": (None, "allow"), "": (None, "allow"), None: (None, "allow"), "http://../": (None, "allow"),
        "http://u://a.net/x": (None, "allow"),
    }
    assert judged(spark, list(cases)) == list(cases.values())
    assert judged(spark, []) == []


def test_colliding_digests_are_told_apart_by_their_text(tmp_path, monkeypatch):
    rng = random.Random(3)
    rules = [(f"h{i}.com", "/" * rng.randint(0, 2), i % 2 == 0) for i in range(40)]
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda text: len(text) % 3)
    path = str(tmp_path / "rules.bin")
    RuleIndex.write(path, rules)
    index = RuleIndex(path)
    texts = [(host + start).encode() for host, start, _ in rules]
    found = index.find([*texts, b"h1.org", b"other"])
    assert [index.text(rule) for rule in found[:40]] == texts
    assert [bool(index.blocks[rule]) for rule in found[:40]] == [block for _, _, block in rules]
    assert list(found[40:]) == [-1, -1]


def test_no_rules_allow_everything(tmp_path):
    path = str(tmp_path / "rules.bin")
    RuleIndex.write(path, [])
    index = RuleIndex(path)
    assert index.candidates("a.com", "/x") == [] and list(index.find([b"a.com"])) == [-1]


def test_verdicts_equal_a_plain_search(spark):
    # Made-up hosts and paths; one host has 100,000 dots.
    rng = random.Random(5)
    hosts = [".".join(rng.choice(["a", "b", "net", "org", ""]) for _ in range(rng.randint(1, 5))) for _ in range(300)]
    urls = [(host, rng.choice(["", "/", "/x", "/xy", "/xyz"])) for host in [*hosts, "a." * 100_000 + "net"]]
    expected = []
    for host, path in urls:
        fitting = [(h + p, "block" if block else "allow") for h, p, block in RULES
                   if (host == h or host.endswith("." + h)) and path.startswith(p)]
        expected.append(max(fitting, key=lambda rule: len(rule[0]), default=(None, "allow")))
    assert judged(spark, [f"http://{host}{path}" for host, path in urls]) == expected


def test_query_matches_sql(spark, sf_dir):
    assert_matches_sql(url_verdicts(spark, sf_dir), URL_VERDICTS_SQL, sf_dir)
