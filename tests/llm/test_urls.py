"""Verdicts against a plain search through the rules, also with many rules."""

from __future__ import annotations

import random
import re

from tallystream.llm import urls

ODD = [
    None, "", "no-scheme.com/en/", "http://", "http:///en/", "https://COM/", "https://com", "https://example.com/en/x?://a/b",
    "https://notexample.com/en/", "https://a.www.example.com/en/", "ftp://x.net/ES/", "ftp://x.net/es/#a", "//x", "a://b://c.net/es/",
    "https://x.net\n/es/", "https://" + "a." * 300 + "net/fr/",
]


def expected(url, rules):
    m = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fitting = []
    for rule in rules:
        of_host, of_path = rule.split("/", 1)
        if (host == of_host or host.endswith("." + of_host)) and path.startswith("/" + of_path):
            fitting.append(rule)
    best = max(fitting, key=lambda r: (len(r), r), default=None)
    return host, path, best, rules.get(best, "allow")


def check(spark, given, rules):
    pages = spark.createDataFrame(list(enumerate(given)), "page_id long, url string").selectExpr("*", "1 AS rule", "2 AS host")
    rows = urls.judge_urls(pages, rules).collect()
    assert len(rows) == len(given)
    for r in rows:
        assert tuple(r)[1:] == expected(given[r["page_id"]], rules), given[r["page_id"]]


def test_production_rules(spark):
    rng = random.Random(16)
    hosts = ["example.com", "www.example.com", "m.example.com", "a.net", "x.org", "net", "com", "WWW.Example.COM"]
    made = [f"https://{rng.choice(hosts)}/{rng.choice(['en', 'es', 'fr', ''])}/{rng.randrange(99)}" for _ in range(500)]
    check(spark, ODD + made + made[:20], urls.RULES)
    check(spark, [], urls.RULES)
    check(spark, ODD, {})


def test_many_rules_stay_exact(spark):
    rng = random.Random(17)
    made = [f"http://h{rng.randrange(3000)}.s{rng.randrange(40)}.org/p{rng.randrange(9)}/" for _ in range(6000)]
    rules = {m.removeprefix("http://"): rng.choice(["allow", "block"]) for m in rng.sample(made, 900)}
    rules |= {f"s{i}.org/p{i % 9}": "block" for i in range(0, 40, 3)}
    check(spark, made, rules)
