import re

import pytest

from tickerlake.llm.url_filter import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("a.example.com", "/de/x", "allow"), ("org", "", "block"), (None, "/", "block"),
         ("dup.com", "/", "allow"), ("dup.com", "/", "block")]
URLS = ["http://Example.NET/en/1", "https://x.example.net/en", "http://notexample.net/de/?q=/en/",
        "http://example.com/de/1", "http://a.example.com/de/xy", "http://a.example.com/de/y#://b.net/",
        "ftp://site.org", "http://org/", "http://org.com/", "example.net/en/", "", None, "://", "http://",
        "http://dup.com/a", "http://a.net?x", "x http://b.net/\nrest", "http://e.net/" + "a/" * 5000,
        "http://" + "a." * 3000 + "net/", "http://é.NET/É", "http://net/"]


def judged_by_hand(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if h and path.startswith(p)
            and (host == h or host.endswith("." + h))]
    size, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


@pytest.fixture()
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def test_verdicts_equal_a_scan_of_all_rules(spark, rules):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS * 2)],
                                  "page_id bigint, url string, host string")
    got = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [judged_by_hand(u) for u in URLS * 2]


def test_without_pages_or_rules(spark, rules):
    pages = spark.createDataFrame([(1, URLS[0])], "page_id bigint, url string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    row = judge_urls(pages, rules.limit(0)).first()
    assert (row.host, row.rule, row.verdict) == ("example.net", None, "allow")
