"""URL rules against a plain reading of them, and the automaton against fnmatch."""

from __future__ import annotations

import random
from fnmatch import fnmatchcase

from tidemark.llm.url_rules import WildcardAutomaton, judge_urls

# made up for the test: url, host, path, rule, verdict
CASES = [
    ("https://example.com/en/1?x#y", "example.com", "/en/1", "example.com/en/", "block"),
    ("https://WWW.Example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("http://a.www.example.com/en/é", "a.www.example.com", "/en/é", "www.example.com/en/", "allow"),
    ("http://myexample.com/en/1", "myexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("http://x.net/es/9", "x.net", "/es/9", "net/es/", "block"),
    ("http://x.net/de/9", "x.net", "/de/9", None, "allow"),
    ("http://evil.org/x.net/es/", "evil.org", "/x.net/es/", None, "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?u=http://x.net/es/", "example.com", "", None, "allow"),
    ("http://a*.net/fr/", "a*.net", "/fr/", "net/fr/", "block"),
    ("no address", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ("http://x.net/fr/" + "a" * 5000, "x.net", "/fr/" + "a" * 5000, "net/fr/", "block"),
]


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, c[0], "clash") for i, c in enumerate(CASES)],
                                  "page_id long, url string, host string")
    assert {r.page_id: tuple(r)[1:] for r in judge_urls(pages).collect()} == {
        i: c[1:] for i, c in enumerate(CASES)}
    assert judge_urls(pages.limit(0)).count() == 0


def test_automaton_simulates_every_pattern():
    draw = random.Random(3)
    globs = sorted({"".join(draw.choices("ab*", k=draw.randrange(0, 7))) for _ in range(120)})
    texts = ["".join(draw.choices("ab", k=draw.randrange(0, 9))) for _ in range(300)]
    found = WildcardAutomaton([g.encode() for g in globs]).matches([t.encode() for t in texts])
    assert found.tolist() == [[fnmatchcase(t, g) for g in globs] for t in texts]
