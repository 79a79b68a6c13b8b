"""The pattern index against testing every pattern on every URL."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trailsight.operators import taxonomy
from trailsight.operators.pattern_index import fixed_text, winning_patterns


@pytest.mark.parametrize("pattern, text", [
    (r"\Q/blog/\E.*\Q/2024\E", "/blog/"), ("^/guide/[a-z]+/part$", "/guide/"), ("/a(bcdefgh)?/tail", "/tail"), ("abc|def", ""), ("(?i)/Pricing", ""),
    (r"colou?rs/", "colo"), (r"\.html$", ".html"), ("ab{0,2}cd", "cd"), (r"\d+/x\x41yz", ""), ("a[b-d&&[c]]efgh", ""), ("", ""), (r"\Qa+b", "a+b")])
def test_fixed_text(pattern, text):
    assert fixed_text(pattern) == text


PARTS = ["a", "b", "c", "ab", "(", ")", "(?:", "|", "?", "*", "+", ".", "[ab]", "{0,1}", "{2}", r"\.", r"\d", "^", "$", "1"]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=9).map("".join), st.lists(st.sampled_from("abc1."), max_size=9).map("".join))
def test_every_match_contains_the_fixed_text(pattern, url):
    try:
        found = re.search(pattern, url)
    except re.error:
        return
    assert not found or fixed_text(pattern) in url


def test_winners_among_thousands_of_patterns(spark):
    # made-up paths and patterns; some of these have no fixed text or share it with many others
    draw = random.Random(2)
    words = [f"{draw.choice(['blog', 'guide', 'shop', 'news'])}-{i % 700}" for i in range(3000)]
    patterns = [f"/{w}/" for w in dict.fromkeys(words)] + [f"/{w}.*/page\\d$" for w in words[:900]] + ["/x|/y", "q{3}", "é/ü"]
    draw.shuffle(patterns)
    urls = [f"https://x.example/{draw.choice(words)}/{draw.choice(['', 'page1', 'x', 'qqq', 'é/ü'])}" for _ in range(300)] + ["", None, "/x", "abc"]
    found = {r["url"]: r["place"] for r in winning_patterns(spark.createDataFrame([(u,) for u in urls], "url string"), patterns).collect()}
    want = {u: next((i for i, p in enumerate(patterns) if re.search(p, u)), None) for u in urls if u is not None}
    assert found == {u: i for u, i in want.items() if i is not None} and len(set(found.values())) > 100


def test_both_ways_tag_events_alike(spark, odd, monkeypatch):
    from trailsight.plans.jobs import Site

    s = Site(spark, odd)
    exact = taxonomy.taxonomy_exact(s.events(extra=False), s.register())
    columns = ["url", "event_name", "lookup_page_type", "lookup_topic", "lookup_intent_weight", "matched_pattern"]
    chained = taxonomy.taxonomy_pattern(exact, s.register()).groupBy(*columns).count()
    monkeypatch.setattr(taxonomy, "FEW_PATTERNS", 0)
    indexed = taxonomy.taxonomy_pattern(exact, s.register()).groupBy(*columns).count()
    assert chained.exceptAll(indexed).count() == indexed.exceptAll(chained).count() == 0
    assert indexed.where(F.col("matched_pattern").isNotNull()).count() > 0
