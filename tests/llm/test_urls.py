"""Verdicts that url templates give where no rule fits."""

from wattscope.llm.urls import Rule, judge_urls


def verdicts(spark, urls, rules):
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(rows) == len(urls)
    return {urls[r.page_id]: r.verdict for r in rows}


def test_small_blocked_section_does_not_decide_for_others(spark):
    sections = {"fr": 1200, "en": 790, "de": 10}
    urls = [f"http://a.com/{s}/{i}" for s, n in sections.items() for i in range(n)]
    got = verdicts(spark, urls, (Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")))
    assert {u for u, v in got.items() if v == "block"} == {u for u in urls if "/de/" in u}


def test_sections_deep_in_a_path_are_told_apart(spark):
    urls = [f"http://a.net/x/y/z/{s}/{k}{i}" for s, n in (("good", 60), ("bad", 20)) for k in "rn" for i in range(n)]
    got = verdicts(spark, urls, (Rule("allow", "a.net", "/x/y/z/good/r"), Rule("block", "a.net", "/x/y/z/bad/r")))
    assert {u for u, v in got.items() if v == "block"} == {u for u in urls if "/bad/" in u}
