"""Blocks that reach a page through the addresses it names."""

from __future__ import annotations

from starmart.llm import queries, url_filter


def test_relative_targets_and_those_without_a_page_count(spark):
    link = '<link rel="canonical" href="{}">'.format
    rows = [(1, "http://b.org/copy", link("http://a.net/es/9")), (2, "http://a.net/de/x/1", link("/es/1")),
            (3, "http://a.net/de/x/2", '<meta http-equiv="refresh" content="0; url=../../es/2?k=1">'),
            (4, "https://b.org/3", link("//a.net/fr/3")), (5, "http://a.net/de/4", link("5")),
            (6, "http://a.net/de/6", link("mailto:someone")), (7, "http://a.net", link("es/7"))]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), queries.URL_RULES)
    assert {r["page_id"] for r in got.collect() if r["verdict"] == "block"} == {1, 2, 3, 4, 7}
