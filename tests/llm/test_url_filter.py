import pytest
from pyspark.sql import functions as F

from pulsesync.llm import url_filter


def labels(spark):
    """Made-up addresses: gambling words are blocked."""
    rows = [(f"https://{a}-{b}.test/{c}", True) for a in ("casino", "poker", "slots") for b in ("win", "bonus", "club") for c in ("en", "x1")]
    rows += [(f"https://{a}.{b}.test/{c}", False) for a in ("garden", "news", "museum") for b in ("city", "school", "open") for c in ("en", "x1")]
    return spark.createDataFrame([*rows, (None, None)], "url string, blocked boolean")


def test_parts_and_rules(spark):
    cases = {
        "https://A.Example.ORG/en/12?x": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/es/9#t": ("example.org", "/es/9", "example.org/es/", "block"),
        "http://notexample.org/es/9": ("notexample.org", "/es/9", "org/", "allow"),
        "x://b.com/fr/://y": ("b.com", "/fr/://y", "com/fr/", "allow"),
        "http://b.com/fr": ("b.com", "/fr", None, None),
        "http://org": ("org", "", None, None),
        "org/": ("", "", None, None),
        None: ("", "", None, None),
    }
    host, path = url_filter.url_parts("url")
    frame = spark.createDataFrame([(u,) for u in cases], "url string").select("url", host.alias("host"), path.alias("path"))
    rule, verdict = url_filter.fitting_rule(F.col("host"), F.col("path"))
    assert {r[0]: tuple(r)[1:] for r in frame.select("*", rule, verdict).collect()} == cases


def test_model_judges_unseen_addresses(spark):
    model = url_filter.fit_url_model(labels(spark))
    pages = spark.createDataFrame(
        [(1, "http://casino-night.test/q", "a"), (2, "http://www.museum-garden.test/q", "a"), (3, None, "a"), (3, None, "a")],
        "page_id long, url string, host string",
    )
    judged = [(r["page_id"], r["verdict"]) for r in url_filter.judged_pages(pages, model).orderBy("page_id").collect()]
    assert judged[:2] == [(1, "block"), (2, "allow")] and len(judged) == 4
    assert url_filter.judged_pages(pages.limit(0), model).collect() == []


def test_one_class_is_an_error(spark):
    with pytest.raises(ValueError):
        url_filter.fit_url_model(labels(spark).where("blocked"))
