import datetime
import random

from pyspark.sql import functions as F

from cairn.llm import revisits


def test_canonical_urls(spark):
    same = ["http://www.Site.example/a/?b=2&a=1", "https://site.example:443/a?a=1&utm_source=x&b=2#top", "site.example/a?ref=q&b=2&a=1"]
    rows = spark.createDataFrame([(u,) for u in [*same, None, ""]], "u string").select(revisits.canonical_url(F.col("u")).alias("c")).collect()
    assert [r.c for r in rows] == ["site.example/a?a=1&b=2"] * 3 + [None, ""]


def test_matches_a_scan_of_earlier_responses(spark):
    rng = random.Random(9)
    start = datetime.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        rows.append((i, rng.choice(["http://a.example/x", "http://b.example/y", None] if i % 9 == 0 else ["http://a.example/x"]),
                     start + datetime.timedelta(hours=rng.randrange(240)), rng.choice(["response", "revisit"]),
                     [("ETag", rng.choice(["1", 'W/1', "2"])), ("Date", str(i)), ("Content-Length", str(i))][rng.choice([0, 0, 0, 1]):]))
    schema = "record_id long, url string, fetched timestamp, kind string, headers array<struct<name: string, value: string>>"
    got = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {r[0] for r in rows if r[3] == "revisit"}
    for i, url, at, kind, headers in rows:
        if kind != "revisit":
            continue
        before = [(r[2], r[0], dict(r[4])) for r in rows if r[3] == "response" and url and r[1] == url and r[2] < at]
        tag = dict(headers).get("ETag")
        if not before:
            want = ("missing", None)
        else:
            _, source, kept = max(before, key=lambda r: r[:2])
            clean = lambda t: t and t.removeprefix("W/")
            want = ("unchecked", source) if tag is None else ("resolved", source) if clean(tag) == clean(kept.get("ETag")) else ("changed", None)
        assert (got[i].outcome, got[i].refers_to) == want
        if want[1] is not None:
            merged = {h.name: h.value for h in got[i].headers}
            assert merged["date"] == str(i) and merged["content-length"] == str(source)
