import itertools
import math
import random

from pyspark.sql import functions as F

from cairn.llm import urls


def test_parts_and_rules(spark):
    cases = {
        "http://WWW.Example.org/es/1?x=/y": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://a.example.org/en/2": ("a.example.org", "/en/2", "org/", "allow"),
        "x://b.com/de/": ("b.com", "/de/", "com/de/", "block"),
        "x://telecom/de/": ("telecom", "/de/", None, None),
        "http://example.org": ("example.org", "", None, None),
        "http://q.org?a/b": ("q.org", "", None, None),
        "x://ÄB.net/p\nq": ("Äb.net", "/p\nq", None, None),
        "no scheme": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    host, path = urls.url_parts(F.col("url"))
    rows = spark.createDataFrame([(u,) for u in cases], "url string").select("url", host.alias("host"), path.alias("path"))
    for r in rows.withColumn("fit", urls.match_rules(F.col("host"), F.col("path"), urls.RULES)).collect():
        assert (r.host, r.path, *(r.fit or (None, None))) == cases[r.url]


def test_split_matches_every_split():
    rng = random.Random(2)
    counts = {"".join(rng.choice("ab") for _ in range(rng.randint(1, 4))): rng.randint(1, 50) for _ in range(12)}
    total = sum(counts.values())
    cost = lambda w: math.log(counts[w] / total) if w in counts else math.log(10 / total) - len(w) * math.log(10)
    for _ in range(40):
        name = "".join(rng.choice("abc") for _ in range(rng.randint(1, 8)))
        every = []
        for cuts in itertools.product([0, 1], repeat=len(name) - 1):
            at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(name)]
            every.append(sum(cost(name[a:b]) for a, b in zip(at, at[1:])))
        got = urls.split_name(name, counts, total)
        assert "".join(got) == name and math.isclose(sum(map(cost, got)), max(every))


def test_unwanted_words_inside_names(spark):
    page = "<html><script>var casinoroyal</script><p>The best casino and the royal garden, spam free</p></html>"
    hosts = ["www.bestcasino.net", "royalgarden.net", "spam-garden.net", "freegarden.net"] * 10
    rows = [(i, f"http://{h}/en/{i}", page, "x") for i, h in enumerate(hosts)] + [(100, None, None, None), (101, "junk", "", "")]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string, host string"), urls.RULES).collect()}
    assert len(got) == len(rows)
    for i, host in enumerate(hosts):
        assert got[i].verdict == ("block" if "casino" in host or "spam" in host else "allow"), host
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), urls.RULES).count() == 0


def test_rare_unwanted_urls_at_two_sizes(spark):
    page = "<p>casino win garden river stone music travel news</p>"
    good = ["garden", "river", "stone", "music", "travel", "news"]
    hosts = [f"{a}-{b}.net" for a in good for b in good if a != b] * 6 + ["casino-win.net"] * 5  # 5 of 185 are unwanted
    verdicts = []
    for times in (1, 20):
        rows = [(i, f"http://{h}/page/{i}", page) for i, h in enumerate(hosts * times)]
        judged = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), [])
        verdicts.append({(r.host, r.verdict) for r in judged.select("host", "verdict").distinct().collect()})
    assert verdicts[0] == verdicts[1] == {(h, "block" if "casino" in h else "allow") for h in hosts}
