"""Resolve not-modified records of a web archive to the page they stand for.

A crawler that is told "not modified" stores a revisit record without a page. Each one
is joined to the latest earlier full response of the same canonical url; its
validators must agree, and the headers that such an answer may renew replace the
stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

TRACKING = r"(?i)(^|&)(utm_[^=&]*|fbclid|gclid|ref)(=[^&]*)?(?=&|$)"
#: Headers that describe the stored page or one connection; a not-modified answer never changes them.
KEPT = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
        "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.`` and default port, path without a last slash, sorted query without tracking.

    Scheme and fragment do not count. Null stays null.
    """
    rest = F.regexp_replace(F.regexp_replace(url, r"(?s)#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"(?s)^([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"(?s)^[^/?]*([^?]*)", 1), r"/$", "")
    query = F.regexp_replace(F.regexp_extract(rest, r"(?s)\?(.*)$", 1), TRACKING, "")
    query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda part: part != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: h["name"] == name), F.lit(0))["value"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: (record_id, url, fetched, refers_to, outcome, headers).

    ``records`` has record_id, url, fetched (timestamp), kind (response or revisit) and
    headers (array of name and value). ``outcome`` is ``resolved``; ``changed`` when the
    entity tag, or else the modification date, differs from the stored one; ``unchecked`` when
    the revisit carries neither; ``missing`` without an earlier response (or without url or time). Only a resolved or
    unchecked revisit has ``refers_to`` and merged ``headers``. Of responses at the same time the largest id counts.

    The as-of join runs inside the days of each url, and the last response of every day
    is carried over to later days, so that one busy url is spread over many tasks.
    """
    names = F.transform(F.coalesce("headers", F.array().cast("array<struct<name: string, value: string>>")),
                        lambda h: F.struct(F.lower(h["name"]).alias("name"), h["value"].alias("value")))
    rows = records.select("record_id", "url", "fetched", "kind", names.alias("headers"), canonical_url(F.col("url")).alias("page"),
                          F.unix_micros("fetched").alias("at"), F.to_date("fetched").alias("day"))
    full = F.when(F.col("kind") == "response", F.struct("at", "record_id", "headers"))
    timed = rows.where("page is not null and at is not null")
    days = timed.groupBy("page", "day").agg(F.max(full).alias("latest"))
    earlier = days.select("page", "day", F.max("latest").over(
        Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    today = Window.partitionBy("page", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    joined = (timed.withColumn("same_day", F.max(full).over(today)).where("kind = 'revisit'").join(earlier, ["page", "day"])
              .withColumn("stored", F.coalesce("same_day", "carried")))
    untimed = rows.where("kind = 'revisit' and (page is null or at is null)").withColumn("stored", F.lit(None).cast(joined.schema["stored"].dataType))
    joined = joined.select("record_id", "url", "fetched", "headers", "stored").unionByName(untimed.select("record_id", "url", "fetched", "headers", "stored"))

    strong = lambda tag: F.regexp_replace(tag, r"^W/", "")
    tag, date = _header(F.col("headers"), "etag"), _header(F.col("headers"), "last-modified")
    same = F.when(tag.isNotNull(), strong(tag).eqNullSafe(strong(_header(F.col("stored.headers"), "etag")))).when(
        date.isNotNull(), date.eqNullSafe(_header(F.col("stored.headers"), "last-modified")))
    outcome = (F.when(F.col("stored").isNull(), "missing").when(same.isNull(), "unchecked").when(same, "resolved").otherwise("changed"))
    fresh = F.filter("headers", lambda h: ~h["name"].isin(*KEPT))
    merged = F.concat(F.filter("stored.headers", lambda h: ~F.exists(fresh, lambda f: f["name"] == h["name"])), fresh)
    good = F.col("outcome").isin("resolved", "unchecked")
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched", F.when(good, F.col("stored.record_id")).alias("refers_to"), "outcome", F.when(good, merged).alias("headers"))
