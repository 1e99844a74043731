"""Resolving "not modified" revisits in web archives.

A revisit record says that a page had not changed since an earlier capture and carries no body.
It gets the body of the latest earlier full response for the same canonical address, if the
validators (entity tag, modification date) agree, and that response's headers, updated with those
that a "not modified" answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERMITTED = ["age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
PERIOD = 86_400


def canonical_url(url: Column) -> Column:
    """Address without scheme, ``www.``, default port, fragment, tracking parameters and last slash, its
    host in lower case and its parameters in order."""
    plain = F.regexp_replace(F.trim(url), r"^(?i:https?)://(?i:www\.)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike("^(?i)(utm_|fbclid=|gclid=)"))
    return F.concat_ws("?", F.concat(host, path), F.when(F.size(query) > 0, F.array_join(F.array_sort(query), "&")))


def plain_headers(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ in case only, the first stays."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    return F.map_from_entries(F.transform(
        F.filter(entries, lambda e, i: F.array_position(names, F.lower(e["key"])) == i + 1),
        lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))))


def merged_headers(stored: Column, fresh: Column) -> Column:
    """``stored`` headers with those of ``fresh`` that a "not modified" answer may change."""
    news = F.map_filter(fresh, lambda k, _: k.isin(PERMITTED))
    return F.map_concat(F.map_filter(stored, lambda k, _: ~F.map_contains_key(news, k)), news)


def _key() -> Column:
    """What tells captures apart: the ``record_id`` or, without one, address, time, kind and headers."""
    entries = F.array_sort(F.map_entries(plain_headers(F.col("headers"))))
    rest = F.to_json(F.struct("url", F.unix_micros("captured_at").alias("at"), "kind", entries.alias("headers")))
    return F.when(F.col("record_id").isNotNull(), F.concat(F.lit("id "), F.col("record_id").cast("string"))).otherwise(F.sha2(rest, 256))


def _latest_earlier(captures: DataFrame, period: int) -> DataFrame:
    """Revisits with ``source``: the latest response before them at the same address.

    An address is searched period by period; what the periods before leave behind is one row per
    period. So a page captured very often is not sorted in one task.
    """
    moment = F.unix_micros("captured_at")
    response = F.when(F.col("kind") == "response", F.struct(moment.alias("at"), "record_id", "key", "etag", "modified"))
    slim = captures.where("captured_at is not null and address is not null").select(
        "address", moment.alias("at"), F.floor(moment / (period * 1_000_000)).alias("period"), "kind", "key", "etag", "modified", response.alias("response"))
    before = Window.partitionBy("address").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    left = slim.groupBy("address", "period").agg(F.max("response").alias("last")).select(
        "address", "period", F.max("last").over(before).alias("carried"))
    within = Window.partitionBy("address", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    return (
        slim.withColumn("recent", F.max("response").over(within)).where("kind = 'revisit'")
        .join(left, ["address", "period"]).withColumn("source", F.coalesce("recent", "carried"))
    )


def resolve_revisits(captures: DataFrame, period: int = PERIOD) -> DataFrame:
    """Every revisit of ``captures`` with ``refers_to``, ``outcome``, merged ``headers`` and ``body``.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (response or revisit), ``headers`` (a map)
    and ``body``; other columns are not read. ``outcome`` is "resolved", "validators differ", or "no
    earlier response", which also holds for revisits without address or time; only resolved
    ones get a body, and the others keep their own headers. Responses at the same moment are not
    earlier; among equally late ones the largest ``record_id`` counts. Repeated records count once.
    Captures without ``record_id`` are told apart by address, time, kind and headers; ``refers_to`` is null for a response without one.
    """
    headers = plain_headers(F.col("headers"))
    known = captures.select(
        _key().alias("key"), "record_id", canonical_url(F.col("url")).alias("address"), "captured_at", "kind", headers.alias("headers"),
    ).select("*", F.col("headers")["etag"].alias("etag"), F.col("headers")["last-modified"].alias("modified"))
    agree = (
        F.coalesce(F.col("etag") == F.col("source.etag"), F.lit(True))
        & F.coalesce(F.col("modified") == F.col("source.modified"), F.lit(True)))
    matched = _latest_earlier(known, period).groupBy("key").agg(
        F.max(F.struct("source.record_id", "source.key", agree.alias("agree"))).alias("match"))
    revisits = known.where("kind = 'revisit'").groupBy("key").agg(F.first(F.struct("record_id", "address", "captured_at", "headers")).alias("own"))
    asked = revisits.join(matched, "key", "left").select(
        "own.*", F.col("match.record_id").alias("refers_to"), F.col("match.key").alias("source"),
        F.when(F.col("match.key").isNull(), "no earlier response").when(F.col("match.agree"), "resolved")
        .otherwise("validators differ").alias("outcome"))
    stored = captures.where("kind = 'response'").groupBy(_key().alias("source")).agg(F.first(F.struct(headers.alias("headers"), "body")).alias("stored"))
    resolved = F.col("outcome") == "resolved"
    return asked.join(stored, "source", "left").select(
        "record_id", "address", "captured_at", "refers_to", "outcome",
        F.when(resolved, merged_headers(F.col("stored.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("stored.body")).alias("body"))
