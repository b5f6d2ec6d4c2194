"""Resolving "not modified" records of a web archive to the responses that they confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a "not modified" answer that update the stored response.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Query parameters that only track where a visitor came from.
TRACKING = r"(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*"


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.`` or a default port, path without closing slash, query without tracking; no scheme or fragment."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^(?:[A-Za-z]+://)?([^/?]*)", 1)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^(?:[A-Za-z]+://)?[^/?]*([^?]*)", 1), "/+$", "")
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(plain, r"\?(.*)$", 1), rf"(?:^|&){TRACKING}", ""), "^&", "")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def validator(headers: Column, name: str) -> Column:
    """A validating header's value; a weak entity tag equals the strong one."""
    return F.regexp_replace(F.trim(F.try_element_at(headers, F.lit(name))), "^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Each "not modified" record with the response that it stands for.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``status`` and ``headers``
    (map, names in lower case); other columns are ignored.  A record of status 304 is
    matched with the latest earlier record of status 200 of the same canonical URL; of
    records at the same instant the one with the smaller id is earlier.

    Columns: ``record_id``, ``url`` (canonical), ``captured_at``, ``response_id``,
    ``outcome`` and ``headers``.  The outcome is ``resolved``; ``changed`` if the entity
    tags, or without them the modification times, differ; ``unverified`` if no validator
    is on both sides; or ``missing`` if there is no earlier response.  Resolved records have
    the response's headers, updated by the permitted ones of the revisit, others their own.

    Records without a URL or time are ``missing``.  Every record of status 304 gives a row, repeated
    ones too; an empty table gives none.

    A window holds one URL and hour only: what earlier hours leave behind is carried
    over from one row for each, so a URL with very many records is spread.
    """
    rows = records.select("record_id", canonical_url(F.col("url")).alias("url"), "captured_at", "status", F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"))
    rows = rows.withColumn("hour", F.date_trunc("hour", "captured_at"))
    usable = (F.col("status") == 200) & F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when(usable, F.struct("captured_at", "record_id", F.struct(validator(F.col("headers"), "etag").alias("tag"), validator(F.col("headers"), "last-modified").alias("time")).alias("check"), F.to_json("headers").alias("headers")))
    events = rows.where(F.col("status").isin(200, 304)).withColumn("response", response)
    before = Window.partitionBy("url", "hour").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    revisits = events.withColumn("latest", F.last("response", ignorenulls=True).over(before)).where("status = 304").drop("response")

    hours = events.where(usable).groupBy("url", "hour").agg(F.max("response").alias("response"))
    asked = revisits.where("latest is null and url is not null and hour is not null").select("url", "hour").distinct()
    steps = asked.join(hours, ["url", "hour"], "full")
    carried = steps.withColumn("carried", F.last("response", ignorenulls=True).over(Window.partitionBy("url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)))
    found = revisits.join(carried.select("url", "hour", "carried"), ["url", "hour"], "left").withColumn("match", F.coalesce("latest", "carried"))

    tag, time = validator(F.col("headers"), "etag"), validator(F.col("headers"), "last-modified")
    equal = F.coalesce(tag == F.col("match.check.tag"), time == F.col("match.check.time"))
    outcome = F.when(F.col("match").isNull(), "missing").when(equal.isNull(), "unverified").when(equal, "resolved").otherwise("changed")
    stored = F.from_json("match.headers", "map<string,string>")
    updates = F.map_filter("headers", lambda name, _: name.isin(*PERMITTED_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(updates, name)), updates)
    out = found.withColumn("outcome", outcome)
    return out.select("record_id", "url", "captured_at", F.col("match.record_id").alias("response_id"), "outcome", F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("headers")).alias("headers"))
