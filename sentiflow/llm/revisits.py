"""Resolve "not modified" captures of a web archive to the full response they refer to.

A revisit has no payload of its own.  It belongs to the latest earlier full response of the
same canonical URL, if their validators agree.  The first one that both have decides: equal
payload digests prove equal payloads, and an entity tag says more than a modification time.
Entity tags are compared weakly, as for any "not modified" answer: `W/"x"` equals `"x"`.  Its headers update those of the response, except for headers that describe
the payload, which a "not modified" answer may not change.

The as-of join sorts captures into ranges by URL and time, so captures of one URL, however
many, spread over tasks.  Within a range a window finds the response before each revisit; for
the first revisits of a range it comes from a table of each range's last response per URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.llm.stored import stored

FIXED_HEADERS = ("content-encoding", "content-length", "content-md5", "content-range", "content-type",
                 "transfer-encoding")
TRACKING = r"(?:utm_[a-z]+|gclid|fbclid|ref)=[^&]*"


def canonical_url(url: Column) -> Column:
    """Without scheme, `www.`, default port, fragment, tracking parameters and trailing slash."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    site = F.lower(F.regexp_extract(plain, r"^(?:[a-zA-Z][\w+.-]*://)?([^/?]*)", 1))
    path = F.regexp_extract(plain, r"^(?:[a-zA-Z][\w+.-]*://)?[^/?]*([^?]*)", 1)
    query = F.regexp_extract(plain, r"\?(.*)$", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^{TRACKING}$")))
    site = F.regexp_replace(F.regexp_replace(site, r"^www\.", ""), r":(80|443)$", "")
    return F.concat(site, F.regexp_replace(path, r"/+$", ""),
                    F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _by_lower_name(headers: Column) -> Column:
    """Headers by lower-case name; values of names that differ in case only are sorted and joined by commas."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda name: F.array_join(F.array_sort(
        F.transform(F.filter(entries, lambda e: F.lower(e["key"]) == name), lambda e: e["value"])), ", ")))


def _merged(old: Column, new: Column) -> Column:
    old = _by_lower_name(old)
    allowed = F.map_filter(_by_lower_name(new), lambda k, _: ~k.isin(*FIXED_HEADERS))
    return F.map_concat(F.map_filter(old, lambda k, _: ~F.map_contains_key(allowed, k)), allowed)


def _agrees(response: str) -> Column:
    """Whether the first validator that both captures have is the same; false if they share none."""
    def same(name: str, plain=lambda c: c) -> Column:
        return plain(F.col(name)) == plain(F.col(f"{response}.{name}"))     # null if either lacks it
    weak = lambda tag: F.regexp_replace(F.trim(tag), r"^W/", "")
    return F.coalesce(same("payload_digest"), same("etag", weak), same("last_modified"), F.lit(False))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: (record_id, url, fetched_at, response_id, outcome, headers).

    `captures` has record_id, url, fetched_at, kind ("response" or "revisit"), etag,
    last_modified, payload_digest and headers (a map; null values count as empty).  `outcome` is
    "resolved", "changed" when the validators don't agree with the latest earlier response, or
    "no response".  Only resolved revisits have merged headers; the payload is that of
    `response_id`.  Of captures at the same time, those with lower record_ids are earlier.
    Captures without a url or time refer to nothing.
    """
    validators = ["etag", "last_modified", "payload_digest"]
    order = ["key", "fetched_at", "record_id"]
    dealt = stored(captures.select("record_id", "url", "fetched_at", "kind", *validators, "headers",
                                   canonical_url(F.col("url")).alias("key"))
                   .repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "captures")
    response = F.when((F.col("kind") == "response") & F.col("fetched_at").isNotNull(),
                      F.struct("fetched_at", "record_id", *validators, "headers"))
    inside = (Window.partitionBy("range", "key").orderBy("fetched_at", "record_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    lasts = (dealt.groupBy("range", "key")
             .agg(F.max_by(response, F.when(response.isNotNull(), F.struct("fetched_at", "record_id"))).alias("last")))
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select("range", "key", F.last("last", ignorenulls=True).over(before).alias("carried"))
    found = (dealt.withColumn("response", F.last(response, ignorenulls=True).over(inside))
             .where("kind = 'revisit'").join(carried, ["range", "key"], "left")
             .withColumn("response", F.when(F.col("fetched_at").isNotNull() & F.col("key").isNotNull(),
                                               F.coalesce("response", "carried"))))
    outcome = (F.when(F.col("response").isNull(), "no response").when(_agrees("response"), "resolved")
               .otherwise("changed"))
    return (found.withColumn("outcome", outcome)
            .select("record_id", "url", "fetched_at", F.col("response.record_id").alias("response_id"), "outcome",
                    F.when(F.col("outcome") == "resolved",
                           _merged(F.col("response.headers"), F.col("headers"))).alias("headers")))
