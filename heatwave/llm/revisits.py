"""Resolution of "not modified" captures in a web archive.

A crawler that is told a page has not changed stores a revisit record without
the page.  It stands for the latest full response stored for the URL before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwave.llm.work import PLACE_BITS, written

# Headers that describe the stored body or one connection; a "not modified" answer must not change them.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """The key under which captures of a page meet.

    Scheme, user part, "www.", default ports, fragments, tracking parameters and a
    slash at the end do not count; host names ignore case.
    """
    rest = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    rest = F.regexp_replace(rest, r"#.*$", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r"^www\.|:(80|443)$|\.$", "")
    path = F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1)
    query = F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")
    query = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(r"^(utm_[a-z]+|gclid|fbclid)=")))
    query = F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise("")
    return F.concat(host, F.regexp_replace(path, "/+$", ""), query)


def _plain(headers: Column) -> Column:
    """Headers as sorted (name in lower case, value) pairs, one per name."""
    pairs = F.transform(F.map_entries(headers), lambda h: F.struct(F.lower(h.key).alias("name"), h.value.alias("value")))
    pairs = F.array_sort(F.coalesce(pairs, F.expr("array()").cast("array<struct<name:string,value:string>>")))
    return F.filter(pairs, lambda h, i: (i == 0) | (F.get(pairs, i - 1)["name"] != h["name"]))


def _value(pairs: Column, name: str) -> Column:
    return F.get(F.filter(pairs, lambda h: h["name"] == name), F.lit(0))["value"]


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Match each revisit with the latest earlier full response of its canonical URL.

    ``captures`` needs ``capture_id``, ``url``, ``captured_at``, ``is_revisit`` and
    ``headers`` (map of strings).  Returns one row per revisit: ``capture_id``,
    ``response_id``, ``outcome`` and ``headers``.  Outcomes:

    * ``resolved``: ETags agree, or without two ETags the Last-Modified
      dates do, or there is nothing to compare.  ``headers`` are the response's, updated
      with the revisit's except for those about the stored body or the connection.
    * ``changed``: a validator differs, so the page the revisit stands for was not stored.
    * ``no response``: nothing earlier; also if the URL or time is null.

    A response at the very same time counts as earlier.  Of equally late responses the one
    with the greatest capture_id is taken.  Repeated revisits are resolved each.

    Captures are range partitioned by URL and time, so one URL with a third of all
    captures is spread over tasks; each passes on its last response per URL.
    """
    rows = captures.select(
        "capture_id", canonical_url(F.col("url")).alias("page"), "captured_at",
        F.coalesce("is_revisit", F.lit(False)).alias("is_revisit"), _plain(F.col("headers")).alias("headers"))
    known = rows.where("page is not null and captured_at is not null")
    order = ["page", "captured_at", "is_revisit", "capture_id"]
    known = known.repartitionByRange(*order).sortWithinPartitions(*order)
    known = written(known.withColumn("_place", F.monotonically_increasing_id()), "revisits")
    known = known.withColumn("_part", F.shiftright("_place", PLACE_BITS))
    full = F.when(~F.col("is_revisit"), F.struct("capture_id", "headers"))
    here = Window.partitionBy("page", "_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("page").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (known.groupBy("page", "_part").agg(F.max_by(full, F.when(~F.col("is_revisit"), F.col("_place"))).alias("_last"))
               .withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier))
               .where("_carried is not null").drop("_last"))
    met = (known.withColumn("_near", F.last(full, ignorenulls=True).over(here)).where("is_revisit")
           .join(carried, ["page", "_part"], "left").withColumn("_full", F.coalesce("_near", "_carried")))
    lost = rows.where("is_revisit and (page is null or captured_at is null)")
    met = met.select("capture_id", "headers", "_full").unionByName(lost.select("capture_id", "headers"), allowMissingColumns=True)

    new, old = F.col("headers"), F.col("_full.headers")
    tags = [F.regexp_replace(_value(h, "etag"), "^W/", "") for h in (new, old)]
    dates = [_value(h, "last-modified") for h in (new, old)]
    same = F.coalesce(tags[0] == tags[1], dates[0] == dates[1], F.lit(True))
    outcome = F.when(F.col("_full").isNull(), "no response").when(same, "resolved").otherwise("changed")
    update = F.filter(new, lambda h: ~h["name"].isin(*KEPT_HEADERS))
    names = F.transform(update, lambda h: h["name"])
    merged = F.concat(F.filter(old, lambda h: ~F.array_contains(names, h["name"])), update)
    return met.select("capture_id", F.col("_full.capture_id").alias("response_id"), outcome.alias("outcome"),
                      F.when(outcome == "resolved", F.map_from_entries(F.array_sort(merged))).alias("headers"))
