"""Judge captured URLs by the list entries that were active at fetch time.

Filter lists change. Their dated entries (added, removed) become intervals of
validity, and every capture is joined with the entries for its host, or a
domain above it, whose interval holds its fetch time. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytraffic.session import landed

# Intervals are cut at months, so that a capture meets only entries of its own
# month, however often an entry has changed.
PERIOD = "month"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated changes into intervals.

    `entries` has domain, category, changed_at and active (whether the domain
    is listed from then on). Returns domain, category, valid_from and valid_to
    (exclusive, NULL while the entry is still active). Of changes at the same
    time, the one that lists the domain counts. Rows without domain, category
    or time say nothing and are left out; a missing `active` counts as false.
    """
    known = entries.select(F.lower(F.trim("domain")).alias("domain"), "category", "changed_at",
                           F.coalesce("active", F.lit(False)).alias("active"))
    known = known.dropna().groupBy("domain", "category", "changed_at").agg(F.max("active").alias("active"))
    order = Window.partitionBy("domain", "category").orderBy("changed_at")
    known = known.withColumn("before", F.coalesce(F.lag("active").over(order), F.lit(False)))
    changes = known.where("active <> before").withColumn("valid_to", F.lead("changed_at").over(order))
    return changes.where("active").select("domain", "category", F.col("changed_at").alias("valid_from"), "valid_to")


def host_of(url: Column | str) -> Column:
    """The host of an URL in lower case, without user, port and final dot."""
    host = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)", 1)
    return F.lower(F.rtrim(host, F.lit(".")))


def domains_above(host: Column) -> Column:
    """A host and every domain that it is part of, the longest first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def judge_captures(captures: DataFrame, intervals: DataFrame, url: str = "url",
                   fetched_at: str = "fetched_at") -> DataFrame:
    """Add what the lists said about each capture's host when it was fetched.

    listed_domain is the longest listed domain that the host is part of, and
    categories (sorted) are those it was listed under; NULL and empty if none.
    Captures without URL, host or fetch time match nothing. Every row stays,
    repeated ones too; columns named as the added ones are replaced.

    Each host meets the lists once per period, so a host with many captures
    costs there no more than one with few.
    """
    rows = captures.drop("listed_domain", "categories").select(
        F.struct("*").alias("row"), F.col(fetched_at).alias("at"), host_of(url).alias("host"), F.date_trunc(PERIOD, fetched_at).alias("period"))
    hosts = rows.where("host <> ''").select("host", "period").dropna().distinct() \
        .withColumn("domain", F.explode(domains_above(F.col("host"))))
    first, last = captures.agg(F.date_trunc(PERIOD, F.min(fetched_at)), F.date_trunc(PERIOD, F.max(fetched_at))).first()
    first, last = F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp")
    begin = F.greatest(F.date_trunc(PERIOD, "valid_from"), first)
    end = F.least(F.date_trunc(PERIOD, F.coalesce("valid_to", last)), last)
    cut = intervals.where(begin <= end).withColumn(
        "period", F.explode(F.sequence(begin, end, F.expr(f"interval 1 {PERIOD}"))))
    entries = hosts.join(cut, ["domain", "period"]).groupBy("host", "period").agg(F.sort_array(F.collect_set(
        F.struct((-F.length("domain")).alias("order"), "domain", "category", "valid_from", "valid_to"))).alias("entries"))
    # Written first, so that Spark can split the captures of a busy host.
    joined = rows.join(landed(entries, "list_entries"), ["host", "period"], "left")
    at = F.col("at")
    active = F.filter("entries", lambda e: (e["valid_from"] <= at) & (e["valid_to"].isNull() | (e["valid_to"] > at)))
    joined = joined.withColumn("active", F.coalesce(active, F.filter("entries", lambda e: F.lit(False))))
    domain = F.get("active", F.lit(0))["domain"]
    joined = joined.withColumn("listed_domain", domain)
    categories = F.transform(F.filter("active", lambda e: e["domain"] == F.col("listed_domain")), lambda e: e["category"])
    return joined.withColumn("categories", F.coalesce(F.array_sort(F.array_distinct(categories)), F.array().cast("array<string>"))) \
        .select("row.*", "listed_domain", "categories")
