"""What happens within visits: whose they are, how they move through the site, what led to a claim.

A visit is all events with one session id. A broken client or a crawler can put millions of
events under one id, so events of a visit are never ordered in one task: order is resolved
within each hour of a visit, and the hours, of which there are few, are then joined at their seams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepulse.functions import times, urls
from tradepulse.functions.accounts import named_account
from tradepulse.sources import tables

HOUR_SECONDS = 3600
CLAIM_ACTIONS = ("claim", "quote_request")


def visit_accounts(events: DataFrame) -> DataFrame:
    """Visits that name exactly one account: session_id, visit_account."""
    named = events.select(F.col("user.session_id").alias("session_id"), named_account("user.id").alias("account"))
    range_of = named.where("session_id IS NOT NULL AND account IS NOT NULL").groupBy("session_id").agg(
        F.min("account").alias("visit_account"), F.max("account").alias("last_account")
    )
    return range_of.where("visit_account = last_account").drop("last_account")


def visit_account_stitching(events: DataFrame) -> DataFrame:
    """Every event with its account: its own, or else the only one that its visit names.

    Only events without an account are joined to the visits; the others need no shuffle.
    """
    rows = events.select(
        "event_id", F.col("user.session_id").alias("session_id"), F.col("user.id").alias("user_id"), named_account("user.id").alias("account")
    )
    open_rows = F.col("account").isNull() & F.col("session_id").isNotNull()
    stitched = rows.where(open_rows).drop("account").join(visit_accounts(events), "session_id", "left").select(
        "event_id", "session_id", "user_id", F.col("visit_account").alias("account"), F.col("visit_account").isNotNull().alias("stitched")
    )
    return rows.where(~open_rows).withColumn("stitched", F.lit(False)).unionByName(stitched)


def visit_account_stitching_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed web event with the account known from its visit."""
    return visit_account_stitching(tables.web_events(spark, tables_dir))


def visit_page_flow(events: DataFrame) -> DataFrame:
    """How often visits go from one site section to the next: from_section, to_section, transitions.

    Neighbouring events of one section are one step. Each visit adds an entry (from_section
    null) and an exit (to_section null). Events at the same second are ordered by section.
    """
    pieces = urls.url_level_columns("url")
    steps = events.where("user.session_id IS NOT NULL AND url IS NOT NULL").select(
        F.col("user.session_id").alias("session_id"), times.epoch_seconds("timestamp").alias("t"),
        F.coalesce(pieces["url_level2"], F.lit("")).alias("section"),
    )
    steps = steps.where("t IS NOT NULL").distinct().withColumn("hour", F.floor(F.col("t") / HOUR_SECONDS))
    within = Window.partitionBy("session_id", "hour").orderBy("t", "section")
    inner = steps.select(F.lag("section").over(within).alias("from_section"), F.col("section").alias("to_section")).where("from_section != to_section")

    when = F.struct("t", "section")
    hours = steps.groupBy("session_id", "hour").agg(F.min_by("section", when).alias("first"), F.max_by("section", when).alias("last"))
    along = Window.partitionBy("session_id").orderBy("hour")
    seams = hours.select("first", "last", F.lag("last").over(along).alias("came_from"), F.lead("first").over(along).alias("goes_to"))
    entered = seams.select("came_from", "first").where("came_from IS NULL OR came_from != first")
    left = seams.where("goes_to IS NULL").select("last", "goes_to")
    return inner.union(entered).union(left).groupBy("from_section", "to_section").agg(F.count(F.lit(1)).alias("transitions"))


def visit_page_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between site sections over all visits."""
    return visit_page_flow(tables.web_events(spark, tables_dir))


def claim_attribution(events: DataFrame) -> DataFrame:
    """Each claim or quote request with the trade search that came last before it in its visit.

    Returns event_id, session_id, claimed_at, trade and searched_at. Of searches at one second the
    smallest trade counts, null last; a claim that is a search itself takes part. Claims without a
    session id, a readable time or such a search have neither trade nor searched_at.
    """
    cleansed = urls.url_level_columns("url")
    rows = events.select(
        "event_id", F.col("user.session_id").alias("session_id"), times.epoch_seconds("timestamp").alias("t"), "action",
        urls.is_search(cleansed["cleansed_url"]).alias("is_search"), cleansed["url_level3"].alias("trade"),
    ).withColumn("hour", F.floor(F.col("t") / HOUR_SECONDS))
    claims = rows.where(F.col("action").isin(*CLAIM_ACTIONS)).select("event_id", "session_id", "t", "hour")
    placed = F.col("session_id").isNotNull() & F.col("t").isNotNull()
    searches = rows.where(F.col("is_search") & placed).groupBy("session_id", "hour", "t").agg(F.min("trade").alias("trade"))

    search = F.struct(F.col("t").alias("at"), "trade")
    marks = searches.select("session_id", "hour", "t", search.alias("search"), F.lit(None).cast("string").alias("event_id"), F.lit(False).alias("is_claim"))
    asked = claims.where(placed).select("session_id", "hour", "t", F.lit(None).cast(marks.schema["search"].dataType).alias("search"), "event_id", F.lit(True).alias("is_claim"))
    so_far = Window.partitionBy("session_id", "hour").orderBy("t", "is_claim").rowsBetween(Window.unboundedPreceding, 0)
    found = marks.union(asked).withColumn("search", F.last("search", ignorenulls=True).over(so_far)).where("is_claim")

    # The last search of the hours before, for claims with none earlier in their own hour.
    hours = marks.union(asked).groupBy("session_id", "hour").agg(F.max("search").alias("latest"))
    earlier = Window.partitionBy("session_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("session_id", "hour", F.last("latest", ignorenulls=True).over(earlier).alias("before"))
    credited = found.join(before, ["session_id", "hour"]).withColumn("search", F.coalesce("search", "before"))
    none = F.lit(None).cast(marks.schema["search"].dataType).alias("search")
    every = credited.select("event_id", "session_id", "t", "search").union(claims.where(~placed).select("event_id", "session_id", "t", none))
    return every.select(
        "event_id", "session_id", F.timestamp_seconds("t").alias("claimed_at"), "search.trade", F.timestamp_seconds("search.at").alias("searched_at")
    )


def claim_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All claims and quote requests with the searches they are credited to."""
    return claim_attribution(tables.web_events(spark, tables_dir))
