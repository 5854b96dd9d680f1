"""Reports over the web shop's ``events``: what users do before they buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import minute_number, seconds_between
from ..operators.asof import last_before
from ..sources.tables import load


def purchase_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the same user's last earlier view and the seconds since it.

    One view can serve several purchases; of views at the same time the one with the highest
    event_id counts. The view columns are null for a purchase without an earlier view.
    """
    events = load(spark, data_dir, "events").select(
        "event_id", "user_id", "ts", "event_type", minute_number(F.col("ts")).alias("minute"))
    purchases = events.where("event_type = 'purchase'").drop("event_type")
    views = events.where("event_type = 'view'").select(
        "user_id", "ts", "minute", F.struct("ts", "event_id").alias("row"))
    matched = last_before(purchases, views, "user_id", "ts", "minute", "view")
    return matched.select("event_id", "user_id", "ts", F.col("view.event_id").alias("view_event_id"),
                          F.col("view.ts").alias("view_ts"),
                          seconds_between(F.col("view.ts"), F.col("ts")).alias("seconds_since_view"))


PURCHASE_LAST_VIEW_SQL = """
WITH v AS (SELECT user_id, ts, max(event_id) AS event_id FROM events WHERE event_type = 'view' GROUP BY ALL)
SELECT p.event_id, p.user_id, p.ts, v.event_id AS view_event_id, v.ts AS view_ts,
       epoch(p.ts - v.ts) AS seconds_since_view
FROM (SELECT * FROM events WHERE event_type = 'purchase') p
ASOF LEFT JOIN v ON p.user_id = v.user_id AND p.ts > v.ts
"""
