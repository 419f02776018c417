"""tradepulse: clickstream analytics for a trade-services marketplace, built on Spark.

Web events (JSON lines, landed tables or broker messages) are cleansed into URL levels and
event-time buckets, then published as event detail, hourly activity, each month's
most-searched trade and a daily snapshot table. Every transform is a DataFrame-to-DataFrame
function, so the same code runs on one machine or on a cluster.
"""

__version__ = "0.1.0"
