"""tradelane: trade-feed analytics on Apache Spark.

The library turns a topic of JSON trade envelopes into a validated, append-only
master trade table, batch views (hourly volume, pair means, daily price ranges),
a live quote table with per-symbol price changes, and a serving table for
dashboards. Every job is a Spark DataFrame plan; see README.md for the map.
"""

__all__ = ["schemas"]
