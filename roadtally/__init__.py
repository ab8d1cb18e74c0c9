"""Road-accident statistics on Spark.

Raw accident, vehicle, road-user and location files become commune-month
summaries, quality reports and the data behind a monthly accident map
(totals, rankings, class breaks, labels, markers and GeoJSON), all as
DataFrame transformations that Spark plans and distributes.
"""

__all__ = ["session"]
