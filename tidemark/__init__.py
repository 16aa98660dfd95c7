"""tidemark: event-time clickstream analytics on Spark.

Turns raw shop behaviour, web access, ad-click, login and app-marketing logs
into trending rankings, traffic counts, channel and regional statistics,
click-fraud caps and failed-login alerts, on tables and on streams.

Subpackages
-----------
sources    readers and writers for tables, text lines, topics and sockets
functions  column expressions: event time, day boundaries, strict parsing, text
operators  reusable DataFrame -> DataFrame building blocks (windows, ranking,
           arrival-order scans, the click cap, failure bursts, reports)
plans      the named jobs, each a function of (spark, folder) -> DataFrame
streaming  Structured Streaming versions of the jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
