"""aerotally: airline flight-traffic analytics on Spark.

Flight lines arrive as message-bus records (one comma-separated line per
message) or as landed text files.  The library turns them into airport
traffic totals, rankings, delay reports, route graphs and serving tables,
with the same DataFrame operators serving batch jobs and Structured
Streaming jobs.

Sub-packages:

* ``functions``  – column expressions: UTF-8 repair, the comma split used by
  the original traffic jobs, typed field readers, result-line rendering.
* ``sources``    – table readers and the topic source/sink (Kafka, or a
  Parquet folder with the Kafka record schema).
* ``operators``  – DataFrame -> DataFrame building blocks (message dedupe,
  endpoint explode, counts, ranking, windows, graphs, sketches, models).
* ``plans``      – the named jobs, each a function of (spark, tables folder).
* ``streaming``  – long-running Structured Streaming jobs and their sinks.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
