"""tradelake: a Spark-native pipeline for market-trade events.

Decode raw trade messages and push deliveries, validate them against a
versioned contract, quarantine bad records, store each event exactly once in a
bronze table, keep per-symbol minute rollups (silver) and daily and weekly
rollups (gold) correct as late data arrives, and answer paged reads, metric
queries, log-based counters and alerts, and load-test audits.  Every operator
is a DataFrame-to-DataFrame function shared by batch jobs and Structured
Streaming.
"""

__version__ = "0.1.0"
