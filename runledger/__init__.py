"""runledger: refresh-metadata analytics on Spark.

The package turns the control tables of a BI refresh orchestrator (job
definitions, dependency edges, lineage, run history, latest state, request
and event feeds, landed API pages) into answers: which jobs are complete,
pending, blocked or ready; how jobs depend on each other; how many runs were
active at each minute; and how the tables change when observations, events
and requests are merged in. Every operator is a function from Spark
DataFrames to a DataFrame; nothing collects a table to the driver.

Layout:
    sources/    typed reads, JSON payload parsing, sinks
    functions/  column-level helpers (case-insensitive keys, trimming, time)
    operators/  the relational operators, grouped by subject
    plans/      named end-to-end jobs over a folder of tables
    streaming/  Structured Streaming versions of the merges
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
