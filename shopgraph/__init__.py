"""shopgraph: customer-purchase profiling and category-customer graph analysis on Spark.

Sub-packages:

* ``sources``   - readers for the landing tables, raw export lines and saved edge files, plus file sinks.
* ``functions`` - column expressions (amount parsing, text clean-up, binning).
* ``operators`` - DataFrame-to-DataFrame building blocks (edges, clusters, rankings, statistics, profiling).
* ``plans``     - named analyses over a folder of tables, and the two end-to-end jobs.
* ``streaming`` - incremental versions of the counting and ingest jobs on Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
