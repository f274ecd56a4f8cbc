"""Incremental jobs on Structured Streaming: running counts, frequency tables, top customers, cluster
outcomes and the CSV ingest, each surviving stops and restarts through its checkpoint."""
