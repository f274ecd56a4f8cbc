"""DataFrame-to-DataFrame operators. Each takes and returns DataFrames (so they chain with
``DataFrame.transform``), stays lazy, and never collects data to the driver."""
