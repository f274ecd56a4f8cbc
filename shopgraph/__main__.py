"""Command line: ``python -m shopgraph <job> --input PATH --output DIR``.

Jobs: ``cluster`` (category-customer cluster analysis), ``profile`` (table profile) - both over CSV
export files - and ``sizes`` (cluster sizes of saved edge files). Each prints rows per written output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from shopgraph.plans import jobs
from shopgraph.session import build_session
from shopgraph.sources import sinks
from shopgraph.sources.edge_files import saved_edges
from shopgraph.sources.files import read_text_lines


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopgraph")
    parser.add_argument("job", choices=["cluster", "profile", "sizes"])
    parser.add_argument("--input", required=True, help="CSV export file or folder (edge files for 'sizes')")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--threshold", type=int, default=50, help="support threshold of the cluster job")
    parser.add_argument("--master", default=None, help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "cluster":
        result = jobs.cluster_job_files(spark, args.input, args.output, args.threshold)
    elif args.job == "profile":
        result = jobs.profile_job_files(spark, args.input, args.output)
    else:
        jobs.require_input(spark, args.input)
        sizes = saved_edges(read_text_lines(spark, args.input)).groupBy("entity").agg(F.count("*").alias("n"))
        sinks.write_tsv(sizes, f"{args.output}/cluster_sizes", order_by=[F.col("n"), F.col("entity")])
        result = sizes.agg(F.count("*").alias("clusters"), F.min("n").alias("smallest"), F.max("n").alias("largest"))
    result.show(truncate=False)


if __name__ == "__main__":
    main()
