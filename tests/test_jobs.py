"""The end-to-end jobs write every output, reject bad input and rerun to the same content."""

import os

import pytest

from shopgraph.plans import jobs


def test_cluster_job_outputs(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.001"
    first = {r.output: r.n_rows for r in jobs.cluster_job(spark, base, f"{scratch_dir}/out").collect()}
    assert set(first) == {
        "edges", "entity_counts", "entities_kept", "edges_thresholded", "cluster_sizes", "bar_series",
        "top30_overall", "top30_clusters", "diff_top30", "viz_edges", "hub_spoke_layout", "cluster_outcomes",
        "quarantine",
    }
    assert first["hub_spoke_layout"] == first["viz_edges"] + (1 if first["viz_edges"] else 0)
    assert first["entities_kept"] == first["cluster_sizes"] == first["bar_series"]
    again = {r.output: r.n_rows for r in jobs.cluster_job(spark, base, f"{scratch_dir}/out").collect()}
    assert again == first
    with open(os.path.join(scratch_dir, "out", "cluster_outcomes", sorted(
        f for f in os.listdir(os.path.join(scratch_dir, "out", "cluster_outcomes")) if f.startswith("part-"))[0])) as fh:
        assert fh.readline().rstrip("\n").split("\t") == ["Category", "Count", "Mean", "Median", "Min", "Max"]


def test_profile_job_outputs(spark, data_root, scratch_dir):
    got = {r.output: r.n_rows for r in jobs.profile_job(spark, f"{data_root}/sf0.001", f"{scratch_dir}/out").collect()}
    assert got["female_count"] == 1 and got["summary"] == 1 and got["top_spenders"] == 20
    assert got["sample"] == 1000


def test_missing_and_empty_input_are_rejected(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        jobs.cluster_job(spark, f"{scratch_dir}/nothing-here")
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    open(os.path.join(empty, "purchase_lines.parquet"), "w").close()
    with pytest.raises(ValueError):
        jobs.profile_job(spark, empty)
