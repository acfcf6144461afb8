"""The stored graph is replaced as a whole, and a key violation writes nothing."""

import os
import time

import pyarrow.parquet as pq
import pytest
from vocabgraph.plans import jobs
from vocabgraph.sources import graph_store
from vocabgraph.sources.tables import read_tables


def test_nothing_published_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        graph_store.open_graph(spark, str(tmp_path / "none"))


def test_the_build_published_last_is_read(spark, tmp_path):
    root = str(tmp_path / "graph")
    early, late = graph_store.new_version(), graph_store.new_version()
    graph_store.publish(spark, root, late)
    time.sleep(0.01)
    graph_store.publish(spark, root, early)
    assert graph_store.published_version(spark, root) == early


def test_a_concept_is_in_few_row_groups(spark, tmp_path, small_dir):
    """Read from the files' statistics, which scans use to skip row groups."""
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files, though the tables are small
    try:
        version = jobs.build_and_store(read_tables(spark, small_dir), str(tmp_path))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    for table, key in graph_store.SORT_KEYS.items():
        spans = []
        for file in (tmp_path / "versions" / version / table).glob("*.parquet"):
            meta = pq.ParquetFile(file).metadata
            assert meta.num_row_groups == 0 or meta.row_group(0).column(0).path_in_schema == key
            spans += [meta.row_group(i).column(0).statistics for i in range(meta.num_row_groups)]
        assert len(spans) > 4
        assert all(sum(s.min <= x.min <= s.max for s in spans) <= 2 for x in spans)
