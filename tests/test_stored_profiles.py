"""Profiles read from the stored graph for a few ids equal the full profiles computed
from the source tables."""

import os

from pyspark.sql import functions as F

from tests.compare import norm
from tests.conftest import data_root
from vocabgraph.plans import jobs, queries
from vocabgraph.sources import graph_store
from vocabgraph.sources.tables import read_tables


def test_filtered_profiles_equal_full_profiles(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    root = str(tmp_path / "graph")
    jobs.build_and_store(read_tables(spark, folder), root)
    full = queries.concept_profiles(spark, folder)
    busiest = [r["concept_id"] for r in full.orderBy(F.size("relationships_summary").desc(), "concept_id").limit(3).collect()]
    ids = sorted(set(busiest + [0, 5000, 5001]))
    want = {r["concept_id"]: norm(r) for r in full.where(F.col("concept_id").isin(ids)).collect()}
    got = {r["concept_id"]: norm(r) for r in jobs.stored_profiles(graph_store.open_graph(spark, root), ids).collect()}
    assert got == want


def test_synonyms_are_counted_where_they_are_read(spark, small_dir, tmp_path):
    """Only their number goes along with a concept, not the list."""
    jobs.build_and_store(read_tables(spark, small_dir), str(tmp_path / "graph"))
    g = graph_store.open_graph(spark, str(tmp_path / "graph"))
    lines = jobs.profiles_for_ids(g, g.concept_nodes.select("concept_id"))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    below = [after for line, after in zip(lines, lines[1:], strict=False) if "size(synonyms" in line]
    assert below and not any("Join" in line for line in below)
