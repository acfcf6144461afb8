"""Plan checks: no Python runs per row, lookups filter in the Parquet scan, and top-k
samples are limited before the shuffle."""

import os
import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tests.conftest import data_root
from vocabgraph.operators import extract, graph, lookup, validate
from vocabgraph.plans import jobs, queries
from vocabgraph.sources import graph_store
from vocabgraph.sources.tables import read_tables


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in dir(queries) if not n.startswith("_") and n in {
    "concept_nodes", "neighbor_summary", "concept_profiles", "bulk_concept_nodes", "graph_edges",
    "code_to_standard_mapping", "dangling_edges", "node_counts_by_label_combination"}])
def test_no_python_in_plans(spark, folder, name):
    text = plan(getattr(queries, name)(spark, folder))
    assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEval" not in text


def test_lookup_filters_reach_the_scan(spark, folder):
    text = plan(queries.find_concepts_by_name(spark, folder))
    assert "PushedFilters: [IsNotNull(concept_name), EqualTo(concept_name,dexitrazine)]" in text
    code = plan(queries.find_concepts_by_code(spark, folder))
    assert "EqualTo(concept_code,00138875)" in code


def test_top_k_is_limited_before_the_shuffle(spark, folder):
    df = queries.neighbor_summary(spark, folder)
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_scans_read_only_needed_columns(spark, folder):
    text = plan(queries.edge_counts_by_type(spark, folder))
    for line in text.splitlines():
        if "concept_relationship.parquet" in line and "ReadSchema" in line:
            assert "valid_start_date" not in line.split("ReadSchema")[1]


WRITING = {"vocabulary_extract", "extract_csv_write", "extract_csv_read", "bulk_import_export",
           "bulk_import_export_id_spaces", "graph_build_from_tables", "graph_load_from_extract", "graph_clear",
           "graph_validation_report"}
TABLE_QUERIES = sorted(n for n, f in vars(queries).items()
                       if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == queries.__name__
                       and n not in WRITING)


@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_no_pairwise_joins(spark, folder, name):
    text = plan(getattr(queries, name)(spark, folder))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("name", ["neighbor_summary", "hierarchy_summary", "hierarchy_summary_outgoing", "concept_profiles"])
def test_edge_joins_before_the_stored_edges(spark, folder, name, monkeypatch):
    """The summaries store their joined edges, which hides those joins from the final plan."""
    monkeypatch.setattr(validate, "materialize", lambda df: df)
    text = plan(getattr(queries, name)(spark, folder))
    assert "concept_ancestor.parquet" in text and "Join" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEval" not in text


def shuffles(df) -> int:
    return len(re.findall(r"Exchange (?:hash|range)partitioning", plan(df)))


@pytest.mark.parametrize("by_range", [False, True])
def test_concepts_and_synonyms_are_shuffled_once(spark, folder, by_range):
    t = read_tables(spark, folder)
    assert shuffles(extract.concepts_with_synonyms(t.concept, t.concept_synonym, by_range)) == 1
    assert shuffles(graph.concept_nodes(t.concept, t.concept_synonym, by_range)) == 1


def test_edges_with_unknown_ends_drop_without_a_shuffle(spark, tmp_path):
    links = spark.createDataFrame([(1, 2), (1, 9), (9, 1), (2, 2), (2, 2), (None, 1), (1, None)], "src bigint, dst bigint")
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "concept_id bigint")
    graph.unknown_ends(ids, links).write.parquet(f"{tmp_path}/unknown")
    unknown = spark.read.parquet(f"{tmp_path}/unknown")
    kept = graph.without_unknown_ends(links, unknown, "src", "dst")
    assert shuffles(kept) == 0
    assert sorted(map(tuple, kept.select("src", "dst").collect())) == [(1, 2), (2, 2), (2, 2)]
    assert sorted(map(tuple, graph.both_ends_exist(links, ids, "src", "dst").select("src", "dst").collect())) == [(1, 2), (2, 2), (2, 2)]


def test_edge_counts_do_not_sort_the_edges(spark, folder):
    """A concept at the end of most edges would bring them all into one task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        text = plan(queries.edge_counts_by_type(spark, folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text


def test_unknown_ends_of_any_size_are_found(spark):
    ids = [0, 1, 4095, 4096, -1, -4097, 2**31, 2**62, 2**63 - 1, -2**63]
    links = spark.createDataFrame([(i, i + 1 if i < 2**63 - 1 else None) for i in ids], "src bigint, dst bigint")
    known = spark.createDataFrame([(i,) for i in [*ids[::2], 5, None]], "concept_id bigint")
    found = sorted(r.concept_id for r in graph.unknown_ends(known, links).collect())
    used = {*ids, *(i + 1 for i in ids if i < 2**63 - 1)}
    assert found == sorted(used - {*ids[::2], 5})


def test_looked_up_terms_are_compared_with_the_nodes_once(spark, tmp_path, small_dir):
    """Terms without a match are known from the same comparison, so the list is not read again for them."""
    root = str(tmp_path / "graph")
    jobs.build_and_store(read_tables(spark, small_dir), root)
    terms = f"{tmp_path}/wanted_terms"
    spark.createDataFrame([("label", "Standard"), ("label", "no such label"), ("name", "no such name"), ("code", None)],
                          "kind string, term string").write.parquet(terms)
    found = lookup.stored_lookup(graph_store.open_graph(spark, root), spark.read.parquet(terms))
    assert not [f for f in found.inputFiles() if "wanted_terms" in f]
    assert sorted((r.kind, str(r.term)) for r in found.where("concept_id IS NULL").collect()) == [
        ("code", "None"), ("label", "no such label"), ("name", "no such name")]
    assert found.where("term = 'Standard'").count() > 1


def test_an_edge_type_common_to_all_edges_is_not_shuffled(spark, folder, tmp_path, monkeypatch):
    """Only the columns below the exchange travel; the type is added to the rows after it."""
    t, seen = read_tables(spark, folder), []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: seen.append(plan(self._df)))
    graph_store.write_table(graph.ancestry_rows(t.concept_ancestor), str(tmp_path), "v", "ancestor_edges")
    assert "HAS_ANCESTOR" in seen[0].split("Exchange rangepartitioning")[0]
    assert "HAS_ANCESTOR" not in seen[0].split("Exchange rangepartitioning")[1]
