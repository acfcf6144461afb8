"""Laws that tie the queries together, on the copy with nulls, repeats and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from vocabgraph.plans import queries


@pytest.fixture(scope="module")
def odd():
    path = os.path.join(data_root(), "odd")
    return path if os.path.isdir(path) else os.path.join(data_root(), "sf0.001")


def test_kept_plus_dangling_equals_input(spark, odd):
    diff = {r["edge_kind"]: r for r in queries.bulk_online_edge_diff(spark, odd).collect()}
    dangling = {r["edge_kind"]: r["count"] for r in queries.dangling_edges(spark, odd).groupBy("edge_kind").count().collect()}
    kept = {
        "IN_DOMAIN": queries.in_domain_edges(spark, odd).count(),
        "FROM_VOCABULARY": queries.from_vocabulary_edges(spark, odd).count(),
        "SEMANTIC": queries.semantic_edges(spark, odd).count(),
        "HAS_ANCESTOR": queries.ancestor_edges(spark, odd).count(),
    }
    for kind, row in diff.items():
        assert row["online_rows"] == kept[kind], kind
        assert row["dropped"] == dangling.get(kind, 0), kind
        assert row["bulk_rows"] == kept[kind] + dangling.get(kind, 0), kind


def test_label_counts_sum_to_node_count(spark, odd):
    total = queries.node_counts_by_label_combination(spark, odd).agg(F.sum("count")).first()[0]
    assert total == queries.count_nodes(spark, odd).first()["count"]


def test_edge_view_agrees_with_type_counts(spark, odd):
    a = {r["rel_type"]: r["count"] for r in queries.graph_edges(spark, odd).groupBy("rel_type").count().collect()}
    b = {r["rel_type"]: r["count"] for r in queries.edge_counts_by_type(spark, odd).collect()}
    assert a == b


def test_online_vocabulary_edges_are_a_subset(spark, odd):
    online = queries.from_vocabulary_edges_online(spark, odd)
    assert online.subtract(queries.from_vocabulary_edges(spark, odd)).count() == 0
    assert online.count() <= queries.in_domain_edges(spark, odd).count()


def test_results_do_not_depend_on_partition_count(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(str, queries.neighbor_summary(spark, odd).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(str, queries.neighbor_summary(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_hierarchy_directions_are_mirrors(spark, odd):
    inc = queries.hierarchy_summary(spark, odd).agg(F.sum("count")).first()[0]
    out = queries.hierarchy_summary_outgoing(spark, odd).agg(F.sum("count")).first()[0]
    assert inc == out == queries.ancestor_edges(spark, odd).count()
