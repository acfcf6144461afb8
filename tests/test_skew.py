"""A hub concept holding a large share of all edges gives the same summaries as a direct
count, and its samples are the first names in order."""

import datetime as dt

from pyspark.sql import functions as F
from vocabgraph.operators import validate
from vocabgraph.plans import queries

D0, D1 = dt.date(2000, 1, 1), dt.date(2099, 12, 31)
N = 6000


def test_summaries_of_busy_and_other_concepts_agree(spark, monkeypatch):
    # Made-up edges: parallel ones, missing names, and targets of both kinds.
    edges = spark.createDataFrame(
        [(s, t, None if i % 5 == 0 else f"n{i % 3}", None if i % 2 else i, f"k{i}" if i % 2 else None)
         for s in range(8) for t in ("A", "B") for i in range(1 + 2 * s)],
        "src long, rel_type string, target_name string, target_num long, target_key string")
    expected = sorted(map(str, validate.neighbor_summary(edges).collect()))
    for limit in (0, 9, 1000):
        monkeypatch.setattr(validate, "BUSY_EDGES", limit)
        assert sorted(map(str, validate.neighbor_summary(edges, shared=True).collect())) == expected


def test_edges_are_brought_together_once(spark):
    edges = spark.createDataFrame([(1, "A", "x", 2, None)], "src long, rel_type string, target_name string, target_num long, target_key string")
    by_type = validate.neighbor_summary(edges, shared=True)
    by_concept = by_type.groupBy("concept_id").agg(F.collect_list("rel_type"))
    count = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (by_type, by_concept)]
    assert count[0] == count[1]
