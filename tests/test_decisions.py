"""Behaviours chosen where the established tool was inconsistent or lossy."""

import datetime as dt
from vocabgraph.plans import jobs, queries


def test_loader_casts_bad_ids_to_null_and_keeps_empty_codes(spark):
    text = spark.createDataFrame(
        [("1.9", "n", "Drug", "V", "K", "S", "", "2000-01-01", "2099-12-31", None, None),
         ("2", "m", "Drug", "V", "K", None, "007", "2000-01-01", "2099-12-31", "D", "a|b")],
        ", ".join(f"{c} string" for c in jobs.EXTRACT_COLUMNS["concepts_optimized.csv"]))
    empty = {name: spark.createDataFrame([], ", ".join(f"{c} string" for c in cols))
             for name, cols in jobs.EXTRACT_COLUMNS.items() if name != "concepts_optimized.csv"}
    g = jobs.graph_from_extract({"concepts_optimized.csv": text, **empty})
    got = {r["name"]: r for r in g.concept_nodes.collect()}
    assert got["n"]["concept_id"] is None and got["n"]["concept_code"] == "" and got["n"]["synonyms"] == []
    assert got["m"]["concept_id"] == 2 and got["m"]["synonyms"] == ["a", "b"]
    assert got["m"]["valid_start_date"] == dt.date(2000, 1, 1)
