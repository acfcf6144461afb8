"""Download-file ingest: physical line numbers across input splits, and the reasons a line
is rejected."""

import os

import pytest
from pyspark.sql import functions as F

from vocabgraph.schemas import CONCEPT_ANCESTOR, VOCABULARY
from vocabgraph.sources.download_files import classify, ingest_vocabulary_files, loaded_tables, numbered_lines, published_loads


def test_line_numbers_match_the_file_across_splits(spark, tmp_path):
    path = tmp_path / "big.txt"
    lines = [f"line {i} " + "x" * (i % 50) for i in range(20000)]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = {r["line_number"]: r["line"] for r in numbered_lines(spark, str(path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i + 1: line for i, line in enumerate(lines)}


def test_reasons_in_order_of_precedence(spark, tmp_path):
    header = "ancestor_concept_id\tdescendant_concept_id\tmin_levels_of_separation\tmax_levels_of_separation"
    body = [
        "1\t2\t0\t0",          # loads
        "1\t2\t0",             # too few fields
        "1\t2\t0\t0\t9",       # too many fields
        "\t2\t0\t0",           # a required value is empty
        "1\t2\tx\t0",          # not an integer
        "1\t2\t99999999999\t0",  # beyond 32 bits for a level
        "1\t 2\t0\t0",         # space inside an integer field
        "",                    # an empty line
    ]
    path = tmp_path / "CONCEPT_ANCESTOR.csv"
    path.write_text("\n".join([header] + body) + "\n", encoding="utf-8")
    out = classify(numbered_lines(spark, str(path)), header.split("\t"), CONCEPT_ANCESTOR)
    got = {r["line_number"]: r["reason"] for r in out.collect()}
    assert got == {2: None, 3: "field_count", 4: "field_count", 5: "missing_value", 6: "bad_value",
                   7: "bad_value", 8: "bad_value", 9: "field_count"}


def test_ingest_loads_first_line_binds_by_name_and_quarantines(spark, tmp_path):
    src = tmp_path / "download"
    src.mkdir()
    # Columns in another order than the table declares; NULL as empty.
    (src / "VOCABULARY.csv").write_text(
        "vocabulary_name\tvocabulary_id\tvocabulary_reference\tvocabulary_version\tvocabulary_concept_id\n"
        "Nursing Assessment\tNA\t\t\t107\n"
        "Bad\tX\t\t\tseven\n", encoding="utf-8")
    (src / "DOMAIN.csv").write_text("domain_id\tdomain_name\tdomain_concept_id\nDrug\tDrug\t11\n", encoding="utf-8")
    result = ingest_vocabulary_files(spark, str(src), str(tmp_path / "tables"))
    summary = {r["table_name"]: (r["lines"], r["loaded"], r["rejected"]) for r in result.summary.collect()}
    assert summary == {"vocabulary": (2, 1, 1), "concept_domain": (1, 1, 0)}
    row = result.tables["vocabulary"].first()
    assert (row["vocabulary_id"], row["vocabulary_name"], row["vocabulary_reference"], row["vocabulary_concept_id"]) == (
        "NA", "Nursing Assessment", None, 107)
    assert result.tables["vocabulary"].schema == VOCABULARY
    q = result.quarantine.collect()
    assert [(r["file_name"], r["line_number"], r["reason"]) for r in q] == [("VOCABULARY.csv", 3, "bad_value")]
    (load,) = published_loads(spark, str(tmp_path / "tables"))
    assert os.path.isdir(f"{load}/quarantine")


def test_lines_split_at_newline_only(spark, tmp_path):
    path = tmp_path / "f.txt"
    path.write_bytes(b"a\r\nb\rc\n")
    got = [r["line"] for r in numbered_lines(spark, str(path)).orderBy("line_number").collect()]
    assert got == ["a\r", "b\rc"]
    assert numbered_lines(spark, str(path)).select(F.max("line_number")).first()[0] == 2


def test_a_table_without_declared_schema_loads_as_text(spark, tmp_path):
    src = tmp_path / "download"
    src.mkdir()
    # Made-up strength rows: an empty amount is allowed, a short line is not.
    (src / "DRUG_STRENGTH.csv").write_text(
        "drug_concept_id\tingredient_concept_id\tamount_value\n1\t2\t\n3\t4\n", encoding="utf-8")
    result = ingest_vocabulary_files(spark, str(src), str(tmp_path / "tables"))
    assert [tuple(r) for r in result.summary.collect()] == [("drug_strength", 2, 1, 1)]
    row = result.tables["drug_strength"].first()
    assert (row["drug_concept_id"], row["amount_value"]) == ("1", None)


def test_a_failed_load_leaves_nothing_and_can_be_repeated(spark, tmp_path):
    """One made-up file lacks a declared column; after its repair every row is there once."""
    src, target = tmp_path / "download", str(tmp_path / "tables")
    src.mkdir()
    (src / "DOMAIN.csv").write_text("domain_id\tdomain_name\tdomain_concept_id\nDrug\tDrug\t11\n\tDrug\t12\n", encoding="utf-8")
    (src / "CONCEPT_CLASS.csv").write_text("concept_class_id\tconcept_class_name\nC\tClass\n", encoding="utf-8")
    with pytest.raises(ValueError, match="concept_class_concept_id"):
        ingest_vocabulary_files(spark, str(src), target)
    assert set(loaded_tables(spark, target)) == {"quarantine"} and loaded_tables(spark, target)["quarantine"].isEmpty()
    (src / "CONCEPT_CLASS.csv").write_text(
        "concept_class_id\tconcept_class_name\tconcept_class_concept_id\nC\tClass\t5\n", encoding="utf-8")
    result = ingest_vocabulary_files(spark, str(src), target)
    assert {name: df.count() for name, df in result.tables.items()} == {"concept_domain": 1, "concept_class": 1}
    assert result.quarantine.count() == 1
    ingest_vocabulary_files(spark, str(src), target)  # a later load adds its rows
    assert loaded_tables(spark, target)["concept_domain"].count() == 2


def test_lines_are_numbered_where_they_are_read(spark, tmp_path):
    spark.range(50).selectExpr("CAST(id AS string) AS value").write.text(f"{tmp_path}/lines")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = numbered_lines(spark, f"{tmp_path}/lines")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
