"""Bulk-import files from extract files: exact headers and lines, no endpoint checks,
and a rerun that replaces instead of appending."""

import glob
import os

from vocabgraph.plans import jobs

# Extract files invented for these tests; NULL is an unquoted empty field.
EXTRACT = {
    "domain.csv": 'domain_id,domain_name,domain_concept_id\n"Exposure","Exposure, any","61"\n',
    "vocabulary.csv": ('vocabulary_id,vocabulary_name,vocabulary_reference,vocabulary_version,vocabulary_concept_id\n'
                       '"LeafCodes","Leaf codes",,"3b","81"\n'),
    "concepts_optimized.csv": (
        'concept_id,concept_name,domain_id,vocabulary_id,concept_class_id,standard_concept,concept_code,'
        'valid_start_date,valid_end_date,invalid_reason,synonyms\n'
        '"31","Moss","Exposure","LeafCodes","Plant","S","004","2011-05-02","2088-08-08",,"bryum|peat moss"\n'
        '"32","Wet stone","Place/Thing","RockCodes","Stone",,"r7","2011-05-02","2019-01-01","D",\n'),
    "concept_relationship.csv": (
        'concept_id_1,concept_id_2,relationship_id,valid_start_date,valid_end_date,invalid_reason\n'
        '"31","32","grows on","2011-05-02","2019-01-01","D"\n"31","99","near (by)","2011-05-02","2088-08-08",\n'
        '"32","31","carries","2011-05-02","2088-08-08",\n'),
    "concept_ancestor.csv": (
        'descendant_concept_id,ancestor_concept_id,min_levels_of_separation,max_levels_of_separation\n'
        '"31","31","0","0"\n"31","77","2","3"\n'),
}

EXPECTED = {
    "nodes_domain.csv": [":ID,domain_name,domain_concept_id,:LABEL", 'Exposure,"Exposure, any",61,Domain'],
    "nodes_vocabulary.csv": [":ID,vocabulary_name,vocabulary_reference,vocabulary_version,vocabulary_concept_id,:LABEL",
                             "LeafCodes,Leaf codes,,3b,81,Vocabulary"],
    "nodes_concept.csv": [
        ":ID,name:string,concept_code:string,standard_concept:string,invalid_reason:string,valid_start_date:date,"
        "valid_end_date:date,synonyms:string[],:LABEL",
        "31,Moss,004,S,,2011-05-02,2088-08-08,bryum|peat moss,Concept;Exposure;Standard",
        "32,Wet stone,r7,,D,2011-05-02,2019-01-01,,Concept;PlaceThing"],
    "rels_in_domain.csv": [":START_ID,:END_ID,:TYPE", "31,Exposure,IN_DOMAIN", "32,Place/Thing,IN_DOMAIN"],
    "rels_from_vocabulary.csv": [":START_ID,:END_ID,:TYPE", "31,LeafCodes,FROM_VOCABULARY", "32,RockCodes,FROM_VOCABULARY"],
    "rels_semantic.csv": [":START_ID,:END_ID,valid_start_date:date,valid_end_date:date,invalid_reason:string,:TYPE",
                          "31,32,2011-05-02,2019-01-01,D,GROWS_ON", "31,99,2011-05-02,2088-08-08,,NEAR_BY",
                          "32,31,2011-05-02,2088-08-08,,CARRIES"],
    "rels_ancestor.csv": [":START_ID,:END_ID,min_levels:int,max_levels:int,:TYPE", "31,31,0,0,HAS_ANCESTOR",
                          "31,77,2,3,HAS_ANCESTOR"],
}


def read_dataset(folder):
    header = open(os.path.join(folder, "_header.csv"), encoding="utf-8").read().splitlines()
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        lines += open(part, encoding="utf-8").read().splitlines()
    return header, lines


def write_extract(folder):
    os.makedirs(folder, exist_ok=True)
    for name, text in EXTRACT.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)


def test_bulk_files_match_by_line(spark, tmp_path):
    src, out = str(tmp_path / "extract"), str(tmp_path / "import")
    write_extract(src)
    manifest = {r["file_name"]: (r["header"], r["records"]) for r in
                jobs.bulk_import_from_extract(spark, src, out).collect()}
    for name, lines in EXPECTED.items():
        header, body = read_dataset(os.path.join(out, name))
        assert header == lines[:1], name
        assert sorted(body) == sorted(lines[1:]), name
        assert manifest[name] == (lines[0], len(lines) - 1)


def test_rerun_replaces(spark, tmp_path):
    src, out = str(tmp_path / "extract"), str(tmp_path / "import")
    write_extract(src)
    jobs.bulk_import_from_extract(spark, src, out).collect()
    again = {r["file_name"]: r["records"] for r in jobs.bulk_import_from_extract(spark, src, out).collect()}
    assert again["rels_in_domain.csv"] == 2
    header, body = read_dataset(os.path.join(out, "rels_in_domain.csv"))
    assert len(header) == 1 and len(body) == 2


def test_id_spaces_headers(spark, tmp_path):
    src, out = str(tmp_path / "extract"), str(tmp_path / "import")
    write_extract(src)
    m = {r["file_name"]: r["header"] for r in jobs.bulk_import_from_extract(spark, src, out, id_spaces=True).collect()}
    assert m["rels_in_domain.csv"] == ":START_ID(Concept),:END_ID(Domain),:TYPE"
    assert m["nodes_concept.csv"].startswith(":ID(Concept),name:string")


def test_labels_take_the_importer_delimiter(spark, tmp_path):
    src, out = str(tmp_path / "extract"), str(tmp_path / "import")
    write_extract(src)
    jobs.bulk_import_from_extract(spark, src, out, label_delimiter="|")
    _, body = read_dataset(os.path.join(out, "nodes_concept.csv"))
    assert sorted(line.rpartition(",")[2] for line in body) == ["Concept|Exposure|Standard", "Concept|PlaceThing"]


def test_importer_arguments_list_header_then_parts(tmp_path):
    settings, args = jobs.importer_arguments(str(tmp_path))[:2], jobs.importer_arguments(str(tmp_path))[2:]
    assert settings == ["--array-delimiter=|", "--multiline-fields=true"]
    assert len(args) == 7 and args[0].startswith("--nodes=") and args[-1].startswith("--relationships=")
    assert all("_header.csv," in a for a in args)


def test_only_the_ids_of_concepts_are_kept_for_their_edges(spark, tmp_path, monkeypatch):
    write_extract(str(tmp_path))
    kept, materialize = [], jobs.validate.materialize
    monkeypatch.setattr(jobs.validate, "materialize", lambda df: kept.append(df.columns) or materialize(df))
    frames = jobs.bulk_frames_from_extract(jobs.read_extract(spark, str(tmp_path)))
    assert kept == [["concept_id", "domain_id", "vocabulary_id"]]
    assert sorted(tuple(r) for r in frames["rels_in_domain.csv"].collect()) == [
        ("31", "Exposure", "IN_DOMAIN"), ("32", "Place/Thing", "IN_DOMAIN")]
