"""The whole pipeline over small invented documents, with odd rows."""

import corpus_pipeline
import pytest

WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north oasis".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, row long"


def text(seed: int, count: int = 40) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed + 3)) % len(WORDS)] + str((seed * i) % 11) for i in range(count))


ITEM = "which harbour lies north of the old stone bridge where seven boats wait for the morning tide to turn again"
ROWS = [(i, text(i), "en", f"s{i % 3}", 1, f"own {i}", i) for i in range(60)] + [
    (70, text(1), "en", "s0", 1, "copy", 0), (71, f"{text(200)} {ITEM} {text(201)}", "en", "s1", 1, "leak", 0),
    (None, text(300), None, None, None, "no id", 0), (5, text(301), "en", "s1", 1, "same id", 0), (72, None, "en", "s0", 0, "null text", 0)]


@pytest.fixture
def folder(spark, tmp_path):
    def write(rows):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        labels = [(i, 1, int(i % 2 == 0)) for i in range(0, 60)] if rows else []
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        spark.createDataFrame([(1, ITEM)] if rows else [], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)
    return write


def test_each_stage_takes_effect_and_keeps_columns(spark, folder, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "TOXIC", 2.0)  # the labels here are arbitrary, so nothing is rejected
    got = corpus_pipeline.run(spark, folder(ROWS)).collect()
    own = {r.score for r in got}  # the input's own column of that name
    assert own <= {r[5] for r in ROWS} and not own & {"copy", "leak"}
    assert all(r.shard in range(24) for r in got) and len({(r.shard, r.slot) for r in got}) == len(got)


def test_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0
