"""Extract CSV: forced quoting keeps NULL apart from '', and every character survives."""

import csv
import glob

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vocabgraph.sources import csv_files

# Made-up values for the test: the dirt vocabulary names carry.
ODD = [
    None, "", " ", "  lead and trail  ", 'say "hi"', '"', '""', "a,b", "line1\nline2", "cr\r\nlf", "tab\there",
    "pipe|inside", "back\\slash", '\\"', "Ünïcödé é", "高血圧症", "emoji 🙂", "NA", "None", "null", "N/A",
]


def roundtrip(spark, tmp_path, values, name="d.csv"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v string")
    path = str(tmp_path / name)
    assert csv_files.write_forced_quotes(df, path, part_records=3) == len(values)
    assert csv_files.read_header(spark, path) == ["k", "v"]
    assert all(len(list(csv.reader(open(f, encoding="utf-8", newline="")))) <= 3 for f in glob.glob(f"{path}/part-*"))
    back = csv_files.read_text_columns(spark, path, ["v", "k"])
    return {int(r["k"]): r["v"] for r in back.collect()}


def test_odd_values_survive(spark, tmp_path):
    got = roundtrip(spark, tmp_path, ODD)
    assert got == dict(enumerate(ODD))


def test_written_text_quotes_every_non_null_value(spark, tmp_path):
    df = spark.createDataFrame([(1, None, ""), (2, 'x"y', "z")], "a int, b string, c string")
    path = str(tmp_path / "q.csv")
    csv_files.write_forced_quotes(df.coalesce(1), path)
    lines = sorted(line for p in glob.glob(f"{path}/part-*") for line in open(p, encoding="utf-8").read().splitlines())
    assert lines == ['"1",,""', '"2","x""y","z"']


def test_binding_by_name_and_missing_column(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    path = str(tmp_path / "b.csv")
    csv_files.write_forced_quotes(df, path)
    assert csv_files.read_text_columns(spark, path, ["y", "x"]).first().asDict() == {"y": "a", "x": "1"}
    try:
        csv_files.read_text_columns(spark, path, ["z"])
    except ValueError as e:
        assert "z" in str(e)
    else:
        raise AssertionError("a missing column must fail")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(max_size=20)), min_size=1, max_size=25))
def test_any_text_survives(spark, tmp_path_factory, values):
    values = [v.replace("\x00", "") if v is not None else None for v in values]
    got = roundtrip(spark, tmp_path_factory.mktemp("h"), values)
    assert got == dict(enumerate(values))
