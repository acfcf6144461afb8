"""Name rules: the label rule keeps the case inside each word; the two edge-type rules
differ in underscores and trimming."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vocabgraph.functions.names import domain_label, reltype

LABEL_CASES = [
    ("Result value", "ResultValue"), ("Condition/Device", "ConditionDevice"), ("--", ""), ("", ""), (None, ""),
    ("bEE hive", "BEEHive"), ("\tfern\n", "Fern"), ("7th floor", "7thFloor"), ("snow_shoe", "SnowShoe"),
    ("Öl lamp", "LLamp"), ("x+y=z", "XYZ"),
]
RELTYPE_CASES = [
    ("Is a", "IS_A"), ("Has unit (LabCodes)", "HAS_UNIT_LABCODES"), ("Maps To", "MAPS_TO"), ("_has_context_", "HAS_CONTEXT"),
    ("", ""), (None, ""), ("__", ""), ("near __ by", "NEAR_BY"), ("9 lives?", "9_LIVES"), ("grows\ton", "GROWS_ON"),
    ("naïve of", "NA_VE_OF"),
]
ONLINE_CASES = [
    ("Has unit (LabCodes)", "HAS_UNIT_LABCODES_"), ("Has unit - LabCodes", "HAS_UNIT_LABCODES"),
    ("Has brand__name", "HAS_BRAND__NAME"), ("_has_context_", "_HAS_CONTEXT_"),
    ("Maps to", "MAPS_TO"), ("", ""), (None, ""),
]


def _apply(spark, cases, expr):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(cases)], "i int, raw string")
    got = {r["i"]: r["out"] for r in df.select("i", expr("raw").alias("out")).collect()}
    return [(raw, got[i], want) for i, (raw, want) in enumerate(cases)]


def test_label_rule(spark):
    for raw, got, want in _apply(spark, LABEL_CASES, domain_label):
        assert got == want, raw


def test_bulk_reltype_rule(spark):
    for raw, got, want in _apply(spark, RELTYPE_CASES, reltype):
        assert got == want, raw


def test_online_reltype_rule(spark):
    for raw, got, want in _apply(spark, ONLINE_CASES, lambda c: reltype(c, "online")):
        assert got == want, raw


def test_unknown_dialect_is_an_error():
    with pytest.raises(ValueError):
        reltype("x", "other")


def _python_label(s):
    import re
    return "".join(w[:1].upper() + w[1:] for w in re.split(r"[^A-Za-z0-9]+", s or ""))


def _python_reltype(s):
    import re
    return re.sub(r"[^A-Za-z0-9]+", "_", s or "").strip("_").upper()


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZ09 _-/()é|\t")), max_size=12), min_size=1, max_size=20))
def test_rules_agree_with_a_direct_reading(spark, values):
    cases = [(v, None) for v in values]
    labels = _apply(spark, cases, domain_label)
    types = _apply(spark, cases, reltype)
    for (raw, got, _), (_, got_t, _) in zip(labels, types):
        assert got == _python_label(raw)
        assert got_t == _python_reltype(raw)
