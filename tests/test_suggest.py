"""Mapping suggestions against a score of every source with every target.

All concepts and names are invented for these tests."""

import random
import re
import unicodedata
from vocabgraph.operators.suggest import _rarest_shared, standard_mapping_suggestions
from vocabgraph.schemas import CONCEPT, CONCEPT_RELATIONSHIP, CONCEPT_SYNONYM

# "dose" stands in nearly every name, the other words in few.
WORDS = ["dose"] * 6 + "amber basin cedar delta ember fjord grove haven inlet jetty knoll ledge".split()


def names(seed: int) -> str:
    pick = random.Random(seed)
    return pick.choice([" ", ", ", " - "]).join(pick.choice([str.upper, str.lower, str.title])(w) for w in pick.choices(WORDS, k=pick.randint(1, 6)))
SYNONYMS = [(i, names(i + 1000), 1) for i in range(0, 240, 3)] + [(306, "cedar delta ember", 1), (999, "amber dose", 1), (306, "漢字", 1), (303, "漢字", 1)]


def test_no_concepts_give_no_suggestions(spark):
    empty = [spark.createDataFrame([], schema) for schema in (CONCEPT, CONCEPT_SYNONYM, CONCEPT_RELATIONSHIP)]
    assert standard_mapping_suggestions(*empty).count() == 0


def test_names_that_share_one_of_their_words_are_not_compared(spark):
    sets = spark.createDataFrame([([1, 20, 30, 40],), ([1, 21, 31, 41],), ([1, 20, 30, 50],), ([1],)], "words array<bigint>")
    keys = [{(k["first"], k["second"]) for k in r[0]} for r in sets.select(_rarest_shared("words", 70)).collect()]
    assert not keys[0] & keys[1] and not keys[0] & keys[3]
    assert (1, 20) in keys[0] & keys[2] and keys[3] == {(1, -1)}
