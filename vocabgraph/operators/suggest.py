"""Standard concepts suggested for concepts without a current mapping, by similar names.

Names are compared as sets of words. Two sets that share enough of their words also share two
of their rarest, so only sets that meet at such a pair of words are compared. Frequent words
therefore bring few sets together, and no pair is scored twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vocabgraph.functions.text import words
from vocabgraph.operators.codes import current_mappings
from vocabgraph.operators.validate import materialize

SUGGESTIONS = 3


def unmapped_concepts(concept: DataFrame, concept_relationship: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sources, targets), both as distinct ``concept_id``. Targets are the standard concepts that
    are still valid; sources are the concepts that are not standard and have no current 'Maps to'
    link to a target."""
    ids = concept.select("concept_id").distinct()
    standard = concept.where(F.col("standard_concept") == F.lit("S"))
    targets = standard.where(F.col("invalid_reason").isNull()).select("concept_id").distinct()
    mapped = current_mappings(concept_relationship).join(
        targets.withColumnRenamed("concept_id", "target_id"), "target_id", "left_semi").select("concept_id")
    sources = ids.join(standard.select("concept_id"), "concept_id", "left_anti").join(mapped, "concept_id", "left_anti")
    return sources, targets


def _first(rows: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group with their ``rank``; Spark cuts the groups before the shuffle."""
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= k)


def _rarest_shared(words: str, percent: int) -> Column:
    """Every pair of words (``first``, ``second``) that can be the two rarest ones shared with a
    similar set, with the number of words ``after`` them; ``second`` is -1 for a single shared word.
    ``words`` are ordered by rarity."""
    size = F.size(words)
    # A similar set shares at least this many words.
    needed = F.ceil(size * F.lit(percent) / 100).cast("int")
    firsts = F.slice(words, F.lit(1), F.greatest(size - F.greatest(needed, F.lit(2)) + 2, F.lit(0)))

    def key(first: Column, second: Column, after: Column) -> Column:
        return F.struct(first.alias("first"), second.cast("bigint").alias("second"), after.cast("int").alias("after"))

    pairs = F.flatten(F.transform(firsts, lambda v, i: F.transform(
        F.slice(firsts, i + 2, size), lambda w, j: key(v, w, size - i - j - 2))))
    alone = F.transform(F.when(needed == 1, F.col(words)).otherwise(F.array().cast("array<bigint>")), lambda v: key(v, F.lit(-1), F.lit(-1)))
    return F.concat(pairs, alone)


def similar_word_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(``source_set``, ``target_set``, ``score``): the pairs of word sets of which at least
    ``percent`` of all their words, taken together, are shared; the score is that share.

    ``sets`` holds one row per set: ``set_id``, ``words`` (distinct) and whether it ``asks`` and
    ``answers``; pairs join a set that asks to one that answers.
    """
    each = sets.select("set_id", F.explode("words").alias("word"))
    # Words by rarity, as numbers: smaller is rarer.
    places = materialize(each.groupBy("word").agg(F.count(F.lit(1)).alias("uses")).orderBy("uses", "word").select(
        "word", F.monotonically_increasing_id().alias("place")))
    ordered = each.join(places, "word").groupBy("set_id").agg(F.sort_array(F.collect_list("place")).alias("words"))
    keyed = ordered.join(sets.select("set_id", "asks", "answers"), "set_id").select(
        "set_id", "asks", "answers", "words", F.size("words").alias("size"), F.explode(_rarest_shared("words", percent)).alias("key")).select(
        "set_id", "asks", "answers", "words", "size", "key.*")
    a, b = keyed.where("asks").alias("a"), keyed.where("answers").alias("b")
    both = F.col("a.size") + F.col("b.size")
    # Rarer words than the key's are not shared, so only those after it can be.
    most = F.least("a.after", "b.after") + 2
    met = a.join(b, (F.col("a.first") == F.col("b.first")) & (F.col("a.second") == F.col("b.second"))
                 & (most * (100 + percent) >= both * percent)).select(
        F.col("a.set_id").alias("source_set"), F.col("b.set_id").alias("target_set"), F.col("a.first").alias("first"),
        F.col("a.second").alias("second"), F.array_intersect("a.words", "b.words").alias("shared"), both.alias("both"))
    # Pairs that meet at several keys count at the rarest.
    shared = F.size("shared")
    rarest = (F.get("shared", F.lit(0)) == F.col("first")) & (F.coalesce(F.get("shared", F.lit(1)), F.lit(-1)) == F.col("second"))
    return met.where(rarest & (shared * 100 >= (F.col("both") - shared) * percent)).select(
        "source_set", "target_set", (shared.cast("double") / (F.col("both") - shared)).alias("score"))


def standard_mapping_suggestions(concept: DataFrame, concept_synonym: DataFrame, concept_relationship: DataFrame,
                                 percent: int = 70, k: int = SUGGESTIONS) -> DataFrame:
    """(source_concept_id, rank, target_concept_id, score): for every unmapped concept up to ``k``
    valid standard concepts whose names or synonyms share at least ``percent`` of their words with
    one of its own, best first, then by id. Case, punctuation, spacing and word order do not
    matter. Concepts without such a target have no row.
    """
    sources, targets = unmapped_concepts(concept, concept_relationship)
    roles = sources.select("concept_id", F.lit(True).alias("asks")).unionByName(targets.select("concept_id", F.lit(False).alias("asks")))
    texts = concept.select("concept_id", F.col("concept_name").alias("text")).unionByName(
        concept_synonym.select("concept_id", F.col("concept_synonym_name").alias("text")))
    named = materialize(texts.distinct().join(roles, "concept_id").select(
        "concept_id", "asks", F.array_sort(F.array_distinct(words("text"))).alias("words")).where(F.size("words") > 0).distinct())
    sets = materialize(named.groupBy("words").agg(F.max("asks").alias("asks"), F.max(~F.col("asks")).alias("answers")).withColumn(
        "set_id", F.monotonically_increasing_id()))
    similar = similar_word_sets(sets, percent)
    owners = named.join(sets.select("words", "set_id"), "words").select("set_id", "concept_id", "asks")
    # Concepts that share a set share its scores, so of each set only the first k ids can be suggested.
    offered = _first(owners.where(~F.col("asks")), "set_id", [F.col("concept_id")], k).select(
        F.col("set_id").alias("target_set"), F.col("concept_id").alias("target_concept_id"))
    best = [F.col("score").desc(), F.col("target_concept_id")]
    by_set = similar.join(offered, "target_set").groupBy("source_set", "target_concept_id").agg(F.max("score").alias("score"))
    asking = owners.where("asks").select(F.col("set_id").alias("source_set"), F.col("concept_id").alias("source_concept_id"))
    by_concept = _first(by_set, "source_set", best, k).drop("rank").join(asking, "source_set").groupBy(
        "source_concept_id", "target_concept_id").agg(F.max("score").alias("score"))
    return _first(by_concept, "source_concept_id", best, k).select("source_concept_id", "rank", "target_concept_id", "score")
