"""Declared schemas of the source tables and of the graph tables.

Ids share one BIGINT id space; separation levels are INT; dates are DATE; everything else,
codes and one-letter flags included, is STRING.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


CONCEPT = _struct(
    ("concept_id", L), ("concept_name", S), ("domain_id", S), ("vocabulary_id", S),
    ("concept_class_id", S), ("standard_concept", S), ("concept_code", S),
    ("valid_start_date", D), ("valid_end_date", D), ("invalid_reason", S),
)
CONCEPT_SYNONYM = _struct(("concept_id", L), ("concept_synonym_name", S), ("language_concept_id", L))
CONCEPT_RELATIONSHIP = _struct(
    ("concept_id_1", L), ("concept_id_2", L), ("relationship_id", S),
    ("valid_start_date", D), ("valid_end_date", D), ("invalid_reason", S),
)
CONCEPT_ANCESTOR = _struct(
    ("ancestor_concept_id", L), ("descendant_concept_id", L),
    ("min_levels_of_separation", I), ("max_levels_of_separation", I),
)
VOCABULARY = _struct(
    ("vocabulary_id", S), ("vocabulary_name", S), ("vocabulary_reference", S),
    ("vocabulary_version", S), ("vocabulary_concept_id", L),
)
DOMAIN = _struct(("domain_id", S), ("domain_name", S), ("domain_concept_id", L))
CONCEPT_CLASS = _struct(("concept_class_id", S), ("concept_class_name", S), ("concept_class_concept_id", L))
RELATIONSHIP = _struct(
    ("relationship_id", S), ("relationship_name", S), ("is_hierarchical", S),
    ("defines_ancestry", S), ("reverse_relationship_id", S), ("relationship_concept_id", L),
)

# Source tables by the name they are stored under. The source's ``domain`` table is stored
# as ``concept_domain``.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "concept": CONCEPT,
    "concept_synonym": CONCEPT_SYNONYM,
    "concept_relationship": CONCEPT_RELATIONSHIP,
    "concept_ancestor": CONCEPT_ANCESTOR,
    "vocabulary": VOCABULARY,
    "concept_domain": DOMAIN,
    "concept_class": CONCEPT_CLASS,
    "relationship": RELATIONSHIP,
}

# Columns that may hold NULL in the source DDL; all others are NOT NULL.
NULLABLE_COLUMNS = frozenset({"standard_concept", "invalid_reason", "vocabulary_reference", "vocabulary_version"})

LABELS = T.ArrayType(S)

DOMAIN_NODES = _struct(("domain_id", S), ("name", S), ("concept_id", L), ("labels", LABELS))
VOCABULARY_NODES = _struct(
    ("vocabulary_id", S), ("name", S), ("concept_id", L),
    ("vocabulary_reference", S), ("vocabulary_version", S), ("labels", LABELS),
)
CONCEPT_NODES = _struct(
    ("concept_id", L), ("name", S), ("domain_id", S), ("vocabulary_id", S),
    ("concept_class_id", S), ("standard_concept", S), ("concept_code", S),
    ("valid_start_date", D), ("valid_end_date", D), ("invalid_reason", S),
    ("synonyms", T.ArrayType(S)), ("labels", LABELS),
)
IN_DOMAIN_EDGES = _struct(("src", L), ("dst", S), ("rel_type", S))
FROM_VOCABULARY_EDGES = _struct(("src", L), ("dst", S), ("rel_type", S))
SEMANTIC_EDGES = _struct(
    ("src", L), ("dst", L), ("rel_type", S), ("valid_start", D), ("valid_end", D), ("invalid_reason", S),
)
ANCESTOR_EDGES = _struct(("src", L), ("dst", L), ("rel_type", S), ("min_levels", I), ("max_levels", I))

# The seven stored graph tables, in load order.
GRAPH_SCHEMAS: dict[str, T.StructType] = {
    "domain_nodes": DOMAIN_NODES,
    "vocabulary_nodes": VOCABULARY_NODES,
    "concept_nodes": CONCEPT_NODES,
    "in_domain_edges": IN_DOMAIN_EDGES,
    "from_vocabulary_edges": FROM_VOCABULARY_EDGES,
    "semantic_edges": SEMANTIC_EDGES,
    "ancestor_edges": ANCESTOR_EDGES,
}
