"""Validation: key checks, node and edge counts, per-concept profiles, the one-row report and
the dangling-edge report.

Top-k samples use ``row_number() <= k`` over a window, which Spark plans as a partial
group limit before the shuffle: a hub concept with millions of edges sends at most k rows
per input split, never its whole neighbor list. Counts are separate partial aggregates.
Outgoing edges of other concepts are few and are brought together as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vocabgraph.functions.names import reltype
from vocabgraph.operators.graph import empty_strings
from vocabgraph.session import new_work_dir

SAMPLE_NEIGHBORS = 3
SAMPLE_HIERARCHY = 5
#: A concept with more outgoing edges than this is summed up before its edges are brought together.
BUSY_EDGES = 1000


def duplicate_keys(concepts: DataFrame, domain: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(kind, node_key, count) for every node key carried by two or more nodes of its kind.

    ``concepts`` holds one row per Concept node (distinct concept rows), so exact repeats
    never count; NULL keys are exempt. Empty when every key is unique.
    """
    def dups(df: DataFrame, kind: str, key: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") > 1)
            .select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("node_key"), "count")
        )

    return (
        dups(concepts, "Concept", "concept_id")
        .unionByName(dups(domain, "Domain", "domain_id"))
        .unionByName(dups(vocabulary, "Vocabulary", "vocabulary_id"))
    )


def count_nodes(domain_nodes: DataFrame, vocabulary_nodes: DataFrame, concept_nodes: DataFrame) -> DataFrame:
    """One row: the number of nodes of all kinds."""
    one = F.lit(1).alias("one")
    return (
        domain_nodes.select(one).unionByName(vocabulary_nodes.select(one)).unionByName(concept_nodes.select(one))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def node_counts_by_label_combination(nodes: DataFrame) -> DataFrame:
    """(label_combination, count): nodes per exact label set, keyed by the labels sorted by
    code point and joined with ':'. Unlabeled nodes are left out."""
    key = F.array_join(F.array_sort(F.col("labels")), ":")
    return (
        nodes.where(F.size("labels") > 0)
        .groupBy(key.alias("label_combination"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def node_counts_by_label(nodes: DataFrame) -> DataFrame:
    """(label, count): a node counts once for each of its labels."""
    return (
        nodes.select(F.explode(F.array_distinct("labels")).alias("label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def edge_counts_by_type(*edges: DataFrame) -> DataFrame:
    """(rel_type, count) over any number of edge tables, each with a ``rel_type`` column."""
    types = edges[0].select("rel_type")
    for e in edges[1:]:
        types = types.unionByName(e.select("rel_type"))
    return types.groupBy("rel_type").agg(F.count(F.lit(1)).alias("count"))


def semantic_type_counts(kept_relationships: DataFrame, dialect: str = "bulk") -> DataFrame:
    """(rel_type, count) of relationship rows kept as edges. Rows are counted per raw
    relationship_id first, so the edge-type rule runs once per distinct id instead of once
    per row; ids that standardize alike are then summed."""
    raw = kept_relationships.groupBy("relationship_id").agg(F.count(F.lit(1)).alias("count"))
    return raw.select(reltype("relationship_id", dialect).alias("rel_type"), "count")


def edge_counts_from_parts(*typed_counts: DataFrame) -> DataFrame:
    """(rel_type, count) summed over frames of (rel_type, count)."""
    out = typed_counts[0]
    for f in typed_counts[1:]:
        out = out.unionByName(f)
    return out.groupBy("rel_type").agg(F.sum("count").cast("bigint").alias("count"))


def first_names(name_rows: DataFrame, key: str, name: str) -> DataFrame:
    """(key, name): one name per key, the smallest, for keys that several rows carry."""
    return name_rows.groupBy(key).agg(F.min(name).alias(name))


def outgoing_edges(in_domain: DataFrame, from_vocabulary: DataFrame, semantic: DataFrame, ancestor: DataFrame,
                   concept_names: DataFrame, domain_names: DataFrame, vocabulary_names: DataFrame) -> DataFrame:
    """Every edge as (src, rel_type, target_name, target_num, target_key): the target's node
    name, its numeric id for concept targets, its text id for Domain and Vocabulary targets.

    The ``*_names`` frames hold one name per key (see ``first_names``), columns
    (concept_id, name), (domain_id, name), (vocabulary_id, name).
    """
    no_num = F.lit(None).cast("bigint")
    no_key = F.lit(None).cast("string")
    dom = in_domain.join(domain_names.withColumnRenamed("domain_id", "dst"), "dst").select(
        "src", "rel_type", F.col("name").alias("target_name"), no_num.alias("target_num"), F.col("dst").alias("target_key"))
    voc = from_vocabulary.join(vocabulary_names.withColumnRenamed("vocabulary_id", "dst"), "dst").select(
        "src", "rel_type", F.col("name").alias("target_name"), no_num.alias("target_num"), F.col("dst").alias("target_key"))
    cnames = concept_names.withColumnRenamed("concept_id", "dst")
    sem = semantic.select("src", "dst", "rel_type").join(cnames, "dst").select(
        "src", "rel_type", F.col("name").alias("target_name"), F.col("dst").alias("target_num"), no_key.alias("target_key"))
    anc = ancestor.select("src", "dst", "rel_type").join(cnames, "dst").select(
        "src", "rel_type", F.col("name").alias("target_name"), F.col("dst").alias("target_num"), no_key.alias("target_key"))
    return dom.unionByName(voc).unionByName(sem).unionByName(anc)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to the shared work folder and read it from there.

    The summaries read their edge list twice, once for counts and once for the samples,
    and the two branches prune different columns, so Spark would run the edge joins twice.
    From Parquet, the counts read only their key columns.
    """
    path = new_work_dir(df.sparkSession, "edges")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _first_k(rows: DataFrame, group: list[str], order: list[Column], value: str, k: int, out: str) -> DataFrame:
    """(group..., out): the ``value`` of the first ``k`` rows of each group in ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = rows.select(*group, value, F.row_number().over(w).alias("_rank")).where(F.col("_rank") <= k)
    picked = F.array_sort(F.collect_list(F.struct("_rank", value)))
    return ranked.groupBy(*group).agg(F.transform(picked, lambda x: x[value]).alias(out))


def _limited_summary(edges: DataFrame, k: int) -> DataFrame:
    """``neighbor_summary`` with counts and samples apart, so that at most ``k`` edges of a concept
    and type leave each input split."""
    counts = edges.groupBy("src", "rel_type").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("target_name").asc_nulls_first(), F.col("target_num").asc_nulls_first(), F.col("target_key").asc_nulls_first()]
    samples = _first_k(edges, ["src", "rel_type"], order, "target_name", k, "sample_neighbors")
    return counts.join(samples, ["src", "rel_type"]).select(
        F.col("src").alias("concept_id"), "rel_type", "count", "sample_neighbors")


def neighbor_summary(edges: DataFrame, k: int = SAMPLE_NEIGHBORS, shared: bool = False) -> DataFrame:
    """(concept_id, rel_type, count, sample_neighbors) per concept and outgoing edge type:
    the edge count and the target names of the first ``k`` edges in ascending (name, id)
    order; parallel edges and repeated targets count again. ``edges`` is
    ``outgoing_edges(...)``; ``shared`` stores it first (see ``materialize``), which
    pays off when it comes from large joins.

    Stored edges are brought together by concept once, which also serves a later grouping by
    concept. Only the counts and first names of the few concepts with very many edges go along.
    """
    if not shared:
        return _limited_summary(edges, k)
    edges = materialize(edges.where("src is not null and rel_type is not null"))
    busy = materialize(edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUSY_EDGES).select("src"))
    summed = _limited_summary(edges.join(busy, "src", "left_semi"), k).withColumnRenamed("concept_id", "src")
    others = edges.join(busy, "src", "left_anti").select(
        "src", "rel_type", F.lit(1).cast("bigint").alias("count"), F.struct("target_name", "target_num", "target_key").alias("target"))
    first = F.slice(F.sort_array(F.collect_list("target")), 1, k)["target_name"]
    return others.unionByName(summed, allowMissingColumns=True).repartition("src").groupBy(F.col("src").alias("concept_id"), "rel_type").agg(
        F.sum("count").alias("count"), F.coalesce(F.first("sample_neighbors"), first).alias("sample_neighbors"))


def hierarchy_summary(ancestor: DataFrame, concept_names: DataFrame, concepts: DataFrame,
                      direction: str = "incoming", k: int = SAMPLE_HIERARCHY, shared: bool = False) -> DataFrame:
    """(concept_id, count, sample_ancestors) for every concept id in ``concepts``.

    ``incoming`` follows HAS_ANCESTOR edges into the concept, so the names are its
    descendants; this is what the validation report has always shown under "ancestors".
    ``outgoing`` follows edges out of it and gives its true ancestors. Count 0 and [] when
    there are none. ``shared`` stores the joined edges first (see ``materialize``).
    """
    if direction == "incoming":
        key, other = "dst", "src"
    elif direction == "outgoing":
        key, other = "src", "dst"
    else:
        raise ValueError(f"direction must be 'incoming' or 'outgoing', not {direction!r}")
    edges = ancestor.select(F.col(key).alias("concept_id"), F.col(other).alias("other")).join(
        concept_names.withColumnRenamed("concept_id", "other"), "other")
    if shared:
        edges = materialize(edges)
    counts = edges.groupBy("concept_id").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("name").asc_nulls_first(), F.col("other").asc_nulls_first()]
    samples = _first_k(edges, ["concept_id"], order, "name", k, "sample_ancestors")
    summary = counts.join(samples, "concept_id")
    return concepts.select("concept_id").distinct().join(summary, "concept_id", "left").select(
        "concept_id",
        F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
        F.coalesce("sample_ancestors", empty_strings()).alias("sample_ancestors"),
    )


def concept_profiles(concepts: DataFrame, synonym_counts: DataFrame | None, neighbors: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """One structural profile per concept node: concept_id, name, labels, synonym_count,
    relationships_summary (edge type -> {count, sample_neighbors}, empty when none) and
    ancestors_summary ({count, sample_ancestors} from ``hierarchy``).

    ``concepts`` holds one row per node with ``name`` and ``labels``; ``synonym_counts``
    is (concept_id, synonym_count), or None if ``concepts`` has that column; ``neighbors`` is ``neighbor_summary`` output and
    ``hierarchy`` is ``hierarchy_summary`` output.
    """
    rel_map = neighbors.groupBy("concept_id").agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.col("rel_type"), F.struct(F.col("count"), F.col("sample_neighbors")).alias("summary")
        ))).alias("relationships_summary")
    )
    empty_map = F.create_map().cast("map<string,struct<count:bigint,sample_neighbors:array<string>>>")
    counted = concepts if synonym_counts is None else concepts.select("concept_id", "name", "labels").join(synonym_counts, "concept_id", "left")
    return (
        counted
        .join(rel_map, "concept_id", "left")
        .join(hierarchy, "concept_id", "left")
        .select(
            "concept_id", "name", "labels",
            F.coalesce("synonym_count", F.lit(0)).cast("int").alias("synonym_count"),
            F.coalesce("relationships_summary", empty_map).alias("relationships_summary"),
            F.struct(
                F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
                F.coalesce("sample_ancestors", empty_strings()).alias("sample_ancestors"),
            ).alias("ancestors_summary"),
        )
    )


def validation_report(node_counts: DataFrame, edge_counts: DataFrame, sample_profile: DataFrame) -> DataFrame:
    """The one-row report: node_counts and relationship_counts maps and the six sample_*
    fields of the profile, all NULL when ``sample_profile`` is empty.

    The three inputs are stacked into one frame and folded by a single global aggregate;
    label sets and edge types are few, so the maps stay small.
    """
    fields = ["concept_id", "name", "labels", "synonym_count", "relationships_summary", "ancestors_summary"]
    nc_t = "struct<label_combination:string,count:bigint>"
    rc_t = "struct<rel_type:string,count:bigint>"
    s_t = sample_profile.select(F.struct(*fields).alias("s")).schema["s"].dataType.simpleString()
    stacked = (
        node_counts.select(F.struct("label_combination", "count").alias("nc"), F.lit(None).cast(rc_t).alias("rc"),
                           F.lit(None).cast(s_t).alias("s"))
        .unionByName(edge_counts.select(F.lit(None).cast(nc_t).alias("nc"), F.struct("rel_type", "count").alias("rc"),
                                        F.lit(None).cast(s_t).alias("s")))
        .unionByName(sample_profile.select(F.lit(None).cast(nc_t).alias("nc"), F.lit(None).cast(rc_t).alias("rc"),
                                           F.struct(*fields).alias("s")))
    )
    folded = stacked.agg(
        F.map_from_entries(F.collect_list("nc")).alias("node_counts"),
        F.map_from_entries(F.collect_list("rc")).alias("relationship_counts"),
        F.min_by("s", F.col("s.name")).alias("s"),
    )
    return folded.select("node_counts", "relationship_counts", *[F.col(f"s.{f}").alias(f"sample_{f}") for f in fields])


def report_json(report: DataFrame) -> DataFrame:
    """Render the report row as one JSON document (column ``json``) with the sections
    node_counts_by_label_combination, relationship_counts_by_type and
    sample_concept_verification; NULL fields are written as null."""
    sample = F.when(F.col("sample_concept_id").isNull(), F.lit(None)).otherwise(F.struct(
        F.col("sample_concept_id").alias("concept_id"), F.col("sample_name").alias("name"),
        F.col("sample_labels").alias("labels"), F.col("sample_synonym_count").alias("synonym_count"),
        F.col("sample_relationships_summary").alias("relationships_summary"),
        F.col("sample_ancestors_summary").alias("ancestors_summary"),
    ))
    doc = F.struct(
        F.col("node_counts").alias("node_counts_by_label_combination"),
        F.col("relationship_counts").alias("relationship_counts_by_type"),
        sample.alias("sample_concept_verification"),
    )
    return report.select(F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def flag_endpoints(edges: DataFrame, ids: DataFrame, src: str, dst: str) -> DataFrame:
    """``edges`` with booleans ``src_ok`` and ``dst_ok``: whether each endpoint id occurs in
    ``ids`` (distinct ``concept_id`` values). Left joins keep every edge row once."""
    s = ids.select(F.col("concept_id").alias(src), F.lit(True).alias("src_ok"))
    d = ids.select(F.col("concept_id").alias(dst), F.lit(True).alias("dst_ok"))
    return (
        edges.join(s, src, "left").join(d, dst, "left")
        .withColumn("src_ok", F.coalesce("src_ok", F.lit(False)))
        .withColumn("dst_ok", F.coalesce("dst_ok", F.lit(False)))
    )


def _reason() -> Column:
    return (
        F.when(~F.col("src_ok") & ~F.col("dst_ok"), F.lit("missing_both"))
        .when(~F.col("src_ok"), F.lit("missing_source"))
        .otherwise(F.lit("missing_target"))
    )


def flag_target(concepts: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    """Concept node rows with ``dst_ok``: whether ``key`` matches some row of ``targets``."""
    t = targets.select(key).distinct().withColumn("dst_ok", F.lit(True))
    return concepts.select("concept_id", key).join(t, key, "left").withColumn("dst_ok", F.coalesce("dst_ok", F.lit(False)))


def dangling_edges(concepts: DataFrame, domain: DataFrame, vocabulary: DataFrame, concept_relationship: DataFrame,
                   concept_ancestor: DataFrame, ids: DataFrame) -> DataFrame:
    """(edge_kind, src, dst, reason) for every edge that endpoint matching drops.

    ``concepts`` holds one row per Concept node; ``ids`` the distinct concept ids. Per kind,
    the kept edges plus these rows equal the input rows.
    """
    def contextual(kind: str, targets: DataFrame, key: str) -> DataFrame:
        return flag_target(concepts, targets, key).where(~F.col("dst_ok")).select(
            F.lit(kind).alias("edge_kind"), F.col("concept_id").cast("string").alias("src"),
            F.col(key).alias("dst"), F.lit("missing_target").alias("reason"))

    def linked(kind: str, edges: DataFrame, src: str, dst: str) -> DataFrame:
        return flag_endpoints(edges.select(src, dst), ids, src, dst).where(~(F.col("src_ok") & F.col("dst_ok"))).select(
            F.lit(kind).alias("edge_kind"), F.col(src).cast("string").alias("src"),
            F.col(dst).cast("string").alias("dst"), _reason().alias("reason"))

    return (
        contextual("IN_DOMAIN", domain, "domain_id")
        .unionByName(contextual("FROM_VOCABULARY", vocabulary, "vocabulary_id"))
        .unionByName(linked("SEMANTIC", concept_relationship, "concept_id_1", "concept_id_2"))
        .unionByName(linked("HAS_ANCESTOR", concept_ancestor, "descendant_concept_id", "ancestor_concept_id"))
    )
