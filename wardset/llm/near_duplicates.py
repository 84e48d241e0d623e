"""Exact Jaccard similarity self-join on word shingles, using group-level prefix filtering.

With each set's shingles sorted by ascending frequency, two sets can only be similar if their
prefixes (their first few shingles) overlap. Sets with the same size and prefix pass or fail this
filter together, so it runs once per pair of such groups before their members are compared (Bouros
et al., "Spatio-textual similarity joins", 2012).

To distribute the work, groups with overlapping prefixes are packed into blocks of bounded size.
Spark filters group pairs using compact summaries, and only members of the candidate groups are sent
to the task that expands and verifies their block pair. Variants of a heavily duplicated text form a
cluster (the ``kin`` column) and would nearly all pass the filter, so their blocks are paired
directly. Document pairs are never shuffled.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardset.functions.columns import named
from wardset.llm.components import connected_components
from wardset.llm.frames import (
    flat_map_texts,
    select_id_and_text,
    join_by_id,
    keep_representatives,
)
from wardset.llm.group_filter import NO_CLUSTER, PREFIX_EXPR, find_candidate_blocks
from wardset.llm.shingles import LINKS_SCHEMA, link_blocks, shingle_sets
from wardset.operators.joins import lookup_join, union_all
from wardset.sources.workspace import SaveFn, checkpoint_table, scratch_tables

# Each set uses one unit of block capacity per this many shared shingles, rounded up.
_SHINGLES_PER_POSITION = 512


def jaccard_join(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    block_sets: int = 256,
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``n_links`` of each row.

    A document's set holds its distinct ``width``-word shingles, after splitting on ASCII whitespace
    and lowercasing A-Z; a shorter text yields one shingle. Two documents are linked if their Jaccard
    similarity is at least ``percent`` percent. ``n_links`` counts the other rows linked to a row,
    and ``component_id`` is the smallest id in its connected component. The only approximation is
    that shingles are compared by 64-bit hash; links are never capped or sampled.

    Null or blank texts have no shingles and no links. Rows with a null id are dropped. Duplicate
    rows link to each other, and texts with the same id share a component. ``block_sets`` is the
    number of sets per block and does not affect the result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1 and percent from 1 to 100")
    texts = select_id_and_text(docs, id_col, text_col).where("id IS NOT NULL")
    with scratch_tables(docs.sparkSession) as save:
        isolated = save(_find_isolated_docs(texts, width, percent))
        candidate_ids = save(
            texts.select("id").distinct().join(isolated, "id", "left_anti")
        )
        candidates = _compute_shingle_sets(
            join_by_id(texts, "id", candidate_ids, "left_semi"), width
        )
        # Shingling twice is cheaper than materialising the set of every duplicate.
        members = save(candidates.drop("shingles"))
        sets = save(_deduplicate_sets(candidates))
        grouped = save(_group_by_prefix(sets, percent))
        blocked = _assign_blocks(grouped, percent, block_sets, save)
        links = save(
            _compute_pairwise_links(blocked, percent, save).unionByName(
                _count_clique_links(blocked)
            )
        )
        singletons = isolated.selectExpr("id", "size", "id AS component", "0L AS links")
        result = singletons.unionByName(
            _map_components_to_docs(members, sets, links, save)
        )
        return checkpoint_table(result).toDF(
            id_col, "n_shingles", "component_id", "n_links"
        )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id per ``jaccard_join`` component.

    Rows with no words or a null id are not treated as duplicates and are all kept.
    """
    components = jaccard_join(docs, id_col, text_col, width, percent)
    return keep_representatives(
        docs, id_col, components.select(named(id_col), "component_id")
    )


def _max_missing_shingles(percent: int) -> Column:
    """Return how many of a set's ``size`` shingles can be missing from a similar set."""
    return expr(f"{100 - percent} * size DIV 100")


def _find_isolated_docs(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the ``id`` and ``size`` of documents that are guaranteed to have no links.

    A document is isolated if more than ``_max_missing_shingles`` of its shingles occur nowhere
    else. A fixed slice of the hash range is enough to show this for most documents, so only that
    slice is counted here. The remaining documents enter the join with all their shingles.
    """
    # In 256ths of the hash range: the fraction that may be missing, plus a margin for common phrases.
    sample_cutoff = min(256, 16 + 3 * (100 - percent))

    def sample_shingles(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch["text"], width)
        ids = batch["id"].to_numpy()
        sample = sets.where((sets.values & 255) < sample_cutoff)
        # An extra row per document, keyed by id, carries the set size. For duplicate ids this row
        # fails the uniqueness filter, so those documents fall through to the join.
        keys = np.concatenate([ids, sample.values])
        doc_ids = np.concatenate([ids, ids[sample.rows]])
        sizes = pa.concat_arrays(
            [pa.array(sets.sizes), pa.nulls(len(sample.values), pa.int64())]
        )
        return [keys, doc_ids, sizes]

    return (
        flat_map_texts(texts, sample_shingles, "key long, id long, size long")
        .groupBy("key")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("rows"),
            F.min("size").alias("size"),
        )
        .where("rows = 1")
        .groupBy("id")
        .agg(F.min("size").alias("size"), count_if(isnull("size")).alias("unique"))
        .where((col("unique") > _max_missing_shingles(percent)) | (col("size") == 0))
        .select("id", "size")
    )


def _compute_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def compute_sets_and_digests(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch["text"], width)
        spans = pairwise(sets.bounds.tolist())
        digests = [
            hashlib.blake2b(sets.values[a:b], digest_size=16).digest() for a, b in spans
        ]
        return [batch["id"], digests, sets.to_arrow()]

    return flat_map_texts(
        texts, compute_sets_and_digests, "id long, digest binary, shingles array<long>"
    )


def _deduplicate_sets(members: DataFrame) -> DataFrame:
    """Deduplicate sets and count their ``copies``. ``set_id`` is only stable once materialised."""
    sets = members.groupBy("digest").agg(
        F.min("id").alias("first_id"),
        count("*").alias("copies"),
        first("shingles").alias("shingles"),
    )
    size = F.size("shingles").cast("long")
    return sets.withColumns({"size": size, "set_id": monotonically_increasing_id()})


def _group_by_prefix(sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate sets with their ``shared`` shingles (rarest first) and ``group`` key.

    Shingles unique to one set sort first in its prefix but can never match. Only their count is
    kept, so near-duplicates that differ only in such shingles can share a group.
    """
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    shared_counts = postings.groupBy("shingle").count().where("count > 1")
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    shared = lookup_join(postings, shared_counts, ["shingle"], "inner")
    # The join spreads each set across all tasks, so partial aggregation would only add shuffle bytes.
    shared = (
        shared.repartition("set_id").groupBy("set_id").agg(rarest_first.alias("shared"))
    )
    num_unique = col("size") - F.size("shared")
    return (
        shared.join(sets.select("set_id", "first_id", "copies", "size"), "set_id")
        .withColumn(
            "prefix_length",
            (_max_missing_shingles(percent) + 1 - num_unique).cast("int"),
        )
        .where("prefix_length > 0")
        .withColumn("group", xxhash64("size", expr(PREFIX_EXPR)))
    )


def _assign_blocks(
    grouped: DataFrame, percent: int, block_sets: int, save: SaveFn
) -> DataFrame:
    """Assign each set to a ``block`` of sets with the same ``family``, ``kin`` and ``clique`` values.

    A group's family is the smallest group key among groups whose prefixes overlap its own, so
    near-duplicates usually share one. A family too large for one block is hash-partitioned into as
    many blocks as needed.
    """
    postings = grouped.selectExpr("group", f"{PREFIX_EXPR} AS prefix").distinct()
    postings = postings.select("group", explode("prefix").alias("shingle"))
    min_groups = postings.groupBy("shingle").agg(F.min("group").alias("family"))
    families = lookup_join(postings, min_groups, ["shingle"], "inner")
    families = families.groupBy("group").agg(F.min("family").alias("family"))
    with_family = save(lookup_join(grouped, families, ["group"], "inner"))

    required_capacity = F.sum(ceil(F.size("shared") / _SHINGLES_PER_POSITION))
    num_blocks = ceil(required_capacity / block_sets).alias("parts")
    oversized = (
        with_family.groupBy("family")
        .agg(num_blocks, count("*").alias("sets"))
        .where("parts > 1")
    )
    oversized = save(oversized.drop("parts"))
    if oversized.isEmpty():
        return with_family.selectExpr(
            "*", f"{NO_CLUSTER}L AS kin", "false AS clique", "family AS block"
        )
    marked = save(_mark_cliques(with_family, oversized, percent, save))
    keys = ["family", "kin", "clique"]
    with_counts = lookup_join(
        marked, save(marked.groupBy(*keys).agg(num_blocks).where("parts > 1")), keys
    )
    salt = pmod(xxhash64("set_id"), coalesce("parts", lit(1)))
    return with_counts.withColumn("block", xxhash64(*keys, salt)).drop("parts")


def _mark_cliques(
    with_family: DataFrame, oversized: DataFrame, percent: int, save: SaveFn
) -> DataFrame:
    """Flag the sets in each oversized family that are close enough to its core to form a clique.

    The core consists of the shingles found in more than half of the family's sets. Two sets with
    ``a`` and ``b`` of its ``c`` shingles share at least ``a + b - c``. If each set contributes its
    half of the required overlap, every pair is linked and pairwise comparison can be skipped.

    Sets made up mostly of core shingles form a cluster. Its key, ``kin``, is the core's minimum
    shingle, so variants of one text share a cluster even when they span several families.
    """
    cores = (
        lookup_join(
            with_family.select("family", "shared"), oversized, ["family"], "inner"
        )
        .select("family", "sets", explode("shared").alias("shingle"))
        .groupBy("family", "sets", "shingle")
        .count()
        .where("2 * count > sets")
        .groupBy("family")
        .agg(collect_list("shingle").alias("core"))
    )
    is_near_core = expr(
        f"{100 + percent} * (2L * common - size(core)) >= {2 * percent} * size"
    )
    in_cluster = is_near_core | expr(f"100L * common >= {percent} * size")
    membership_cols = {
        "kin": coalesce(when(in_cluster, array_min("core")), lit(NO_CLUSTER)),
        "clique": isnotnull("core") & is_near_core,
    }
    with_cores = lookup_join(with_family, save(cores), ["family"])
    with_cores = with_cores.withColumn(
        "common", F.size(array_intersect("core", "shared"))
    )
    return with_cores.withColumns(membership_cols).drop("core", "common")


def _count_clique_links(blocked: DataFrame) -> DataFrame:
    """Count links within cliques without comparing pairs. The schema matches ``link_blocks``."""
    members = blocked.where("clique").select("family", "set_id", "first_id", "copies")
    cliques = members.groupBy("family").agg(
        F.sum("copies").alias("documents"), F.min("first_id").alias("root_id")
    )
    linked = lookup_join(members, cliques, ["family"], "inner")
    return linked.selectExpr(
        "set_id", "documents - copies AS links", "first_id", "root_id"
    )


def _compute_pairwise_links(
    blocked: DataFrame, percent: int, save: SaveFn
) -> DataFrame:
    """Compute the links outside cliques. Each set is replicated to one task per ``partner`` block."""
    clustered = blocked.where(col("kin") != NO_CLUSTER)
    sides = [
        blocked.where("NOT clique").withColumn("partner", col("block")),
        lookup_join(
            clustered, _candidate_block_pairs(clustered, save), ["block"], "inner"
        ),
        lookup_join(
            blocked,
            find_candidate_blocks(blocked, percent, save),
            ["block", "group"],
            "inner",
        ),
    ]
    pair_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return (
        union_all(sides)
        .withColumns({**pair_keys, "is_right": col("block") > col("partner")})
        .drop("family", "kin", "clique", "block", "partner")
        .groupBy(*pair_keys)
        .applyInArrow(lambda sets: link_blocks(sets, percent), LINKS_SCHEMA)
    )


def _candidate_block_pairs(clustered: DataFrame, save: SaveFn) -> DataFrame:
    """Pair each ``block`` with every other ``partner`` in its cluster that shares a prefix shingle."""
    columns = (
        "kin",
        f"explode({PREFIX_EXPR}) AS shingle",
        "(family, clique) AS cell",
        "block",
    )
    postings = save(clustered.selectExpr(*columns).distinct())
    partner_postings = postings.toDF("kin", "shingle", "other_cell", "partner")
    # Join (family, clique) cells first to avoid a cross product of the blocks within a clique.
    return (
        postings.join(partner_postings.drop("partner").distinct(), ["kin", "shingle"])
        .where("cell != other_cell OR NOT cell.clique")
        .join(partner_postings, ["kin", "shingle", "other_cell"])
        .where("block != partner")
        .select("block", "partner")
        .distinct()
    )


def _map_components_to_docs(
    members: DataFrame, sets: DataFrame, links: DataFrame, save: SaveFn
) -> DataFrame:
    """Propagate each set's connected component and link count to its documents."""
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    set_stats = sets.drop("shingles").join(link_counts, "set_id", "left")
    doc_nodes = save(
        lookup_join(members, set_stats, ["digest"], "inner").selectExpr(
            "id",
            "size",
            "if(size = 0, id, first_id) AS node",
            "if(size = 0, 0, copies - 1 + coalesce(links, 0)) AS links",
        )
    )
    shared_ids = (
        doc_nodes.groupBy("id")
        .agg(expr("min(node) < max(node) AS several"))
        .where("several")
    )
    shared_id_edges = doc_nodes.join(shared_ids, "id", "left_semi").select("id", "node")
    components = connected_components(
        links.select("first_id", "root_id").union(shared_id_edges), save
    )
    with_components = lookup_join(doc_nodes, components, ["node"])
    return with_components.selectExpr(
        "id", "size", "coalesce(component, node) AS component", "links"
    )
