"""Group-level candidate filter for the Jaccard join, applied before any sets are shuffled.

A group consists of the sets in one block that have the same size and prefix. Each group is indexed
by its prefix shingles with a summary of about 100 bytes. Candidate pairs must pass:

- the size and positional filter: both groups must have enough shingles remaining from their first
  common shingle on (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008);
- the bitmap filter: each shingle flips one bit of a sketch, so the Hamming distance between two
  sketches is a lower bound on the number of shingles in which the sets differ (Sandes et al.,
  "Bitmap Filter", 2020).

Neither filter produces false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, explode, max_by, xxhash64

from wardset.operators.joins import salted_join, lookup_join
from wardset.sources.workspace import SaveFn

PREFIX_EXPR = "slice(shared, 1, prefix_length)"

# Cluster ID (the ``kin`` column) for sets that are not variants of a heavily duplicated text.
NO_CLUSTER = 0

_GROUP_KEYS = ["block", "group"]
_SKETCH_COLUMNS = [f"bits_{word}" for word in range(8)]


def find_candidate_blocks(
    blocked_sets: DataFrame, threshold_pct: int, save: SaveFn
) -> DataFrame:
    """Return the ``partner`` blocks that may contain a match for each ``block`` and ``group``.

    Pairs within the same block or cluster are excluded because they are compared anyway.
    """
    postings = blocked_sets.selectExpr(
        *_GROUP_KEYS, "kin", "size(shared) AS n", f"posexplode({PREFIX_EXPR})"
    )
    postings = postings.selectExpr(
        *_GROUP_KEYS, "kin", "col AS shingle", "bigint(n - pos) AS rest"
    )
    shingles = save(_find_join_shingles(postings))
    if shingles.isEmpty():
        return blocked_sets.selectExpr(*_GROUP_KEYS, "block AS partner").limit(0)
    postings = save(
        lookup_join(postings, shingles, ["shingle"], "left_semi").distinct()
    )
    candidate_sets = lookup_join(
        blocked_sets, postings.select(_GROUP_KEYS).distinct(), _GROUP_KEYS, "left_semi"
    )
    postings = lookup_join(
        postings,
        save(_summarise_groups(candidate_sets, threshold_pct)),
        _GROUP_KEYS,
        "inner",
    )

    # The first common shingle must occur early in the smaller set, so index a shorter prefix.
    index = postings.where(
        f"{100 + threshold_pct} * rest >= {2 * threshold_pct} * size"
    )
    index = index.toDF(
        *(name if name == "shingle" else f"other_{name}" for name in index.columns)
    )
    # Pair clusters first to avoid a Cartesian product of the groups within a cluster.
    join_keys = ["shingle", "other_kin"]
    probes = postings.join(index.select(join_keys).distinct(), "shingle")
    probes = probes.where(f"kin != other_kin OR kin = {NO_CLUSTER}")
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _SKETCH_COLUMNS
    )
    reversed_pair = "other_block AS block, other_group AS group, block AS partner"
    return save(
        salted_join(index, probes, join_keys, slice_rows=512, pin=True)
        .where("block != other_block AND other_size <= size")
        .where(
            f"{100 + threshold_pct} * least(rest, other_rest) >= {threshold_pct} * (size + other_size)"
        )
        .where(f"{100 + threshold_pct} * ({hamming_distance}) <= leeway + other_leeway")
        .selectExpr(
            f"inline(array((block, group, other_block AS partner), ({reversed_pair})))"
        )
        .distinct()
    )


def _find_join_shingles(postings: DataFrame) -> DataFrame:
    """Find shingles that can be the first one shared by groups in different blocks and clusters.

    Shingles from the same passage have identical posting lists, so only the earliest is needed.
    """
    cluster_or_block = f"if(kin = {NO_CLUSTER}, block, kin)"
    postings_hash = F.sum(xxhash64(*_GROUP_KEYS).cast("decimal(38, 0)")).alias(
        "posters"
    )
    return (
        postings.groupBy("shingle")
        .agg(
            postings_hash,
            F.expr("max(rest) AS rest"),
            F.expr(f"min({cluster_or_block}) < max({cluster_or_block}) AS spans"),
        )
        .where("spans")
        .groupBy("posters")
        .agg(max_by("shingle", "rest").alias("shingle"))
    )


def _summarise_groups(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Compute each group's size, sketch and share of a pair's Hamming distance budget (``leeway``).

    The budget is scaled by ``100 + threshold_pct``. Shingles unique to one set reduce it, and
    sketch bits that differ between group members increase it.
    """
    sketch_exprs = (
        f"bit_xor(if(shiftright(shingle, 6) & 7 = {word}, shiftleft(1L, int(shingle & 63)), 0))"
        for word in range(len(_SKETCH_COLUMNS))
    )
    sketches = (
        sets.selectExpr(
            *_GROUP_KEYS, "set_id", "size", "size - size(shared) AS own", "shared"
        )
        .withColumn("shingle", explode("shared"))
        .groupBy(*_GROUP_KEYS, "size", "own", "set_id")
        .agg(
            *(
                F.expr(expr).alias(name)
                for expr, name in zip(sketch_exprs, _SKETCH_COLUMNS)
            )
        )
    )
    differing_bits = " + ".join(
        f"bit_count(bit_or({name}) ^ bit_and({name}))" for name in _SKETCH_COLUMNS
    )
    hamming_budget = F.expr(
        f"{100 - threshold_pct} * size + {100 + threshold_pct} * ({differing_bits} - own) AS leeway"
    )
    common_bits = (bit_and(name).alias(name) for name in _SKETCH_COLUMNS)
    return (
        sketches.groupBy(*_GROUP_KEYS, "size", "own")
        .agg(hamming_budget, *common_bits)
        .drop("own")
    )
