"""Find missing edges between connected components with an exact Jaccard similarity join.

Shingles are sorted by ascending frequency. Two similar sets must share a shingle in their prefixes
(the prefix and positional filters of Xiao et al., 2008). Texts that merely share a passage are therefore
never paired, however many there are, and neither are members of the same component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wardloom.llm.components import connected_components
from wardloom.llm.joins import salted_join
from wardloom.session import materialize

_ROUND_GROWTH_FACTOR = 32


def with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Set each node's `component` to its root, or to the node itself if it has none."""
    return (
        nodes.join(roots, "node", "left")
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )


def verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the (`node`, `partner`) pairs whose exact Jaccard similarity is at least `min_percent` percent."""
    shingle_sets = shingle_sets.select("node", "shingles")
    joined = salted_join(
        pairs, shingle_sets.toDF("partner", "others"), ["partner"], spread_by="node"
    ).join(shingle_sets, "node")
    overlap = size(array_intersect("shingles", "others")).cast("long")
    total_size = size("shingles").cast("long") + size("others")
    return joined.where(
        (100 + min_percent) * overlap >= min_percent * total_size
    ).select("node", "partner")


def add_missing_links(
    roots: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return `roots` updated with every edge among `shingle_sets`, which has `node`, `component` and `shingles`.

    The nodes containing each shingle are tried as partners in rounds of increasing size, until all are covered.
    A large, densely connected group merges in the first round and generates no pairs in later rounds.
    """
    entries = materialize(_prefix_entries(shingle_sets, min_percent))
    can_be_smaller = col("reach") >= col("size")
    for (round_id,) in sorted(
        entries.where(can_be_smaller).select("wave").distinct().collect()
    ):
        pairs = materialize(
            _generate_candidate_pairs(
                entries, entries.where(can_be_smaller & (col("wave") == round_id))
            )
        )
        if pairs.isEmpty():
            continue
        edges = materialize(verify_candidate_pairs(pairs, shingle_sets, min_percent))
        if not edges.isEmpty():
            roots = connected_components(roots.union(edges))
            entries = materialize(with_component(entries, roots))
    return roots


def _prefix_entries(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest shared with a similar set in another component.

    `reach` is the largest partner size that could still meet the threshold if that shingle is the rarest shared one.
    """
    node_shingles = shingle_sets.select(
        "node",
        "component",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_stats = node_shingles.groupBy("shingle").agg(
        count("*").alias("n_holders"),
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    cross_component_shingles = salted_join(
        node_shingles, shingle_stats.where("crosses"), ["shingle"], spread_by="node"
    )
    sorted_sets = cross_component_shingles.groupBy("node", "component", "size").agg(
        sort_array(collect_list(struct("n_holders", "shingle"))).alias("rarest_first"),
        count("*").alias("n_crossing"),
    )
    prefix_length = (
        col("n_crossing") - ceil(col("size").cast("long") * min_percent / 100) + 1
    )
    prefix = F.slice("rarest_first", 1, greatest(prefix_length, lit(0)).cast("int"))
    entries = sorted_sets.select(
        "node",
        "component",
        "size",
        "n_crossing",
        posexplode(prefix).alias("place", "entry"),
    )
    max_overlap = col("n_crossing") - col("place")
    hash_rank = pmod(xxhash64("node"), lit(2**52)) / 2**52 * col("entry.n_holders")
    return entries.select(
        "node",
        "component",
        "size",
        "entry.shingle",
        (floor(max_overlap * (100 + min_percent) / min_percent) - col("size")).alias(
            "reach"
        ),
        floor(log(float(_ROUND_GROWTH_FACTOR), greatest(hash_rank, lit(1.0)))).alias(
            "wave"
        ),
    )


def _generate_candidate_pairs(
    entries: DataFrame, partner_entries: DataFrame
) -> DataFrame:
    """Pair entries with partner sets of equal or smaller size, pruning components by their size bounds first."""
    partners = partner_entries.select(
        "shingle",
        col("component").alias("other_component"),
        col("node").alias("partner"),
        col("size").alias("partner_size"),
        col("reach").alias("partner_reach"),
    )
    group_keys = ["shingle", "other_component"]
    bounds = partners.groupBy(*group_keys).agg(
        F.min("partner_size").alias("partner_size"),
        F.max("partner_reach").alias("partner_reach"),
    )
    within_bounds = (col("partner_size") <= least("reach", "size")) & (
        col("size") <= col("partner_reach")
    )
    candidates = salted_join(entries, bounds, ["shingle"], spread_by="node").where(
        "component != other_component"
    )
    candidates = materialize(
        candidates.where(within_bounds).select(*group_keys, "node", "size", "reach")
    )
    return (
        salted_join(candidates, partners, group_keys, spread_by="node")
        .where(within_bounds)
        .select("node", "partner")
        .distinct()
    )
