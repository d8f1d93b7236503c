"""Group near-duplicate documents using MinHash LSH with tensored banding.

Only connected components are needed, so a bucket is never expanded into all its pairs:

1. Collapse documents with identical shingle sets into one node.
2. Build LSH table keys, using only the half keys shared with another node.
3. Verify each node against the highest-weight node that shares a table key with it.
4. Resolve buckets that still span several components with the exact similarity join in `missing_links`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    monotonically_increasing_id,
    struct,
)

from wardloom.llm.columns import row_key, to_valid_utf8
from wardloom.llm.components import connected_components
from wardloom.llm.joins import broadcast_if_small, salted_join
from wardloom.llm.missing_links import (
    add_missing_links,
    verify_candidate_pairs,
    with_component,
)
from wardloom.llm.shingles import TensoredBands
from wardloom.session import materialize


def group_near_duplicates(
    documents: DataFrame,
    bands: TensoredBands = TensoredBands(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning the id, `n_shingles`, `component_id` and `kept` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one
    shingle. Two documents are linked if the Jaccard similarity of their full shingle sets is at least
    `bands.min_percent`. `component_id` is the smallest id in the connected component, and that document is `kept`.

    Rows with null text, no words or a null id are never linked and always kept. Rows with duplicate ids
    are each compared by their own text. Other columns are ignored. Empty input returns no rows.
    """
    grouped = _assign_duplicate_groups(documents, bands, id_column, text_column)
    return grouped.select(
        col("key.id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    bands: TensoredBands = TensoredBands(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as `kept`, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    key_counts = (
        _assign_duplicate_groups(documents, bands, id_column, text_column)
        .groupBy("key", "kept")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.where(~col("kept") | (col("count") > 1)).select("key", "kept")
    )
    keyed_rows = documents.select(
        struct("*").alias("row"), row_key(id_column, text_column).alias("key")
    )
    unique_rows = keyed_rows.join(
        broadcast_if_small(duplicate_keys.select("key")), "key", "left_anti"
    )
    exact_duplicate_keys = duplicate_keys.where("kept").select("key")
    if exact_duplicate_keys.isEmpty():
        return unique_rows.select("row.*")
    exact_duplicates = keyed_rows.join(
        broadcast_if_small(exact_duplicate_keys), "key", "left_semi"
    )
    return unique_rows.unionByName(exact_duplicates.dropDuplicates(["key"])).select(
        "row.*"
    )


def _assign_duplicate_groups(
    documents: DataFrame, bands: TensoredBands, id_column: str, text_column: str
) -> DataFrame:
    texts = documents.select(
        row_key(id_column, text_column).alias("key"), col(text_column).alias("text")
    )
    signature_structs = texts.select(
        "key", bands.signature(to_valid_utf8("text")).alias("signature")
    )
    signatures = materialize(signature_structs.select("key", "signature.*"))
    can_link = (col("n_shingles") > 0) & col("key.id").isNotNull()
    nodes = materialize(_deduplicate_shingle_sets(signatures.where(can_link)))
    roots = _link_nodes(nodes, texts, bands)

    singleton_id = col("key.id").alias("component_id")
    root_ids = nodes.select(col("node").alias("root"), col("key.id").alias("root_id"))
    nodes_with_roots = nodes.join(
        salted_join(roots, root_ids, ["root"], spread_by="node"), "node", "left"
    )
    components = nodes_with_roots.select(
        "fingerprint", coalesce("root_id", "key.id").alias("component_id")
    )
    members = signatures.where(can_link).drop("halves")
    assignments = salted_join(
        members, components, ["fingerprint"], spread_by="key"
    ).drop("fingerprint")
    grouped = assignments.unionByName(
        signatures.where(~can_link).select("key", "n_shingles", singleton_id)
    )
    return grouped.withColumn("kept", col("key.id").eqNullSafe(col("component_id")))


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its smallest document `key` and a `node` id in key order."""
    distinct_sets = signatures.groupBy("fingerprint").agg(
        F.min("key").alias("key"), first("halves").alias("halves")
    )
    return distinct_sets.orderBy("key").withColumn(
        "node", monotonically_increasing_id()
    )


def _link_nodes(nodes: DataFrame, texts: DataFrame, bands: TensoredBands) -> DataFrame:
    candidate_nodes = materialize(_filter_by_shared_half_keys(nodes))
    bucket = explode(bands.table_keys(col("halves"))).alias("bucket")
    candidate_pairs = materialize(
        _select_highest_weight_partners(candidate_nodes, bucket)
    )

    candidate_keys = materialize(
        nodes.join(candidate_pairs, "node", "left_semi").select("key", "node")
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_keys), "key"
    ).dropDuplicates(["node"])
    shingle_sets = materialize(
        candidate_texts.select(
            "node", bands.shingles(to_valid_utf8("text")).alias("shingles")
        )
    )

    roots = connected_components(
        verify_candidate_pairs(
            candidate_pairs.where("node != partner"), shingle_sets, bands.min_percent
        )
    )
    unresolved_nodes = _find_nodes_in_mixed_buckets(
        with_component(candidate_nodes, roots), bucket
    )
    return add_missing_links(
        roots,
        shingle_sets.join(broadcast_if_small(unresolved_nodes), "node"),
        bands.min_percent,
    )


def _filter_by_shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Keep nodes that share at least two half keys with other nodes. `weight` is the total frequency of those keys."""
    half_keys = nodes.select("node", explode("halves").alias("half"))
    shared_key_counts = half_keys.groupBy("half").count().where("count > 1")
    per_node = salted_join(
        half_keys, shared_key_counts, ["half"], spread_by="node"
    ).groupBy("node")
    weighted_nodes = per_node.agg(
        collect_list("half").alias("halves"), F.sum("count").alias("weight")
    )
    return weighted_nodes.where("size(halves) > 1")


def _select_highest_weight_partners(
    candidate_nodes: DataFrame, bucket: Column
) -> DataFrame:
    """Pair each node that shares a bucket with the highest-weight node in its buckets, which may be itself."""
    sort_key = struct("weight", col("node").alias("partner"))
    members = candidate_nodes.select("node", "weight", bucket)
    representatives = members.groupBy("bucket").agg(
        F.max(sort_key).alias("leader"), count("*").alias("size")
    )
    candidate_partners = salted_join(
        members.drop("weight"),
        representatives.where("size > 1"),
        ["bucket"],
        spread_by="node",
    )
    return candidate_partners.groupBy("node").agg(
        F.max("leader")["partner"].alias("partner")
    )


def _find_nodes_in_mixed_buckets(
    candidate_nodes: DataFrame, bucket: Column
) -> DataFrame:
    """Return the `node` and `component` of each node that shares a bucket with another component."""
    labelled_nodes = materialize(candidate_nodes)
    members = labelled_nodes.select("node", "component", bucket)
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    mixed_members = salted_join(
        members,
        bucket_flags.where("mixed"),
        ["bucket"],
        spread_by="node",
        how="left_semi",
    )
    return materialize(mixed_members.select("node", "component").distinct())
