"""Exact Jaccard self-join on word shingles using vertical partitioning (Rong et al., ICDE 2017).

1. `fragments` partitions the shingles, counts overlaps per fragment and sums them. This reduces each document to
   a few shingle groups, each counting the shingles that it shares with one particular set of documents.
2. Documents with the same shingle groups and size, such as exact duplicates, are equivalent. The one with the
   smallest id is their representative.
3. Prefix filtering: two similar documents must have a common group among the rarest of both. Documents are hashed
   into blocks of bounded size. Each pair of blocks forms a tile, which includes only the documents that have a
   prefix match in the other block.
4. Each tile sums the common group sizes for every pair. It emits one row per document instead of one per link, so
   a large cluster of near-duplicates is spread across many tasks and its pairs are never shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.functions.rows import to_aliased_columns, union_by_name
from voltrail.llm.fragments import MAX_DOC_FREQUENCY, group_shared_shingles
from voltrail.scaling.components import label_local_components, merge_local_components
from voltrail.scaling.joins import Lookup, with_group_totals
from voltrail.settings import shuffle_partitions
from voltrail.sources.scratch import materialize

BLOCK_DOCUMENTS = 512
# Documents with the same anchor are split into blocks as small as this if tasks would otherwise be left idle.
_SMALL_BLOCK_DOCUMENTS = 48
# A document with more shingle groups than this occupies multiple slots in its block.
_SHINGLE_GROUPS_PER_SLOT = 1_024
# Number of shingle groups per strip in a tile's matrix multiplication.
_STRIP_SIZE = 1_024


def find_similar_documents(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    max_holders: int = MAX_DOC_FREQUENCY,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `n_links` per document.

    Each document is treated as a set of shingles of `shingle_words` words, tokenized on ASCII whitespace with A-Z
    lowercased; a shorter text yields one shingle. Two documents are linked if their Jaccard similarity is at least
    `min_percent` percent, and `component_id` is the smallest id in the connected component. Apart from comparing
    shingles by 64-bit hash, the join is exact for any `max_holders` and `block_documents`.

    Null texts and texts without words have no links. Rows with the same id are deduplicated, keeping the maximum
    text. A row with a null id gets its `n_shingles`, but no links or component. Empty input gives empty output.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(f"min_percent must lie between 1 and 100, not {min_percent}")
    shingle_counts, shingle_groups = group_shared_shingles(
        _deduplicate_by_id(docs), shingle_words, max_holders
    )
    profiles = materialize(_build_prefix_profiles(shingle_groups, min_percent))
    equivalent_docs = materialize(_group_equivalent_docs(profiles))
    tiles = _assign_tiles(
        profiles, equivalent_docs.filter("doc_id = leader"), block_documents
    ).groupBy("low_block", "high_block")
    local_components = tiles.applyInArrow(
        lambda tile: _find_tile_components(tile, min_percent),
        "node bigint, piece bigint, n_links bigint",
    )
    components = _propagate_to_equivalent_docs(
        materialize(local_components), equivalent_docs
    )
    return shingle_counts.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep the rows of `docs` whose id is null or the smallest in its `find_similar_documents` component."""
    duplicate_ids = (
        find_similar_documents(docs, min_percent, shingle_words)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    keyed_docs = docs.selectExpr("doc_id", "struct(*) AS document")
    return (
        Lookup(materialize(duplicate_ids), ["doc_id"])
        .join(keyed_docs, "left_anti", is_stored=True)
        .select("document.*")
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    texts = docs.selectExpr("CAST(doc_id AS bigint)", "CAST(text AS string)")
    duplicate_ids = materialize(
        texts.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
        .drop("count")
    )
    if duplicate_ids.isEmpty():
        return texts
    duplicate_lookup = Lookup(duplicate_ids, ["doc_id"])
    deduplicated = materialize(
        duplicate_lookup.matching(texts)
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    return duplicate_lookup.join(texts, "left_anti", is_stored=True).union(deduplicated)


def _build_prefix_profiles(shingle_groups: DataFrame, min_percent: int) -> DataFrame:
    """Return the documents with enough shared shingles to reach the threshold, each with its `prefix` of groups.

    Groups are ordered from rare to common. A pair's overlap can't exceed the shingles remaining from their first
    common group onward, so that group must be in the prefix, where enough remain to reach the threshold.
    """
    meets_threshold = f"100 * {{}} >= {min_percent} * n_shingles".format
    prefix_length = f"""aggregate(
        shares,
        named_struct('remaining', n_shared, 'n', 0),
        (walk, share) -> named_struct(
            'remaining', walk.remaining - share.size, 'n', walk.n + int({meets_threshold("walk.remaining")})),
        walk -> walk.n)"""
    with_shared_counts = shingle_groups.selectExpr(
        "*", "aggregate(shares, 0L, (n, share) -> n + share.size) AS n_shared"
    )
    candidates = with_shared_counts.filter(meets_threshold("n_shared")).selectExpr(
        "*", f"slice(shares, 1, {prefix_length}) AS rarest"
    )
    return candidates.selectExpr(
        "doc_id",
        "n_shingles",
        "shares.id AS share_ids",
        "shares.size AS share_sizes",
        "rarest.id AS prefix",
        "array_min(rarest.first_holder) AS anchor",
        "xxhash64(shares.id) AS signature",
        f"size(shares) div {_SHINGLE_GROUPS_PER_SLOT} + 1 AS n_places",
        f"100 * n_shared >= {min_percent} * (2 * n_shingles - n_shared) AS links_with_twins",
    )


def _group_equivalent_docs(profiles: DataFrame) -> DataFrame:
    """Add the representative (`leader`, the smallest id) and size (`n_twins`) of each document's equivalence class.

    Equivalent documents have the same size and the same overlap with every other document.
    """
    pruned_profiles = profiles.drop("share_ids", "share_sizes", "prefix")
    aggregations = {"leader": "min(doc_id)", "n_twins": "count(*)"}
    return with_group_totals(
        pruned_profiles,
        ["anchor", "n_shingles", "signature"],
        aggregations,
        spread_by="doc_id",
    )


def _assign_tiles(
    profiles: DataFrame, representatives: DataFrame, block_documents: int
) -> DataFrame:
    """Replicate each representative's profile to every (`low_block`, `high_block`) tile where it may have a link."""
    # Similar documents usually have the same anchor, so blocking on it leaves few block pairs to compare.
    with_anchor_sizes = with_group_totals(
        representatives, ["anchor"], {"crowd": "sum(n_places)"}, spread_by="doc_id"
    )
    min_parallel_blocks = f"least(crowd / {_SMALL_BLOCK_DOCUMENTS}, 3 * sqrt({shuffle_partitions(profiles.sparkSession)}))"
    block_expr = f"xxhash64(anchor, pmod(hash(doc_id), ceil(greatest(crowd / {block_documents}, {min_parallel_blocks})))) AS block"
    columns = ("doc_id", "n_shingles", "share_ids", "share_sizes")
    with_blocks = profiles.select(*columns, "prefix").join(
        with_anchor_sizes.selectExpr("doc_id", "n_twins", block_expr), "doc_id"
    )
    with_blocks = materialize(with_blocks)

    probes = with_blocks.selectExpr("doc_id", "block", "explode(prefix) AS share")
    prefix_matches = with_group_totals(
        probes,
        ["share"],
        {"blocks": "collect_set(block)", "n": "count(*)"},
        spread_by="doc_id",
    )
    candidate_blocks = F.array_distinct(F.flatten(F.collect_set("blocks"))).alias(
        "others"
    )
    candidates = with_blocks.join(
        prefix_matches.filter("n > 1").groupBy("doc_id").agg(candidate_blocks), "doc_id"
    )
    return candidates.selectExpr("*", "explode(others) AS other").selectExpr(
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
        "block",
        "n_twins",
        *columns,
    )


def _find_tile_components(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return each linked document in a tile with the smallest id in its local component and its link count."""
    tile = tile.sort_by("doc_id")
    ids, sizes, n_equivalent = (
        tile[name].to_numpy() for name in ("doc_id", "n_shingles", "n_twins")
    )
    low_rows, high_rows = (
        np.flatnonzero(pc.equal(tile["block"], tile[side]))
        for side in ("low_block", "high_block")
    )
    overlaps = _compute_overlap_matrix(tile, low_rows, high_rows)
    is_link = 100 * overlaps >= min_percent * (
        sizes[low_rows, None] + sizes[high_rows] - overlaps
    )
    rows, columns = np.nonzero(
        np.triu(is_link, 1) if np.array_equal(low_rows, high_rows) else is_link
    )
    src, dst = low_rows[rows], high_rows[columns]
    n_links = (
        np.bincount(src, n_equivalent[dst], len(ids))
        + np.bincount(dst, n_equivalent[src], len(ids))
    ).astype(np.int64)
    linked_rows = np.flatnonzero(n_links)
    component_ids = ids[label_local_components(src, dst, len(ids))]
    return pa.table(
        {
            "node": ids[linked_rows],
            "piece": component_ids[linked_rows],
            "n_links": n_links[linked_rows],
        }
    )


def _compute_overlap_matrix(
    tile: pa.Table, low_rows: np.ndarray, high_rows: np.ndarray
) -> np.ndarray:
    """Compute pairwise overlaps of `low_rows` and `high_rows` by summing the sizes of their common shingle groups."""
    row_indices = pc.list_parent_indices(tile["share_ids"]).to_numpy()
    group_sizes = pc.list_flatten(tile["share_sizes"]).to_numpy()
    group_ids, group_indices = np.unique(
        pc.list_flatten(tile["share_ids"]).to_numpy(), return_inverse=True
    )
    overlaps = np.zeros((len(low_rows), len(high_rows)))
    for start in range(0, len(group_ids), _STRIP_SIZE):
        in_strip = np.flatnonzero(
            (group_indices >= start) & (group_indices < start + _STRIP_SIZE)
        )
        weights = np.zeros((tile.num_rows, min(_STRIP_SIZE, len(group_ids) - start)))
        weights[row_indices[in_strip], group_indices[in_strip] - start] = group_sizes[
            in_strip
        ]
        overlaps += weights[low_rows] @ np.sign(weights[high_rows]).T
    return overlaps


def _propagate_to_equivalent_docs(
    local_components: DataFrame, equivalent_docs: DataFrame
) -> DataFrame:
    """Derive each document's `component_id` and `n_links` from its representative's tile results."""
    combined = union_by_name(
        equivalent_docs.select("doc_id", "leader", "n_twins", "links_with_twins"),
        local_components.selectExpr("node AS leader", "n_links"),
        materialize(merge_local_components(local_components)).toDF(
            "leader", "component"
        ),
    )
    aggregations = {
        "reached": "max(component)",
        "n_outside": "coalesce(sum(n_links), 0)",
    }
    propagated = with_group_totals(
        combined, ["leader"], aggregations, spread_by="doc_id"
    ).filter("doc_id IS NOT NULL")
    return propagated.select(
        "doc_id",
        *to_aliased_columns(
            {
                "component_id": "coalesce(reached, IF(links_with_twins, leader, doc_id))",
                "n_links": "n_outside + IF(links_with_twins, n_twins - 1, 0)",
            }
        ),
    )
