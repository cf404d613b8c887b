"""Compute overlaps between shingle sets using vertical partitioning.

Shingles are range-partitioned by hash into equal-width fragments. All sets use the same boundaries, so each
shingle is shuffled once and its fragment sees every document containing it. Each fragment counts the partial
overlap of each document pair; a shingle found in more than two documents is counted once for that document set
instead of once per pair. Summing these counts across fragments gives one shingle group per document set, and the
overlap of two documents is the total size of the groups they have in common.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.functions.numbers import total
from voltrail.functions.rows import to_aliased_columns
from voltrail.llm.arrays import (
    HashIndex,
    lengths_to_bounds,
    distinct_per_list,
    mix64,
    get_parent_indices,
    concat_ranges,
    find_run_bounds,
)
from voltrail.llm.batches import (
    DocumentSlice,
    apply_to_texts,
    list_array,
    map_documents,
    struct_array,
)
from voltrail.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts
from voltrail.settings import shuffle_partitions
from voltrail.sources.scratch import materialize

MAX_DOC_FREQUENCY = 4_096

_FRAGMENT_SHINGLES = 2**19
# A pair emits a partial overlap in every fragment where it shares a shingle. Once there are more fragments than
# most documents have shingles, extra fragments add few rows, so the row count scales linearly with the corpus.
_MIN_FRAGMENTS = 1_024
# Shingles from this many bytes of text are batched for the shuffle, one row per fragment.
_SEGMENT_TEXT_BYTES = 2**21
# Common shingles are detected by sampling. This is the expected sample count of a shingle in `max_holders` documents.
_SAMPLE_HITS_AT_LIMIT = 12
_MAX_COMMON_SHINGLES = 2**19

_SHINGLE_GROUP_TYPE = (
    "struct<n_holders: bigint, id: bigint, size: bigint, first_holder: bigint>"
)


class _CommonShingles:
    """Broadcast index of shingles that are too frequent to collect in a fragment. Each forms its own group."""

    def __init__(self, shingle_groups: pa.Table):
        self.shares = {
            name: shingle_groups[name].to_numpy()
            for name in shingle_groups.column_names
        }
        self.index = HashIndex(self.shares["id"])


def group_shared_shingles(
    texts: DataFrame, shingle_words: int, max_holders: int = MAX_DOC_FREQUENCY
) -> tuple[DataFrame, DataFrame]:
    """Group shingles by the set of documents containing them. Document ids must be unique.

    Returns two DataFrames: `doc_id` and `n_shingles` for all documents, and the same columns plus `shares` for
    documents with at least one shingle group. Each group has `n_holders` (document frequency), `id`, `size` (shingle
    count) and `first_holder` (minimum document id). Groups are sorted by ascending document frequency.
    Shingles whose estimated frequency exceeds `max_holders` bypass the fragments, which doesn't affect overlaps.
    """
    spark = texts.sparkSession
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    common_shingles = spark.sparkContext.broadcast(
        _find_common_shingles(texts_with_id, shingle_words, max_holders)
    )
    doc_stats = materialize(
        _compute_shingle_stats(texts, shingle_words, common_shingles)
    )
    n_shingles = doc_stats.selectExpr(total("n_shingles")).first()[0]
    n_fragments = max(
        _MIN_FRAGMENTS, 3 * shuffle_partitions(spark), n_shingles // _FRAGMENT_SHINGLES
    )

    fragments = _partition_shingles(
        texts_with_id, shingle_words, common_shingles, n_fragments
    ).groupBy("fragment")
    partial_overlaps = fragments.applyInArrow(
        _count_partial_overlaps, "holders array<bigint>, overlap bigint"
    )
    group_expr = f"CAST(struct(size(holders), xxhash64(holders), sum(overlap), holders[0]) AS {_SHINGLE_GROUP_TYPE})"
    memberships = (
        partial_overlaps.groupBy("holders")
        .agg(*to_aliased_columns({"share": group_expr}))
        .selectExpr("explode(holders) AS doc_id", "share")
    )

    joined = doc_stats.join(
        memberships.groupBy("doc_id").agg(F.collect_list("share").alias("rare")),
        "doc_id",
        "left",
    )
    overlapping_docs = joined.filter(
        "doc_id IS NOT NULL AND (rare IS NOT NULL OR size(common) > 0)"
    )
    shingle_groups = overlapping_docs.selectExpr(
        "doc_id",
        "n_shingles",
        "sort_array(concat(coalesce(rare, array()), common)) AS shares",
    )
    return doc_stats.drop("common"), shingle_groups


def _build_shingle_sets(
    texts: list[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    return distinct_per_list(
        *TokenizedTexts(texts, WHITESPACE_TRANSLATION).shingles(shingle_words)
    )


def _find_common_shingles(
    texts: DataFrame, shingle_words: int, max_doc_frequency: int
) -> _CommonShingles:
    def extract_shingles(batch: list[bytes]) -> pa.Array:
        return list_array(*_build_shingle_sets(batch, shingle_words))

    fraction = min(1.0, _SAMPLE_HITS_AT_LIMIT / max_doc_frequency)
    shingle_id = F.explode(
        apply_to_texts(texts.sparkSession, extract_shingles, "array<bigint>")
    ).alias("id")
    aggregations = {
        "n_holders": f"bigint(count(*) / double({fraction}))",
        "size": "1L",
        "first_holder": "min(doc_id)",
    }
    estimates = (
        texts.sample(fraction, seed=0)
        .select("doc_id", shingle_id)
        .groupBy("id")
        .agg(*to_aliased_columns(aggregations))
    )
    most_frequent = (
        estimates.filter(f"n_holders > {max_doc_frequency}")
        .orderBy(F.desc("n_holders"))
        .limit(_MAX_COMMON_SHINGLES)
    )
    return _CommonShingles(
        most_frequent.select("n_holders", "id", "size", "first_holder").toArrow()
    )


def _compute_shingle_stats(
    texts: DataFrame, shingle_words: int, common_shingles: Broadcast
) -> DataFrame:
    """Return each document's `n_shingles`, and its `common` shingles as shingle groups."""

    def compute_stats(batch: list[bytes]) -> pa.Array:
        shingles, bounds = _build_shingle_sets(batch, shingle_words)
        positions, group_indices = common_shingles.value.index.find(shingles)
        groups = struct_array(
            **{
                name: column[group_indices]
                for name, column in common_shingles.value.shares.items()
            }
        )
        return struct_array(
            n_shingles=np.diff(bounds),
            common=list_array(groups, np.searchsorted(positions, bounds)),
        )

    stats = apply_to_texts(
        texts.sparkSession,
        compute_stats,
        f"struct<n_shingles: bigint, common: array<{_SHINGLE_GROUP_TYPE}>>",
    )
    return texts.select("doc_id", stats.alias("figures")).select("doc_id", "figures.*")


def _partition_shingles(
    texts: DataFrame, shingle_words: int, common_shingles: Broadcast, n_fragments: int
) -> DataFrame:
    """Return one row per `fragment` and document slice, with its `shingles` and their document ids (`holders`)."""

    def partition_slices(slices: Iterator[DocumentSlice]) -> Iterator[pa.RecordBatch]:
        for doc_ids, batch in slices:
            shingles, bounds = _build_shingle_sets(batch, shingle_words)
            rare_indices = np.delete(
                np.arange(len(shingles)), common_shingles.value.index.find(shingles)[0]
            )
            fragment_ids = (
                shingles[rare_indices].view(np.uint64) >> 32
            ) * n_fragments >> 32
            order = np.argsort(
                fragment_ids.astype(np.min_scalar_type(n_fragments)), kind="stable"
            )
            fragment_ids = fragment_ids[order]
            rare_indices = rare_indices[order]
            fragment_bounds = find_run_bounds(fragment_ids)
            segments = list(map(slice, fragment_bounds[:-1], fragment_bounds[1:]))
            shingles, shingle_doc_ids = (
                shingles[rare_indices],
                doc_ids.to_numpy()[get_parent_indices(bounds)[rare_indices]],
            )
            yield pa.record_batch(
                {
                    "fragment": fragment_ids[fragment_bounds[:-1]].astype(np.int64),
                    "shingles": pa.array(
                        [shingles[segment].tobytes() for segment in segments],
                        pa.binary(),
                    ),
                    "holders": pa.array(
                        [
                            _to_byte_planes(shingle_doc_ids[segment])
                            for segment in segments
                        ],
                        pa.binary(),
                    ),
                }
            )

    return map_documents(
        texts,
        partition_slices,
        "fragment bigint, shingles binary, holders binary",
        _SEGMENT_TEXT_BYTES,
    )


def _count_partial_overlaps(fragment: pa.Table) -> pa.Table:
    """For each set of two or more documents (`holders`), count the fragment's shingles found in exactly that set."""
    shingles = np.frombuffer(b"".join(fragment["shingles"].to_pylist()), np.int64)
    doc_ids = np.concatenate(
        [_from_byte_planes(planes) for planes in fragment["holders"].to_pylist()]
    )
    order = np.argsort(shingles)
    doc_ids = doc_ids[order]
    run_bounds = find_run_bounds(shingles[order])
    is_shared = np.diff(run_bounds) > 1
    starts = run_bounds[:-1][is_shared]
    doc_counts = np.diff(run_bounds)[is_shared]

    # Add one because id 0, the only id that mix64 maps to zero, would otherwise contribute nothing to the sum.
    signatures = np.add.reduceat(
        mix64(mix64(doc_ids[concat_ranges(starts, doc_counts)]) + 1),
        lengths_to_bounds(doc_counts)[:-1],
    )
    _, unique_indices, overlaps = np.unique(
        signatures, return_index=True, return_counts=True
    )
    member_ids = doc_ids[
        concat_ranges(starts[unique_indices], doc_counts[unique_indices])
    ]
    bounds = lengths_to_bounds(doc_counts[unique_indices])
    sorted_ids = member_ids[np.lexsort((member_ids, get_parent_indices(bounds)))]
    return pa.table({"holders": list_array(sorted_ids, bounds), "overlap": overlaps})


def _to_byte_planes(ids: np.ndarray) -> bytes:
    """Encode ids as byte planes (all first bytes, then all second bytes, etc.) to improve shuffle compression."""
    return ids.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return (
        np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()
    )
