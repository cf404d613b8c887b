"""Exact deduplication that compares signatures of content-defined chunks instead of full texts.

A rolling hash splits each text into chunks, and each chunk is identified by a 64-bit fingerprint. Distinct chunks
go through one shuffle, where a byte-for-byte comparison detects fingerprint collisions. A text's signature (the
`recipe` column) is the ordered list of its chunk identifiers. Equal signatures imply equal texts, so later stages
shuffle only a few bytes per chunk, and a long document is never shuffled whole.
"""

from bisect import bisect_left
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.llm.arrays import lengths_to_bounds, mix64
from voltrail.llm.batches import apply_to_texts
from voltrail.scaling.joins import Lookup, with_group_totals
from voltrail.sources.scratch import materialize

MIN_CHUNK_BYTES = 512
MAX_CHUNK_BYTES = 16_384

# The 16-bit Gear hash covers the last 16 bytes and falls below this threshold at one position in 2,048 on average.
_GEAR = mix64(np.arange(1, 257)).astype(np.uint16)
_CUT_BELOW = 2**16 // 2_048

# About a hundred fingerprint collisions are expected across the chunks of a 100 TB corpus.
_MAX_LISTED_FINGERPRINTS = 10_000

Fingerprint = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame, fingerprint: Fingerprint = F.xxhash64
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row of `docs`.

    Rows are grouped by identical text, and the largest id in each group is kept. Null and empty texts form one
    group. Repeated rows are counted individually and get the same result. A row with a null id is kept only if all
    ids in its group are null. Empty input gives empty output. `fingerprint` collisions don't affect the result.
    """
    aggregations = {"keep_id": "max(doc_id)", "group_size": "count(*)"}
    groups = with_group_totals(
        materialize(build_chunk_signatures(docs, fingerprint)),
        ["recipe"],
        aggregations,
        spread_by="doc_id",
    )
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` by text, keeping a single copy of the row with the largest id."""
    join_keys = ["doc_id", "text_sha256"]
    duplicate_counts = (
        find_exact_duplicates(docs)
        .filter("group_size > 1")
        .groupBy(*join_keys, "kept")
        .count()
    )
    duplicate_lookup = Lookup(
        materialize(duplicate_counts.filter("NOT kept OR count > 1").drop("count")),
        join_keys,
    )
    keyed_docs = docs.select("doc_id", _text_sha256(), F.struct("*").alias("document"))
    flagged_docs = duplicate_lookup.join(keyed_docs, "left", is_stored=True)
    return (
        flagged_docs.filter("kept IS NULL")
        .union(flagged_docs.filter("kept").dropDuplicates(join_keys))
        .select("document.*")
    )


def build_chunk_signatures(
    docs: DataFrame, fingerprint: Fingerprint = F.xxhash64
) -> DataFrame:
    """Return each row's `doc_id`, `text_sha256` and `recipe`, its ordered list of collision-checked chunk ids.

    If a fingerprint collides, the identifier also includes the chunk's content.
    """
    chunks = apply_to_texts(docs.sparkSession, cut_into_chunks, "array<binary>")
    distinct_chunks = docs.select(F.explode(chunks).alias("chunk")).distinct()
    collision_counts = (
        distinct_chunks.groupBy(fingerprint(F.col("chunk")).alias("fingerprint"))
        .count()
        .filter("count > 1")
    )
    collisions = [
        row.fingerprint
        for row in materialize(collision_counts).take(_MAX_LISTED_FINGERPRINTS + 1)
    ]

    def build_chunk_id(chunk: Column) -> Column:
        may_collide = (
            fingerprint(chunk).isin(collisions)
            if len(collisions) <= _MAX_LISTED_FINGERPRINTS
            else F.lit(True)
        )
        content = F.when(may_collide, chunk).otherwise(F.lit(b""))
        return F.struct(
            fingerprint(chunk).alias("fingerprint"), content.alias("content")
        )

    chunked_docs = docs.select("doc_id", _text_sha256(), chunks.alias("chunks"))
    return chunked_docs.select(
        "doc_id", "text_sha256", F.transform("chunks", build_chunk_id).alias("recipe")
    )


def cut_into_chunks(texts: list[bytes]) -> list[list[bytes]]:
    """Split each text into content-defined chunks.

    A boundary depends on the bytes just before it, so an edit changes only nearby chunks.
    """
    rolling_hashes = _GEAR.take(np.frombuffer(b"".join(texts), np.uint8))
    for shift in (1, 2, 4, 8):
        rolling_hashes[shift:] += rolling_hashes[:-shift] << shift
    cut_points = [
        *(np.flatnonzero(rolling_hashes < _CUT_BELOW) + 1).tolist(),
        len(rolling_hashes) + MAX_CHUNK_BYTES,
    ]

    def split_text(text: bytes, offset: int) -> list[bytes]:
        chunks, start = [], 0
        while start < len(text):
            end = min(
                cut_points[bisect_left(cut_points, offset + start + MIN_CHUNK_BYTES)]
                - offset,
                start + MAX_CHUNK_BYTES,
            )
            chunks.append(text[start:end])
            start = end
        return chunks

    return list(
        map(
            split_text, texts, lengths_to_bounds([len(text) for text in texts]).tolist()
        )
    )


def _text_sha256() -> Column:
    return F.expr("sha2(coalesce(text, ''), 256) AS text_sha256")
