"""Best-fit packing of documents into training sequences, in bulk-synchronous supersteps.

Each superstep opens the sequences that the longest unplaced pieces are guaranteed to need, then sorts pieces and gaps
(the free space in a sequence) together by descending size, in ranges that are scanned in parallel. In that order, a
gap increments a running count and a piece decrements it. Each piece is matched to the closest preceding gap at the
same level of the count, which is the tightest gap not taken by a larger piece; ties are broken by rank. The gaps are
then updated, and unmatched pieces carry over to the next superstep. Only lengths and ids are processed, and packing
typically takes about a dozen supersteps regardless of input size.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.functions.rows import to_aliased_columns, union_by_name
from voltrail.llm.batches import apply_to_texts
from voltrail.llm.tokens import ID_TYPE, Vocabulary
from voltrail.scaling.prefix_sums import with_running_total
from voltrail.settings import shuffle_partitions
from voltrail.sources.scratch import materialize

# Ranges are hash-partitioned, so using several per shuffle partition reduces skew.
_RANGES_PER_PARTITION = 8

_IS_GAP = "item IS NULL"
_IS_UNPLACED = "sequence_id IS NULL"


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize `docs` into one row per piece: `doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32).

    Only documents longer than `capacity` tokens are split, into full pieces and a remainder. Every row is treated as
    a document, even if its id is null, and a null or empty text encodes to just the end token.
    """

    def tokenize_and_split(texts: list[bytes]) -> list[list[bytes]]:
        token_ids, bounds = vocabulary.encode(texts)
        ids_per_text = np.split(token_ids, bounds[1:-1])
        return [
            [
                ids[start : start + capacity].tobytes()
                for start in range(0, len(ids), capacity)
            ]
            for ids in ids_per_text
        ]

    pieces = F.posexplode(
        apply_to_texts(docs.sparkSession, tokenize_and_split, "array<binary>")
    ).alias("piece", "ids")
    span_exprs = {
        "start": f"piece * {capacity}L",
        "length": f"length(ids) div {ID_TYPE.itemsize}",
    }
    return docs.select("doc_id", pieces).select(
        "doc_id", "piece", *to_aliased_columns(span_exprs), "ids"
    )


def pack_best_fit(
    pieces: DataFrame, capacity: int, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Pack `pieces` into sequences by `length`, adding a `sequence_id` and `offset` to each row.

    Each sequence is filled contiguously from offset 0, up to `capacity`. Ties in length are broken by a hash of
    `keys`, so the layout doesn't depend on the partitioning. Duplicate rows are each placed, and empty input gives
    empty output. Existing `sequence_id` or `offset` columns are replaced. Raises ValueError if a length is null or
    outside the range 1 to `capacity`.
    """
    columns = {
        "size": F.col("length").cast("bigint"),
        "rank": F.xxhash64(*keys),
        "whole": F.struct("*"),
    }
    projected = pieces.drop("sequence_id", "offset").select(
        *(column.alias(name) for name, column in columns.items())
    )
    # Materialize so that the item ids stay stable across task retries.
    items = materialize(projected.withColumn("item", F.monotonically_increasing_id()))

    state = items.selectExpr(
        "item", "rank", "CAST(NULL AS bigint) AS sequence_id", "size"
    )
    placed, n_sequences = state.limit(0), 0
    while (histogram := _SizeHistogram(state, capacity)).pieces.any():
        n_new = histogram.open_sequences()
        new_sequences = pieces.sparkSession.range(
            n_sequences, n_sequences + n_new
        ).toDF("sequence_id")
        n_sequences += n_new
        state = materialize(
            _run_superstep(
                (
                    union_by_name(
                        state, new_sequences.withColumn("size", F.lit(capacity))
                    )
                    if n_new
                    else state
                ),
                histogram,
            )
        )
        placed = placed.unionByName(state.filter(f"NOT ({_IS_GAP} OR {_IS_UNPLACED})"))

    offset_expr = "sum(size) OVER (PARTITION BY sequence_id ORDER BY size DESC, rank, item) - size AS offset"
    layout = placed.selectExpr("item", "sequence_id", offset_expr)
    return (
        items.select("item", "whole")
        .join(layout, "item")
        .select("whole.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with the concatenated `ids`, the `doc_ids` and the `offsets` of its pieces."""
    grouped = packed_pieces.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS own")
    )
    ids_expr = "aggregate(own.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids"
    return grouped.selectExpr(
        "sequence_id", ids_expr, "own.doc_id AS doc_ids", "own.offset AS offsets"
    )


class _SizeHistogram:
    """Counts of unplaced `pieces` and of `gaps` for each size up to `capacity`."""

    def __init__(self, state: DataFrame, capacity: int):
        self.capacity = capacity
        self.sizes = np.arange(capacity + 1)
        self.pieces, self.gaps = np.zeros((2, capacity + 1), np.int64)
        pending = state.filter(f"{_IS_GAP} OR {_IS_UNPLACED}")
        valid_size = F.expr(f"IF(size BETWEEN 1 AND {capacity}, size, NULL)")
        for is_gap, size, count in (
            pending.groupBy(F.expr(_IS_GAP), valid_size).count().collect()
        ):
            if size is None:
                raise ValueError(
                    f"{count} pieces have no length between 1 and {capacity}"
                )
            (self.gaps if is_gap else self.pieces)[size] = count

    def open_sequences(self) -> int:
        """Add the empty sequences that are guaranteed to be needed, and return how many were added.

        The count is a lower bound for fitting all pieces at or above each size. Pieces shorter than half the
        longest don't open sequences yet, so they remain available to fill gaps exactly.
        """
        sizes = np.flatnonzero(self.pieces)
        sizes = sizes[2 * sizes >= sizes[-1]]
        capacity_deficit = _reverse_cumsum((self.pieces - self.gaps) * self.sizes)[
            sizes
        ].max()
        n_pieces = _reverse_cumsum(self.pieces)
        n_gaps = _reverse_cumsum(self.gaps)
        needed_by_count = (
            -((n_gaps[size::size].sum() - n_pieces[size]) // (self.capacity // size))
            for size in sizes
        )
        n_new = int(max(0, -(-capacity_deficit // self.capacity), *needed_by_count))
        self.gaps[self.capacity] += n_new
        return n_new


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts[::-1])[::-1]


def _run_superstep(state: DataFrame, histogram: _SizeHistogram) -> DataFrame:
    """Match unplaced pieces to gaps. Return those pieces, with a `sequence_id` if matched, and the remaining gaps."""
    sort_order = ["size DESC", "step DESC", "rank", "item", "sequence_id"]
    with_depth = with_running_total(
        _assign_size_ranges(state, histogram), "size_range", sort_order, "step", "depth"
    )
    # Within a level, gaps and pieces alternate, and there is at most one of each per size.
    level_window = (
        "OVER (PARTITION BY depth + int(step < 0) ORDER BY size DESC, step DESC)"
    )
    matched = with_depth.selectExpr(
        "item",
        f"IF({_IS_GAP}, NULL, rank) AS rank",
        f"IF({_IS_GAP}, sequence_id, lag(sequence_id) {level_window}) AS sequence_id",
        f"size - IF({_IS_GAP}, lead(size, 1, 0) {level_window}, 0) AS size",
    )
    return (
        matched.filter("size > 0")
        .groupBy("item", "rank", "sequence_id")
        .agg(F.sum("size").alias("size"))
    )


def _assign_size_ranges(state: DataFrame, histogram: _SizeHistogram) -> DataFrame:
    """Distribute unplaced pieces (`step` -1) and usable gap slots (`step` 1) evenly across `size_range` buckets.

    A gap that could hold the longest piece several times is split into that many slots, so that short pieces
    don't each need their own superstep.
    """
    shortest, longest = np.flatnonzero(histogram.pieces)[[0, -1]]
    max_slots = 2 * (histogram.pieces.sum() // histogram.gaps[longest:].sum() + 1)
    n_extra = f"least(greatest(size div {longest}, 1), {max_slots}) - 1"
    slots = state.filter(f"{_IS_GAP} AND size >= {shortest}").selectExpr(
        "*", f"explode(sequence(0, {n_extra})) AS slot"
    )
    slot_exprs = {
        "size": f"IF(slot > 0, {longest}, size - ({n_extra}) * {longest})",
        "rank": "xxhash64(sequence_id, slot)",
    }
    pieces_and_slots = union_by_name(
        state.filter(_IS_UNPLACED),
        slots.select("sequence_id", *to_aliased_columns(slot_exprs)),
    )

    extra_slots = np.clip(histogram.sizes // longest, 1, max_slots) - 1
    n_slots = np.bincount(
        histogram.sizes - extra_slots * longest, histogram.gaps, histogram.capacity + 1
    )
    n_slots[:shortest] = 0
    n_slots[longest] += extra_slots @ histogram.gaps
    counts = np.stack([n_slots, histogram.pieces], axis=1)[::-1].ravel()
    widths = (
        counts
        * _RANGES_PER_PARTITION
        * shuffle_partitions(state.sparkSession)
        / counts.sum()
    )
    join_keys = {
        "size": np.repeat(histogram.sizes[::-1], 2),
        "step": np.tile([1, -1], histogram.capacity + 1),
    }
    range_bounds = pa.table(
        {**join_keys, "low": np.cumsum(widths) - widths, "width": widths}
    ).filter(counts > 0)

    with_step = pieces_and_slots.selectExpr("*", f"IF({_IS_GAP}, 1L, -1L) AS step")
    with_bounds = with_step.join(
        F.broadcast(state.sparkSession.createDataFrame(range_bounds)), list(join_keys)
    )
    return with_bounds.selectExpr(
        *with_step.columns, "floor(low + width * (rank / 2e19 + 5e-1)) AS size_range"
    )
