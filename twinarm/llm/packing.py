"""Pack tokenised documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost, which under a per-document mask
is the sum of its pieces' squared lengths. Pieces are placed longest first, each into the sequence that
satisfies all three limits and scores best by weighted residual norm or dot product (Panigrahy et al.,
"Heuristics for Vector Bin Packing", 2011). Placement is sequential, so pieces are hash-partitioned into
shards of bounded size, each a random sample of the corpus, and the shards are packed in parallel.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from twinarm.llm.batches import (
    make_arrow_udf,
    lengths_to_bounds,
    to_list_array,
    segment_ids,
    prepare_workers,
)
from twinarm.scratch import stage_to_parquet

PIECES_PER_SHARD = 16_384

_PIECE_FIELD_TYPES = {
    "piece": "int",
    "start": "bigint",
    "length": "bigint",
    "ids_crc32": "bigint",
    "ids": "array<int>",
}

_SCARCITY_POWER = 16

# Skip the second heuristic if the first plan is within this factor of the lower bound on the sequence count.
_ACCEPTABLE_PACKING_RATIO = 1.01


@dataclass(frozen=True)
class Capacity:
    """Capacity limits for one sequence. The attention limit defaults to the cost of one full-length piece."""

    tokens: int = 1024
    documents: int = 64
    attention: int | None = None

    def __post_init__(self) -> None:
        if min(self.limits) < 1:
            raise ValueError("capacities must be positive")

    @property
    def limits(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def _split_batch(
    ids: pa.Array, end_id: int, longest: int, names: list[str]
) -> pa.Array:
    doc_lengths = ids.value_lengths().fill_null(0).to_numpy().astype(np.int64) + 1
    tokens = np.insert(
        ids.flatten().to_numpy().astype("<i4"), np.cumsum(doc_lengths - 1), end_id
    )
    piece_counts = -(-doc_lengths // longest)
    doc_bounds = lengths_to_bounds(piece_counts)
    doc_index = segment_ids(doc_bounds)
    piece_index = np.arange(len(doc_index)) - doc_bounds[doc_index]
    ends = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * longest
    )
    lengths = np.minimum(ends, longest)
    piece_bounds = lengths_to_bounds(lengths)
    checksums = np.array(
        [
            zlib.crc32(tokens[start:end])
            for start, end in zip(piece_bounds, piece_bounds[1:])
        ],
        np.int64,
    )
    fields = (
        piece_index.astype(np.int32),
        ends - lengths,
        lengths,
        checksums,
        to_list_array(tokens, piece_bounds),
    )
    return to_list_array(
        pa.StructArray.from_arrays(fields[: len(names)], names), doc_bounds
    )


def split_into_pieces(
    encoded: DataFrame,
    end_id: int,
    capacity: Capacity = Capacity(),
    *,
    with_ids: bool = True,
) -> DataFrame:
    """Append `end_id` to each row's `ids` and split oversized rows into full-length pieces, with any remainder first.

    Returns only `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, `ids_crc32`
    (over the ids as little-endian 32-bit integers) and `ids`. Null or empty ids yield one piece containing
    only `end_id`. Each row is treated as a separate document, even if its `doc_id` is null or duplicated.

    Args:
        with_ids: If false, omit `ids` to compute only a packing plan, without storing or shuffling tokens.
    """
    names = [name for name in _PIECE_FIELD_TYPES if with_ids or name != "ids"]
    split_udf = make_arrow_udf(
        encoded.sparkSession,
        partial(
            _split_batch, end_id=end_id, longest=capacity.longest_piece, names=names
        ),
        f"array<struct<{', '.join(f'{name}: {_PIECE_FIELD_TYPES[name]}' for name in names)}>>",
    )
    # A separate projection lets the UDF share a Python worker with an upstream encoder. The arrays are never empty;
    # `inline_outer` only stops Spark from adding a non-empty filter, which would evaluate the UDF twice.
    return encoded.select("doc_id", split_udf("ids").alias("pieces")).select(
        "doc_id", F.inline_outer("pieces")
    )


def _residual_norm(
    residuals: np.ndarray, demand: np.ndarray, needed: np.ndarray
) -> np.ndarray:
    """Return the weighted residual norm, which favours the tightest fit. Dimensions with slack only break ties."""
    return ((needed / needed.max()) ** _SCARCITY_POWER * (residuals - demand) ** 2).sum(
        axis=0
    )


def _dot_product_cost(
    residuals: np.ndarray, demand: np.ndarray, needed: np.ndarray
) -> np.ndarray:
    """Return the negated weighted dot product, which favours free capacity in the dimensions a piece needs."""
    return -(needed * residuals * demand).sum(axis=0)


def _place(
    demands: np.ndarray,
    limits: np.ndarray,
    cost_fn: Callable[..., np.ndarray],
    opened: int,
) -> np.ndarray:
    """Assign each column of `demands` to the lowest-cost open sequence with room, or open a new sequence."""
    residuals = np.tile(limits, demands.shape[1])
    needed = demands.sum(axis=1, keepdims=True) / limits
    placements = np.empty((2, demands.shape[1]), np.int64)
    for i, demand in enumerate(demands.T[:, :, None]):
        candidates = np.flatnonzero(residuals[0, :opened] >= demand[0])
        feasible = (
            candidates[(residuals[:, candidates] >= demand).all(axis=0)]
            if len(candidates)
            else candidates
        )
        if len(feasible):
            chosen = feasible[
                cost_fn(
                    residuals[:, feasible] / limits, demand / limits, needed
                ).argmin()
            ]
        else:
            chosen, opened = opened, opened + 1
        placements[:, i] = chosen, limits[0, 0] - residuals[0, chosen]
        residuals[:, chosen] -= demand[:, 0]
    return placements


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """Return the sequence index and offset of each piece. `lengths` must be descending; ties go to the earlier sequence.

    The residual norm is near-optimal with one tight constraint. With two, it exhausts one capacity and wastes
    the other, so the dot product heuristic is also tried and the plan with fewer sequences is returned.
    """
    if not 0 < lengths[-1] <= lengths[0] <= capacity.longest_piece:
        raise ValueError(f"pieces must have from 1 to {capacity.longest_piece} tokens")
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2])
    limits = np.array(capacity.limits)[:, None]
    lower_bound = math.ceil((demands.sum(axis=1, keepdims=True) / limits).max())
    plans = [_place(demands, limits, _residual_norm, opened=0)]
    if plans[0][0].max() + 1 > _ACCEPTABLE_PACKING_RATIO * lower_bound:
        plans.append(_place(demands, limits, _dot_product_cost, opened=lower_bound))
    return min(plans, key=lambda plan: len(np.unique(plan[0])))


def pack(
    pieces: DataFrame,
    capacity: Capacity = Capacity(),
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add a `sequence_id` and a contiguous `offset` to every row returned by `split_into_pieces`.

    Pieces of equal length are ordered by `doc_id` and `piece`. Duplicate rows are all packed, and spread across
    shards because rows are hashed by their position in the staged files. Empty input produces empty output.
    """
    prepare_workers(pieces.sparkSession)
    pieces = stage_to_parquet(pieces.drop("sequence_id", "offset"))
    num_shards = max(1, math.ceil(pieces.count() / pieces_per_shard))
    # Use only the file name's task number prefix, since the rest contains the job's random id.
    row_key = F.substring_index("_metadata.file_name", "-", 2), "_metadata.row_index"

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        local_ids, offsets = best_fit(shard["length"].to_numpy(), capacity)
        sequence_ids = local_ids * num_shards + shard["sequence_id"].to_numpy()
        shard = shard.drop_columns("sequence_id")
        return shard.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    schema = (
        StructType(list(pieces.schema))
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    # Before packing, `sequence_id` holds the shard index, which is also the id of the shard's first sequence.
    sharded = pieces.withColumn(
        "sequence_id", F.pmod(F.xxhash64(*row_key), F.lit(num_shards))
    )
    return (
        sharded.repartition(num_shards, "sequence_id")
        .groupBy("sequence_id")
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its pieces' `doc_ids` and `offsets` for the attention mask."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
