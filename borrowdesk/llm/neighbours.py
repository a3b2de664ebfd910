"""Nearest neighbour search by inner product, implemented as a join of quantised matrix blocks.

Queries and candidates are packed into blocks with an int8 copy of their vectors. The product of two int8 blocks (a
tile) estimates all of their pairwise scores, and the norms of the quantisation errors bound each estimate's error.
Only pairs whose upper bound reaches the query's current k-th score are rescored in double precision and pushed onto
its heap. The bounds always hold, so the result is the exact top k.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from borrowdesk.llm.batches import map_batches, map_rows
from borrowdesk.session import get_shuffle_partitions
from borrowdesk.sources.scratch import scratch_table

_QUERIES_PER_BLOCK = 512
_CANDIDATES_PER_BLOCK = 2048
_BLOCK_SCHEMA = "struct<ids: binary, vectors: binary, codes: binary, scales: binary, errors: binary, lengths: binary>"
_HEAP_SCHEMA = "query_id long, ids array<long>, scores array<double>"
# Widens every bound by a margin well above the rounding error of double-precision sums.
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1, and ties go to the smaller id. A query never matches its own id, and gets all candidates if there
    are fewer than ``k``. Rows are ignored if their integer id is null, or their vector is null, empty, zero or has a
    null or non-finite component. Duplicate ids keep their smallest vector, and shorter vectors are zero-padded.

    Blocks are joined on a grid with about one cell per shuffle partition. Each block is replicated along one row or
    column, so shuffle size grows with the square root of the parallelism rather than with the size of the other side.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df = _build_blocks(
        queries, vec_id, vector, _QUERIES_PER_BLOCK, copies=_QUERIES_PER_BLOCK
    )
    # Identical vectors tie, so only the first k are needed, plus one in case the query's own id is among them.
    candidate_df = _build_blocks(
        candidates, vec_id, vector, _CANDIDATES_PER_BLOCK, copies=k + 1
    )

    num_cells = get_shuffle_partitions(queries.sparkSession)
    grid_rows = min(
        math.isqrt(num_cells * query_df.count() // max(candidate_df.count(), 1)) + 1,
        num_cells,
    )
    grid = {"grid_row": grid_rows, "grid_column": math.ceil(num_cells / grid_rows)}
    query_df = _replicate_to_grid(query_df, grid, "grid_row")
    candidate_df = _replicate_to_grid(candidate_df, grid, "grid_column")
    tiles = query_df.hint("merge").join(candidate_df, "cell")
    tiles = tiles.select(
        query_df.first_id,
        query_df.block.alias("asked"),
        candidate_df.block.alias("offered"),
    )

    partial_top_k = map_batches(
        tiles, lambda batches: _search_tiles(batches, k), _HEAP_SCHEMA
    )
    by_query = partial_top_k.repartition("query_id").sortWithinPartitions("query_id")
    return map_rows(
        by_query,
        lambda rows: _merge_top_k(rows, k),
        "query_id long, rank int, vec_id long, score double",
    )


@dataclass(frozen=True)
class _Block:
    """Vectors and their int8 ``codes``. Each equals its codes times its scale, plus a residual of norm ``errors``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    lengths: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> "_Block":
        scales = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
        scaled = vectors / scales[:, None]
        codes = np.rint(scaled).astype(np.int8)
        # Compute norms on the scaled values so that no significant squared term underflows or overflows.
        errors, norms = (
            scales * np.linalg.norm(matrix, axis=1)
            for matrix in (scaled - codes, scaled)
        )
        return cls(
            ids, vectors, codes, scales, errors + _ROUNDING_TOLERANCE * norms, norms
        )

    @classmethod
    def unpack(cls, packed: pa.StructScalar) -> "_Block":
        def read_field(name: str, dtype: type = np.float64) -> np.ndarray:
            return np.frombuffer(packed[name].as_py(), dtype)

        ids = read_field("ids", np.int64)
        codes = read_field("codes", np.int8).reshape(len(ids), -1)
        vector_bytes = read_field("vectors", np.uint8)
        vectors = (
            vector_bytes.view(f"f{vector_bytes.size // codes.size}")
            .reshape(codes.shape)
            .astype(np.float64)
        )
        return cls(
            ids,
            vectors,
            codes,
            read_field("scales"),
            read_field("errors"),
            read_field("lengths"),
        )

    def pack(self) -> pa.StructArray:
        """Serialise the block to one row of binary fields, storing vectors as float32 when that is lossless."""
        with np.errstate(over="ignore"):
            downcast = self.vectors.astype(np.float32)
        fields = vars(self) | {
            "vectors": (
                downcast if np.array_equal(downcast, self.vectors) else self.vectors
            )
        }
        return pa.record_batch(
            {name: [values.tobytes()] for name, values in fields.items()}
        ).to_struct_array()


def _build_blocks(
    df: DataFrame, id_col: str, vector_col: str, block_size: int, copies: int
) -> DataFrame:
    """Materialise the valid rows as packed blocks, each keeping the first ``copies`` ids per distinct vector."""
    typed = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    if dict(typed.dtypes)["vector"] != "array<float>":
        typed = typed.withColumn("vector", col("vector").cast("array<double>"))
    is_valid = "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    distinct = (
        typed.filter(is_valid)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .sortWithinPartitions("id")
    )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(i, block_size)
            for batch in batches
            for i in range(0, len(batch), block_size)
        ):
            lengths = chunk["vector"].value_lengths().to_numpy()
            vectors = np.zeros((len(chunk), lengths.max()))
            vectors[np.arange(lengths.max()) < lengths[:, None]] = (
                chunk["vector"].flatten().to_numpy()
            )
            keep_mask = _count_prior_duplicates(vectors) < copies
            block = _Block.quantise(
                chunk["id"].to_numpy()[keep_mask], vectors[keep_mask]
            )
            yield pa.record_batch({"first_id": block.ids[:1], "block": block.pack()})

    return scratch_table(
        map_batches(distinct, pack_blocks, f"first_id long, block {_BLOCK_SCHEMA}")
    )


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the identical rows that precede each row."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    counts = np.empty_like(order)
    counts[order] = np.arange(len(order)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    return counts


def _replicate_to_grid(
    blocks: DataFrame, grid: dict[str, int], hash_axis: str
) -> DataFrame:
    """Hash each block to one grid row or column and replicate it to every ``cell`` along it."""
    (other_axis,) = grid.keys() - {hash_axis}
    assigned = blocks.withColumn(
        hash_axis, pmod(xxhash64("first_id"), grid[hash_axis]).cast("int")
    )
    replicated = assigned.withColumn(
        other_axis, explode(sequence(lit(0), lit(grid[other_axis] - 1)))
    )
    cells = replicated.withColumn(
        "cell", col("grid_row") * grid["grid_column"] + col("grid_column")
    ).drop(*grid)
    # Use one task per cell. Hash partitioning would leave a third of the tasks idle and give others several cells.
    return cells.repartitionById(math.prod(grid.values()), "cell")


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Maintain a top-k heap of (score, -id) per query across consecutive tiles that share a query block."""
    tiles = (
        tile
        for batch in batches
        for tile in zip(batch["first_id"].to_pylist(), batch["asked"], batch["offered"])
    )
    for _, tile_group in groupby(tiles, itemgetter(0)):
        queries, heaps = None, None
        for _, packed_queries, packed_candidates in tile_group:
            if queries is None:
                queries = _Block.unpack(packed_queries)
                heaps = [[] for _ in queries.ids]
            _update_heaps_from_tile(queries, _Block.unpack(packed_candidates), heaps, k)
        ids = pa.array(
            [[-negated_id for _, negated_id in heap] for heap in heaps],
            pa.list_(pa.int64()),
        )
        scores = pa.array(
            [[score for score, _ in heap] for heap in heaps], pa.list_(pa.float64())
        )
        yield pa.record_batch({"query_id": queries.ids, "ids": ids, "scores": scores})


def _update_heaps_from_tile(
    queries: _Block, candidates: _Block, heaps: list[list], k: int
) -> None:
    dim = min(queries.codes.shape[1], candidates.codes.shape[1])
    # NumPy has no fast integer matmul, but a float matmul is exact as long as the sums fit in the mantissa.
    dtype = np.float32 if dim * 127**2 < 2**24 else np.float64
    product = (
        queries.codes[:, :dim].astype(dtype) @ candidates.codes[:, :dim].astype(dtype).T
    )
    estimates = product * np.outer(queries.scales, candidates.scales)
    estimates[queries.ids[:, None] == candidates.ids] = -np.inf
    # With q = q' + e and c = c' + f, the estimate q'.c' is off by e.c + q'.f; Cauchy-Schwarz bounds both terms.
    margins = np.stack(
        [queries.errors, queries.lengths + queries.errors], 1
    ) @ np.stack([candidates.lengths, candidates.errors])

    thresholds = np.array(
        [heap[0][0] if len(heap) == k else np.finfo(float).min for heap in heaps]
    )
    if len(candidates.ids) >= k:
        thresholds = np.maximum(
            thresholds, np.partition(estimates - margins, -k, axis=1)[:, -k]
        )
    for query, heap, rescore_mask in zip(
        queries.vectors, heaps, estimates + margins >= thresholds[:, None]
    ):
        # Sum left to right so identical vectors get identical scores in every tile.
        scores = np.cumsum(
            candidates.vectors[rescore_mask, :dim] * query[:dim], axis=1
        )[:, -1]
        for score, vec_id in zip(
            scores.tolist(), candidates.ids[rescore_mask].tolist()
        ):
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                heap, (score, -vec_id)
            )


def _merge_top_k(partial_top_k: Iterator[dict], k: int) -> Iterator[dict]:
    for query_id, rows in groupby(partial_top_k, itemgetter("query_id")):
        candidates = (
            (score, -vec_id)
            for row in rows
            for score, vec_id in zip(row["scores"], row["ids"])
        )
        for rank, (score, negated_id) in enumerate(heapq.nlargest(k, candidates), 1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": -negated_id,
                "score": score,
            }
