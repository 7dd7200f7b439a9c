"""Exact search of the highest inner products, with bounds from statistics of segments.

The squared distance of two vectors is at least, summed over segments, the segment's length
times the squared differences of its means and of its deviations. With the vectors' lengths that
bounds their inner product from above. Bounds are taken from long segments to short ones, and
only vectors that may still be among the best are compared in full, in integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesseltrack.llm.clusters import integer_vectors
from vesseltrack.llm.tables import saved

#: Components per segment, coarse to fine.
SEGMENTS = (16, 4, 2)
#: Vectors packed together; a task compares one block of queries with one of all vectors.
BLOCK = 8192
#: Queries whose bounds are held at once.
QUERIES = 128


def segment_statistics(x: np.ndarray, segment: int) -> np.ndarray:
    """Means and deviations of the segments of each row, times the root of the segment's length.

    The inner product of two such rows is at least that of the vectors themselves."""
    parts = x.astype(np.float64).reshape(len(x), -1, segment)
    return np.concatenate([parts.mean(2), parts.std(2)], 1) * np.sqrt(segment)


def _highest(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the ``k`` best of their query: high scores first, then small ids."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    return order[np.arange(len(query)) - np.searchsorted(query, query) < k]


def search_block(queries: np.ndarray, own: np.ndarray, x: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The best of the vectors ``x`` for each query, other than the row it is itself: numbers of
    queries, ids, scores; and how many inner products were computed in full. ``own`` and ``rows``
    number the rows of the table."""
    levels = [(segment_statistics(queries, s), segment_statistics(x, s)) for s in SEGMENTS]
    longest = [np.sqrt((v.astype(np.float64) ** 2).sum(1).max(initial=0)) for v in (queries, x)]
    slack = 1e-9 * longest[0] * longest[1] + 1e-6  # far above any rounding error
    out, full = [], 0

    def measure(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.int64), *[np.einsum("nd,nd->n", queries[i[n:n + 8192]], x[j[n:n + 8192]]) for n in range(0, len(i), 8192)]])

    for at in range(0, len(queries), QUERIES):
        q = np.arange(at, min(len(queries), at + QUERIES))
        # The most promising vectors set a score to beat. One more than asked for, as the query
        # itself may be among them.
        first = np.argpartition(-(levels[-1][0][q] @ levels[-1][1].T), min(k, len(x) - 1), 1)[:, :k + 1]
        score = measure(np.repeat(q, first.shape[1]), first.ravel()).reshape(first.shape)
        score[own[q][:, None] == rows[first]] = np.iinfo(np.int64).min
        least = np.sort(score, 1)[:, -k] if first.shape[1] >= k else np.full(len(q), np.iinfo(np.int64).min)
        open_, near = own[q][:, None] != rows, np.arange(len(x))
        for of_queries, of_vectors in levels:
            open_ &= of_queries[q] @ of_vectors[near].T + slack >= least[:, None]
            left = open_.any(0)
            open_, near = open_[:, left], near[left]
        i, j = np.nonzero(open_)
        i, j, least = q[i], near[j], least[i]
        score = measure(i, j)
        full += len(i) + first.size
        high = score >= least
        i, j, score = i[high], ids[j[high]], score[high]
        best = _highest(i, j, score, k)
        out.append((i[best], j[best], score[best]))
    return *(np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*out)), full


def block_pairs(asking: DataFrame, query_blocks: int, every: DataFrame, blocks: int) -> DataFrame:
    """Every block of queries with every block of vectors, each pair in a task's turn of its own.

    The tables look small on disk, but hold each block many times once paired: sent to all tasks
    at once they would have to fit the driver. So they are merged."""
    asking = asking.select("part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                           F.col("rows").alias("own"), F.col("ids").alias("query_ids"), F.col("x").alias("q"))
    every = every.select("block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"), "rows", "ids", "x")
    return asking.hint("merge").join(every, ["part", "block"]).select("own", "query_ids", "q", "rows", "ids", "x")


def highest_products(vectors: DataFrame, queries: str, k: int = 5, scale: int = 256, vector: str = "embedding",
                     vec_id: str = "vec_id") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: ``query_id, rank, vec_id, score``.

    Components become the floor of ``scale`` times their value. Queries are the rows where the
    condition ``queries`` holds; every row is compared with all others, also with those that
    share its id. Equal scores go to the smaller id. Where lengths differ, missing components
    count as zero. Vectors that are null, hold null or non-finite components or such as don't
    fit an exact 64-bit score take no part, nor do rows with a null id."""
    rows = integer_vectors(vectors.where(F.col(vec_id).isNotNull()), vector, scale).withColumn("asks", F.coalesce(F.expr(queries), F.lit(False)))
    rows = saved(rows.select(F.col(vec_id).cast("long").alias("id"), "x", "asks", F.monotonically_increasing_id().alias("row")), "integer-vectors")
    n, asked, longest = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("x"))).first()
    wide = max(1, -(-(longest or 0) // SEGMENTS[0])) * SEGMENTS[0]

    def packed(rows: DataFrame, count: int, name: str) -> tuple[DataFrame, int]:
        """Blocks of about ``BLOCK`` rows, dealt by the hash of the row number."""
        blocks = max(1, -(-count // BLOCK))

        def pack(group: pa.Table) -> pa.Table:
            x = np.zeros((len(group), wide), np.int32)
            sizes = np.diff(group.column("x").combine_chunks().offsets.to_numpy())
            x[np.arange(wide) < sizes[:, None]] = group.column("x").combine_chunks().flatten().to_numpy()
            return pa.table({name: group.column("block")[:1], "rows": [group.column("row").to_numpy().tobytes()],
                             "ids": [group.column("id").to_numpy().tobytes()], "x": [x.tobytes()]})

        dealt = rows.select(F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"), "row", "id", "x")
        return saved(dealt.groupBy("block").applyInArrow(pack, f"{name} int, rows binary, ids binary, x binary"), f"packed-{name}"), blocks

    every, blocks = packed(rows, n, "block")
    asking, query_blocks = packed(rows.where("asks"), asked, "part")

    def search(batches):
        for batch in batches:
            for r in range(len(batch)):
                own, query_ids, q, row, ids, x = (np.frombuffer(batch.column(c)[r].as_buffer(), np.int32 if c % 3 == 2 else np.int64) for c in range(6))
                query, found, score, _ = search_block(q.reshape(-1, wide).astype(np.int64), own, x.reshape(-1, wide).astype(np.int64), row, ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (own[query], query_ids[query], found, score)],
                                                 names=["row", "query_id", "vec_id", "score"])

    pairs = block_pairs(asking, query_blocks, every, blocks)
    found = saved(pairs.mapInArrow(search, "row bigint, query_id bigint, vec_id bigint, score bigint"), "block-products")
    ranked = found.groupBy("row", "query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("at", "b")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "b.vec_id", (-F.col("b.s")).alias("score"))
