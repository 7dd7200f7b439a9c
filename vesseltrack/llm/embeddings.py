"""Near-duplicate embeddings: small-world graphs per shard, queried with every vector."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesseltrack.llm.components import components
from vesseltrack.llm.tables import saved

MIN_COSINE = 0.95
#: Shards by number of vectors: this many at least, and no more vectors than this in each.
SHARDS, SHARD_VECTORS = 12, 500_000
NEIGHBOURS = 16
FIRST_BEAM = 16
#: Queries per shard whose answer is compared with that of a full scan, and the share of links
#: that must be found; the beam doubles until they are.
AUDIT_QUERIES, AUDIT_RECALL = 64, 0.99


class SmallWorld:
    """A hierarchical navigable small-world graph, built and searched for many vectors at once.

    Layer k holds a random quarter of layer k-1. A vector is linked to near ones that are not
    nearer to each other, which keeps separate clusters connected."""

    def __init__(self, x: np.ndarray, seed: int = 3):
        self.x = x
        order = np.random.default_rng(seed).permutation(len(x))
        sizes = [len(x)]
        while sizes[-1] > 64:
            sizes.append(sizes[-1] // 4)
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []  # vectors of the layer, their links
        for size in reversed(sizes):
            self.layers.append((order[:size], np.full((size, 2 * NEIGHBOURS), -1, np.int64)))
            self._link(self.layers[-1])
            self._reach_all()

    def _link(self, layer: tuple[np.ndarray, np.ndarray]) -> None:
        """Insert the layer's vectors in batches, each as large as what is there already."""
        ids, links = layer
        done = 0
        while done < len(ids):
            new = np.arange(done, min(len(ids), max(64, min(2 * done, done + 1024))))
            v = self.x[ids[new]]
            near = v @ v.T
            np.fill_diagonal(near, -2)
            k = min(2 * NEIGHBOURS, len(new))
            own = np.argpartition(-near, k - 1, 1)[:, :k]
            found, score = new[own], np.take_along_axis(near, own, 1)
            if done:
                old, old_score = self._walk(v, layer, np.minimum(self._entries(v), done - 1), 2 * NEIGHBOURS)
                found, score = np.concatenate([found, old], 1), np.concatenate([score, old_score], 1)
            links[new, :NEIGHBOURS] = self._choose(ids, found, score)
            # The other direction: each target takes the new vectors that chose it.
            source, target = np.repeat(new, NEIGHBOURS), links[new, :NEIGHBOURS].ravel()
            source, target = source[target >= 0], target[target >= 0]
            at = np.argsort(target, kind="stable")
            for node, mine in zip(*self._runs(target[at], source[at])):
                both = np.unique(np.concatenate([links[node][links[node] >= 0], mine]))
                if len(both) > links.shape[1]:
                    s = self.x[ids[both]] @ self.x[ids[node]]
                    kept = self._choose(ids, both[None], s[None])[0]
                    # The oldest links stay: they lead to and from each cluster's first members.
                    both = np.concatenate([kept[kept >= 0], both[~np.isin(both, kept)]])[:links.shape[1]]
                links[node, :len(both)] = both
            done = int(new[-1]) + 1

    def _reach_all(self) -> None:
        """Give vectors that no path leads to one more link: from the nearest one that can be
        reached, or where several share it, in a binary tree below it."""
        ids, links = self.layers[-1]
        reached = np.zeros(len(ids) + 1, bool)
        front = np.zeros(1, np.int64)
        while len(front):
            reached[front] = True
            front = np.unique(links[front])
            front = front[(front >= 0) & ~reached[front]]
        lost, there = np.flatnonzero(~reached[:-1]), np.flatnonzero(reached[:-1])
        if not len(lost):
            return
        there_x = self.x[ids[there]].T
        parent = np.concatenate([there[(self.x[ids[lost[i:i + 256]]] @ there_x).argmax(1)] for i in range(0, len(lost), 256)])
        order = np.argsort(parent, kind="stable")
        lost, parent = lost[order], parent[order]
        _, first, size = np.unique(parent, return_index=True, return_counts=True)
        first = np.repeat(first, size)
        nth = np.arange(len(lost)) - first + 1
        before = np.where(nth == 1, parent, lost[np.maximum(first + nth // 2 - 1, 0)])
        extra = np.full((len(ids), 2), -1, np.int64)
        extra[before, nth % 2] = lost
        self.layers[-1] = (ids, np.concatenate([links, extra], 1))

    @staticmethod
    def _runs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        nodes, first = np.unique(keys, return_index=True)
        return nodes, np.split(values, first[1:])

    def _choose(self, ids: np.ndarray, found: np.ndarray, score: np.ndarray) -> np.ndarray:
        """The best candidates of each row, leaving out those nearer to a better one."""
        order = np.argsort(-score, 1)[:, :3 * NEIGHBOURS]
        found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
        v = self.x[ids[np.maximum(found, 0)]]
        between = v @ v.transpose(0, 2, 1)
        kept = np.zeros(found.shape, bool)
        for k in range(found.shape[1]):
            closer = (between[:, k] > score[:, k, None]) & kept
            kept[:, k] = ~closer.any(1) & (score[:, k] > -1.5) & (kept.sum(1) < NEIGHBOURS)
        out = np.where(kept, found, -1)
        out = np.take_along_axis(out, np.argsort(~kept, 1, kind="stable"), 1)[:, :NEIGHBOURS]
        return np.pad(out, ((0, 0), (0, NEIGHBOURS - out.shape[1])), constant_values=-1)

    def _entries(self, q: np.ndarray) -> np.ndarray:
        """Where to enter the lowest layer: the best vectors of those above. A vector has the
        same number in every layer that holds it, and lower layers begin with the upper ones."""
        at = np.zeros((len(q), 1), np.int64)
        for layer in self.layers[:-1]:
            at = np.maximum(self._walk(q, layer, at, 8)[0], 0)
        return at

    def _walk(self, q: np.ndarray, layer: tuple[np.ndarray, np.ndarray], start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search with a beam: numbers within the layer and cosines, -1 where none."""
        ids, links = layer
        step = max(16, min(1024, (32 << 20) // max(1, len(ids))))
        if len(q) > step:
            parts = [self._walk(q[i:i + step], layer, start[i:i + step], beam) for i in range(0, len(q), step)]
            return tuple(np.concatenate(p) for p in zip(*parts))
        rows = np.arange(len(q))[:, None]
        seen = np.zeros((len(q), len(ids) + 1), bool)
        seen[:, -1] = True
        best = np.full((len(q), beam), -1, np.int64)
        score = np.full((len(q), beam), -2.0, np.float32)
        open_ = np.zeros((len(q), beam), bool)
        fresh = start
        while True:
            fresh = np.sort(fresh, 1)
            new = ~seen[rows, fresh]
            new[:, 1:] &= fresh[:, 1:] != fresh[:, :-1]
            seen[rows, fresh] = True
            s = np.einsum("bkd,bd->bk", self.x[ids[np.maximum(fresh, 0)]], q)
            s[~new] = -2
            every, scores = np.concatenate([best, fresh], 1), np.concatenate([score, s], 1)
            state = np.concatenate([open_, new], 1)
            top = np.argpartition(-scores, beam - 1, 1)[:, :beam]
            best, score, open_ = (np.take_along_axis(a, top, 1) for a in (every, scores, state))
            best[score < -1.5] = -1
            open_ &= score > -1.5
            if not open_.any():
                return best, score
            wide = max(1, beam // 8)  # as many at once as keeps the number of steps small
            pick = np.argpartition(-np.where(open_, score, -3), wide - 1, 1)[:, :wide]
            usable = np.take_along_axis(open_, pick, 1)
            fresh = np.where(usable[:, :, None], links[np.take_along_axis(best, pick, 1)], -1).reshape(len(q), -1)
            np.put_along_axis(open_, pick, False, 1)

    def search(self, q: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of near vectors (of ``x``) and cosines for each query."""
        beam = min(beam, len(self.x))
        found, score = self._walk(q, self.layers[-1], self._entries(q), beam)
        return np.where(found >= 0, self.layers[-1][0][found], -1), score


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(len(vectors), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _links(graph: SmallWorld, x: np.ndarray, q: np.ndarray, beam: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All found pairs (query, vector) with enough cosine in double precision. Queries whose
    whole beam is that near are searched again with twice the beam."""
    rows, a, b = np.arange(len(q)), [], []
    while len(rows):
        found, score = graph.search(q[rows].astype(np.float32), beam)
        full = (score > least - 1e-4).all(1) & (beam < len(x))
        i, k = np.nonzero((score > least - 1e-4) & ~full[:, None])
        exact = np.einsum("nd,nd->n", q[rows[i]], x[found[i, k]])
        a.append(rows[i][exact >= least])
        b.append(found[i, k][exact >= least])
        rows, beam = rows[full], beam * 2
    return np.concatenate(a), np.concatenate(b)


def _audited_beam(graph: SmallWorld, x: np.ndarray, least: float) -> int:
    """The first beam that finds enough of the links of sample vectors, by a full scan."""
    sample = x[np.linspace(0, len(x) - 1, min(AUDIT_QUERIES, len(x))).astype(int)]
    there, beam = int((sample @ x.T >= least).sum()), FIRST_BEAM
    while beam < len(x) and len(_links(graph, x, sample, beam, least)[0]) < AUDIT_RECALL * there:
        beam *= 2
    return beam


def _search_shards(batches, least: float):
    """Rows come by shard, its own vectors first, then every vector as a query."""
    shard, ids, own, graph = None, [], [], None
    for batch in batches:
        shards, query = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        edges = np.flatnonzero((np.diff(shards) != 0) | (np.diff(query) != 0)) + 1
        for lo, hi in zip([0, *edges], [*edges, len(batch)]):
            if lo == hi:
                continue
            nodes, v = batch.column(2)[lo:hi].to_numpy(), _unit(batch.column(3)[lo:hi])
            if not query[lo]:
                if shards[lo] != shard:
                    shard, ids, own, graph = shards[lo], [], [], None
                ids.append(nodes)
                own.append(v)
                continue
            if graph is None:
                members, x = np.concatenate(ids), np.concatenate(own)
                graph = SmallWorld(x.astype(np.float32))
                beam = _audited_beam(graph, x, least)
            a, b = _links(graph, x, v, beam, least)
            a, b = nodes[a], members[b]
            keep = a != b
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)[keep]), pa.array(np.maximum(a, b)[keep])], names=["a", "b"])


def near_vectors(vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", least: float = MIN_COSINE) -> DataFrame:
    """Groups of near-duplicate vectors: ``vec_id, n_links, component_id, kept``.

    Vectors are linked when their cosine is ``least`` or more. Equal vectors are searched once.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks that vector. Vectors that are null, empty, zero, or
    hold null or non-finite values, are linked with nothing; so are vectors of another length
    than most (each length is searched apart)."""
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    good = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("node", F.when(F.coalesce(good, F.lit(False)), F.xxhash64("v")))
    nodes = saved(rows.where("node IS NOT NULL").groupBy("node", "v").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first")), "vectors")
    shards = max(SHARDS, -(-nodes.count() // SHARD_VECTORS))
    sized = nodes.select("node", "v", F.size("v").alias("d"))
    home = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(shards)) + F.col("d").cast("long") * shards
    own = sized.select(home.alias("shard"), F.lit(0).alias("query"), "node", "v")
    asked = sized.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: k + F.col("d").cast("long") * shards)).alias("shard"),
                         F.lit(1).alias("query"), "node", "v")
    pairs = (own.union(asked.join(own.select("shard").distinct(), "shard", "left_semi")).repartition(shards, "shard")
             .sortWithinPartitions("shard", "query").mapInArrow(lambda b: _search_shards(b, least), "a bigint, b bigint"))
    pairs = saved(pairs.distinct(), "vector-links")
    both = pairs.union(pairs.select("b", "a"))
    others = (both.join(nodes.select(F.col("node").alias("b"), "copies"), "b").groupBy(F.col("a").alias("node"))
              .agg(F.sum("copies").alias("others")))
    parts = nodes.select("node", "copies", "first").join(components(pairs), "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = parts.groupBy("component").agg(F.min("first").alias("component_id"))
    known = saved(parts.join(names, "component").join(others, "node", "left")
                  .select("node", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-parts")
    out = rows.select("vec_id", "node").join(known, "node", "left")
    part = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), part.alias("component_id"),
                      F.coalesce(part == F.col("vec_id"), F.lit(True)).alias("kept"))
