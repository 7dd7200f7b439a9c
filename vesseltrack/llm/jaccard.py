"""Near copies by Jaccard similarity of word shingles: an exact join with several token orders.

Two sets that are similar enough share a token among the first few of each, whichever order
the tokens are put in. Sets that meet under the first order form groups; within a group bit
maps bound the difference of each pair. Pairs that remain must also meet under all other orders;
only then are their texts fetched and their sets compared. Only links that can join two
components are compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from vesseltrack.llm.batches import add_columns, bound_batches, chunks
from vesseltrack.llm.components import components
from vesseltrack.llm.tables import saved

SHINGLE_WORDS = 5
#: Least similarity of two linked documents, in hundredths.
PERCENT = 80
#: Shingles in more than this share of all documents come last in every order. It steers the
#: work only: any order gives the same links.
FREQUENT_SHARE = 0.001
#: Text bytes whose shingles a task builds at once; they take many times that room.
CHUNK_BYTES = 256 << 10
#: Text bytes over which a task counts shingles before it reports the frequent ones.
STRETCH_BYTES = 8 << 20
#: Bits of a set's map. Larger sets fill it with noise, so theirs is finer.
MAP_BITS, FINE_BITS = 1024, 4096
#: Members of a group that one task compares with each other, or with as many others.
BLOCK = 2048
#: Odd factors; multiplying by one permutes the 64-bit shingle values into another order.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

_U = np.uint64
_BASE, _MASK = 0x5851F42D4C957F2D, (1 << 64) - 1
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
# A random value per byte, the same for capital and small letters A-Z.
_BYTES = np.array([int.from_bytes(hashlib.blake2b(bytes([b + 32 if 65 <= b <= 90 else b]), digest_size=8).digest(), "little")
                   for b in range(256)], _U)
_powers: list[np.ndarray] = []


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, by position."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 16)
        _powers[:] = [np.multiply.accumulate(np.concatenate([[_U(1)], np.full(size, _U(b))]))
                      for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _powers


def word_values(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit value per word of a chunk of texts, and the first word of every text. A word is
    a run of bytes that are not ASCII white space; the case of A-Z doesn't matter."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    new = np.zeros(len(data) + 1, bool)
    new[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | new[1:]
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | new[1:])) + 1
    start = np.flatnonzero(start)
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTES[data] * power[:len(data)], out=sums[1:])
    return _mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(_U)), np.searchsorted(start, offsets)


def shingle_values(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The set of shingles of every text as sorted 64-bit values. A text with fewer words than
    a shingle has its whole sequence as one; a text without words has none."""
    words, first = word_values(data, offsets)
    joined = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), _U)
    for k in range(SHINGLE_WORDS):
        joined += words[k:k + len(joined)] * _U(_BASE ** (k + 1) & _MASK)
    joined = _mixed(joined)
    out = []
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        if hi - lo >= SHINGLE_WORDS:
            out.append(np.unique(joined[lo:hi - SHINGLE_WORDS + 1]))
        elif hi > lo:
            whole = sum(int(w) * pow(_BASE, k + 1, 1 << 64) for k, w in enumerate(words[lo:hi])) + hi - lo
            out.append(_mixed(np.array([whole & _MASK], _U)))
        else:
            out.append(np.zeros(0, _U))
    return out


def _prefix_size(n: int) -> int:
    """How many first tokens of a set of ``n`` must hold one of any similar set's."""
    return n - -(-PERCENT * n // 100) + 1


def _ordered(values: np.ndarray, frequent: np.ndarray, factor: int = 1) -> np.ndarray:
    """The first tokens of a set under one order; frequent ones come last."""
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
        late = frequent[at] == values
    else:
        late = np.zeros(len(values), bool)
    return values[np.lexsort((values * _U(factor), late))[:_prefix_size(len(values))]]


def _first_tokens(values: np.ndarray, frequent: np.ndarray) -> bytes:
    """The first tokens of a set under each further order, by half of their value. All orders
    have as many."""
    return b"".join((_ordered(values, frequent, o) >> _U(32)).astype(np.uint32).tobytes() for o in ORDERS)


def _meet(x: bytes, y: bytes) -> bool:
    """Whether two sets share a first token under every further order, as similar sets do."""
    x, y = (np.frombuffer(v, np.uint32).reshape(len(ORDERS), -1) for v in (x, y))
    return all(np.isin(a, b).any() for a, b in zip(x, y))


def _bit_map(values: np.ndarray, bits: int | None = None) -> bytes:
    """Parity of the number of tokens that fall on each bit. Two maps differ in no more bits
    than the sets have tokens that only one of them holds."""
    bits = bits or (MAP_BITS if len(values) <= MAP_BITS else FINE_BITS)
    odd = np.bincount((values >> _U(40)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _wide_map(values: np.ndarray) -> bytes | None:
    """A map with about a bit per token, for sets that fill even the finer one with noise."""
    return _bit_map(values, min(1 << 24, 1 << (len(values) - 1).bit_length())) if len(values) > FINE_BITS else None


def _map_distance(x: bytes, y: bytes) -> int:
    """Bits in which two maps differ; the wider one is folded to the other's size."""
    x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), 0)).sum())


def frequent_shingles(docs: DataFrame, text: str) -> np.ndarray:
    """Shingles in more than ``FREQUENT_SHARE`` of the documents, counted over all of them.

    Each task reports those frequent in a stretch of its own texts. There can't be more than
    the mean number of shingles divided by that share."""
    bound_batches(docs.sparkSession)
    least = max(2, int(docs.count() * FREQUENT_SHARE))

    def frequent(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(sets), return_counts=True)
        many = n > max(2, len(sets) * FREQUENT_SHARE)
        return pa.RecordBatch.from_arrays([pa.array(found[many].view(np.int64)), pa.array(n[many])], names=["token", "n"])

    def count(batches):
        sets, held = [], 0
        for b in batches:
            for _, _, data, offsets in chunks(b.column(0), CHUNK_BYTES):
                sets += shingle_values(data, offsets)
                held += len(data)
                if held >= STRETCH_BYTES:
                    yield frequent(sets)
                    sets, held = [], 0
        if sets:
            yield frequent(sets)

    counted = docs.select(text).mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") > least).select("token").toArrow()
    return np.sort(rows.column(0).to_numpy().astype(np.int64).view(_U))


def document_sets(docs: DataFrame, text: str, doc_id: str, frequent: np.ndarray) -> DataFrame:
    """``doc_id, text_key, n_shingles, set_id`` of every document, and for the first document of each set
    in a task also ``prefix`` (first tokens), ``later`` (those under further orders), ``bits`` and ``wide``
    (maps). Equal sets have equal ids."""
    seen: set[int] = set()  # every task starts with its own empty copy

    def make(texts):
        out = [[], [], [], [], [], []]
        for _, _, data, offsets in chunks(texts, CHUNK_BYTES):
            for values in shingle_values(data, offsets):
                name = int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), "little", signed=True)
                new = len(values) > 0 and name not in seen
                seen.add(name)
                out[0].append(len(values))
                out[1].append(name)
                out[2].append(_ordered(values, frequent).view(np.int64) if new else None)
                out[3].append(_first_tokens(values, frequent) if new else None)
                out[4].append(_bit_map(values) if new else None)
                out[5].append(_wide_map(values) if new else None)
        return out

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    return add_columns(rows, "text", "n_shingles bigint, set_id bigint, prefix array<bigint>, later binary, bits binary, wide binary", make, ["doc_id", "text_key"])


class _Maps:
    """The bit maps of some sets, of sizes ``n``: as rows of 1 and -1, and the finer ones as they are."""

    def __init__(self, maps: pa.ChunkedArray, n: np.ndarray):
        self.n, self.large = n, n > MAP_BITS
        self.fine, usual = np.zeros((int(self.large.sum()), FINE_BITS // 64), _U), np.zeros((len(n), MAP_BITS // 8), np.uint8)
        self.place = np.cumsum(self.large) - 1
        for i, x in enumerate(maps.to_pylist()):
            x = np.frombuffer(x, np.uint8)
            usual[i] = np.bitwise_xor.reduce(x.reshape(-1, MAP_BITS // 8), 0)
            if self.large[i]:
                self.fine[self.place[i]] = x.view(_U)
        self.signs = np.unpackbits(usual, axis=1).astype(np.float32) * 2 - 1

    def differences(self, rows: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bits in which the usual maps of two sets differ, tokens in which similar sets of their
        sizes may, and whether sizes and maps, the finer ones too, allow a link."""
        differ = (MAP_BITS - self.signs[rows] @ self.signs[others].T) / 2
        allowed = (self.n[rows][:, None] + self.n[others]) * ((100 - PERCENT) / (100 + PERCENT)) + 1e-9
        possible = (np.abs(self.n[rows][:, None] - self.n[others]) <= allowed) & (differ <= allowed)
        x, y = np.nonzero(possible & self.large[rows][:, None] & self.large[others])
        for lo in range(0, len(x), 8192):
            i, j = x[lo:lo + 8192], y[lo:lo + 8192]
            finer = np.bitwise_count(self.fine[self.place[rows[i]]] ^ self.fine[self.place[others[j]]]).sum(1)
            possible[i, j] = finer <= allowed[i, j]
        return differ, allowed, possible


def _compare(group: pa.Table) -> pa.Table:
    """Pairs of one group's sets to look at, between different components: with ``sure`` false
    all that the bit maps allow, and of those that look similar beyond doubt (``sure``) only as
    many as join components."""
    rows = {name: group.column(name).to_numpy(zero_copy_only=False) for name in ("set_id", "n", "component")}
    _, one = np.unique(rows["set_id"], return_index=True)
    ids, n, part = (rows[k][one] for k in ("set_id", "n", "component"))
    maps = _Maps(group.column("bits").take(pa.array(one)), n)
    a, b, sure = [], [], []
    _, part = np.unique(part, return_inverse=True)
    joined = part.copy()
    everyone = np.arange(len(ids))
    doubtful = []
    for lo in range(0, len(ids), 512):
        rows = everyone[lo:lo + 512]
        differ, allowed, possible = maps.differences(rows, everyone)
        guess = -MAP_BITS / 2 * np.log(np.maximum(1 - 2 * differ / MAP_BITS, 1e-3))
        likely = (guess <= 0.95 * allowed) & (differ <= 0.44 * MAP_BITS)
        possible &= part[rows][:, None] != part
        for i, r in enumerate(rows):
            near = np.flatnonzero(likely[i] & possible[i] & (joined != joined[r]))
            if len(near):
                groups, at = np.unique(joined[near], return_index=True)
                a += [ids[r]] * len(at)
                b += ids[near[at]].tolist()
                sure += [True] * len(at)
                joined[np.isin(joined, groups)] = joined[r]
        i, j = np.nonzero(possible & (rows[:, None] < everyone))
        doubtful.append((rows[i], j))
    for i, j in doubtful:
        keep = joined[i] != joined[j]
        a += ids[i[keep]].tolist()
        b += ids[j[keep]].tolist()
        sure += [False] * int(keep.sum())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "sure": pa.array(sure, pa.bool_())})


def _compare_blocks(unit: pa.Table) -> pa.Table:
    """All pairs that the bit maps allow between different components: of a block's sets with
    those of the ``second`` block, or with each other where there is none."""
    ids, n, part, second = (unit.column(k).to_numpy(zero_copy_only=False) for k in ("set_id", "n", "component", "second"))
    maps, a, b = _Maps(unit.column("bits"), n), [], []
    left, right = np.flatnonzero(~second), np.flatnonzero(second)
    alone = not len(right)
    right = left if alone else right
    for lo in range(0, len(left), 512):
        rows = left[lo:lo + 512]
        possible = maps.differences(rows, right)[2] & (part[rows][:, None] != part[right])
        if alone:
            possible &= rows[:, None] < right
        i, j = np.nonzero(possible)
        a.append(ids[rows[i]])
        b.append(ids[right[j]])
    a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b))
    return pa.table({"a": a, "b": b, "sure": np.zeros(len(a), bool)})


def _verify(pairs: DataFrame, texts: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``linked`` to pairs ``a, b, sure``: enough of their tokens are shared.

    The texts travel, not their token sets, which are several times larger: that of ``a`` goes
    to ``b``, where both sets are built."""
    pairs = saved(pairs, "shingle-pairs")
    one = members.select("set_id", "doc_id", "text_key")
    x = _texts(texts, pairs.join(one.withColumnRenamed("set_id", "a"), "a")).select("a", "b", "sure", F.col("text").alias("x"))
    y = _texts(texts, pairs.select("b").distinct().join(one.withColumnRenamed("set_id", "b"), "b")).select("b", F.col("text").alias("y"))

    def run(batches):
        for batch in batches:
            linked = []
            for lo, hi, data, offsets in chunks(batch.column(3), CHUNK_BYTES):
                others = (v for _, _, *part in chunks(batch.column(4)[lo:hi], CHUNK_BYTES) for v in shingle_values(*part))
                for x, y in zip(shingle_values(data, offsets), others):
                    shared = len(np.intersect1d(x, y, True))
                    linked.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(linked, pa.bool_())], names=["a", "b", "sure", "linked"])

    both = x.join(y, "b").select("a", "b", "sure", "x", "y")
    return saved(both.mapInArrow(run, "a bigint, b bigint, sure boolean, linked boolean").distinct(), "shingle-links")


def _possible(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``possible`` to pairs: false where the wide maps of two large sets rule a link out, or
    where they share no first token under one of the further orders."""
    def maps(x, y, n):
        return x is None or y is None or _map_distance(x, y) * (100 + PERCENT) <= (100 - PERCENT) * n

    near = saved(_judged(pairs, members, "wide", maps), "shingle-pairs")
    met = _judged(near.where("possible").drop("possible"), members, "later", lambda x, y, n: _meet(x, y))
    return near.where("NOT possible").union(met)


def _judged(pairs: DataFrame, members: DataFrame, column: str, allowed: Callable[[bytes, bytes, int], bool]) -> DataFrame:
    """Add ``possible`` to pairs, from one column of both sets and the sum of their sizes."""
    def run(batches):
        for batch in batches:
            keep = [allowed(*row) for row in zip(*(batch.column(i).to_pylist() for i in (3, 4, 5)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(keep, pa.bool_())], names=["a", "b", "sure", "possible"])

    x = members.select(F.col("set_id").alias("a"), F.col(column).alias("x"), F.col("n").alias("n_a"))
    y = members.select(F.col("set_id").alias("b"), F.col(column).alias("y"), F.col("n").alias("n_b"))
    both = pairs.join(x, "a").join(y, "b").select("a", "b", "sure", "x", "y", (F.col("n_a") + F.col("n_b")).alias("n"))
    return both.mapInArrow(run, "a bigint, b bigint, sure boolean, possible boolean")


def _texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``text`` to the rows of ``wanted`` by ``doc_id, text_key``.

    A bit map of the wanted keys, of fixed size, is broadcast to skip most other documents while
    the texts are read, so only wanted texts are shuffled, and none if ``wanted`` is small."""
    wanted = saved(wanted, "shingle-wanted")

    def spot():
        return F.col("text_key").bitwiseAND(F.lit((1 << 24) - 1))
    bit = F.expr("shiftleft(1L, CAST(spot & 63 AS INT))")
    marks = (wanted.select(spot().alias("spot")).groupBy(F.shiftright("spot", 6).alias("at"))
             .agg(F.bit_or(bit).alias("marks")))
    rows = texts.withColumn("text_key", F.xxhash64("text")).withColumn("spot", spot())
    rows = rows.join(F.broadcast(marks), F.shiftright("spot", 6) == F.col("at")).where(F.col("marks").bitwiseAND(bit) != 0)
    # An id may be null, and may belong to several texts.
    rows = rows.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "text")
    return rows.join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))).drop("id", "key")


def near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Groups of near copies: ``doc_id, n_shingles, component_id`` for every document.

    Documents are linked when their sets of five-word shingles have a Jaccard similarity of 0.8
    or more; a component is named by the smallest ``doc_id`` in it, null only if all are. Null texts
    and texts without words have no shingles and are linked with nothing. Repeated rows stay.
    Shingles and sets are compared by 64-bit values."""
    known = _components(docs, text, doc_id)
    names = known.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (known.join(names, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _components(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """``doc_id, text_key, n_shingles, component`` of every document; those without words have none."""
    frequent = frequent_shingles(docs, text)
    sets = saved(document_sets(docs, text, doc_id, frequent), "shingle-sets")
    first = sets.where("prefix IS NOT NULL")

    # Groups of sets that share a first token; tokens with the same members make one group.
    # Of two similar sets the smaller has the token among its ``early`` ones, which are fewer, as
    # the other set can't be smaller still. So tokens that are early in no set link nothing.
    early = F.expr(f"at <= n_shingles - (({2 * PERCENT} * n_shingles + {99 + PERCENT}) div {100 + PERCENT})").alias("early")
    tokens = first.select(F.posexplode("prefix").alias("at", "token"), "set_id", "n_shingles").select("token", "set_id", early)
    same = W.partitionBy("token")
    met = (tokens.withColumn("low", F.min("set_id").over(same)).withColumn("high", F.max("set_id").over(same))
           .withColumn("members", F.count("*").over(same))
           .withColumn("any_early", F.max("early").over(same))
           .withColumn("group", F.bit_xor(F.xxhash64("set_id", "early")).over(same)).where("low <> high AND any_early"))
    groups = saved(met.select(F.xxhash64("low", "high", "members", "group").alias("group"), "members", "set_id", "early").distinct(),
                   "shingle-groups")
    one = F.struct("doc_id", "text_key", F.col("n_shingles").alias("n"), "later", "bits", "wide")
    members = saved(first.join(groups.select("set_id").distinct(), "set_id", "left_semi")
                    .groupBy("set_id").agg(F.min(one).alias("m")).select("set_id", "m.*"), "shingle-members")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    # First links that look certain, as many as join the members of a group, and all doubtful
    # ones. Where a certain link fails, it may have hidden others, so those groups are compared
    # in full; so are groups of several blocks, for members outside the largest component.
    parts = members.select("set_id", F.col("set_id").alias("component"))
    rows = groups.join(members.drop("doc_id", "text_key", "later", "wide"), "set_id")
    checked, parts = _link(_candidates(rows.join(parts, "set_id")), None, members, texts)
    failed = checked.where("sure AND NOT linked").select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    again = saved(groups.join(failed, "set_id", "left_semi").select("group")
                  .union(groups.where(F.col("members") > BLOCK).select("group")).distinct(), "shingle-again")
    if not again.isEmpty():
        rows = rows.join(again, "group", "left_semi").join(parts, "set_id")
        parts = _link(_all_candidates(rows), checked, members, texts)[1]

    known = sets.select("doc_id", "text_key", "n_shingles", "set_id").join(parts, "set_id", "left")
    return known.select("doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("component"))


def _link(pairs: DataFrame, before: DataFrame | None, members: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Verify pairs and join components: all pairs verified so far, the components.

    Pairs verified ``before`` are not looked at again. Sure pairs that are ruled out without their texts
    count as verified without a link, since they may have hidden others. One pair of each set comes first, that
    with the smallest other set. Of the rest only pairs between different components are left
    to verify, so few whole texts are moved."""
    pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), "sure").distinct()
    if before is not None:
        pairs = pairs.join(before.select("a", "b"), ["a", "b"], "left_anti")
    pairs = saved(_possible(saved(pairs, "shingle-pairs"), members), "shingle-pairs")
    wrong = pairs.where("sure AND NOT possible").select("a", "b", "sure", F.lit(False).alias("linked"))
    pairs = pairs.where("possible").drop("possible")
    best = pairs.groupBy("a").agg(F.min(F.struct((~F.col("sure")).alias("doubtful"), "b")).alias("m"))
    best = best.select("a", F.col("m.b").alias("b"), (~F.col("m.doubtful")).alias("sure"))
    first = _verify(best, texts, members)
    checked = first if before is None else before.union(first)
    parts = _parts(members, checked.where("linked").select("a", "b"))
    x = parts.select(F.col("set_id").alias("a"), F.col("component").alias("of_a"))
    y = parts.select(F.col("set_id").alias("b"), F.col("component").alias("of_b"))
    rest = pairs.join(x, "a").join(y, "b").where("of_a <> of_b").select("a", "b", "sure")
    rest = _verify(rest.join(first.select("a", "b"), ["a", "b"], "left_anti"), texts, members)
    checked = checked.union(rest).union(wrong)
    return checked, _parts(members, checked.where("linked").select("a", "b"))


def _parts(members: DataFrame, links: DataFrame) -> DataFrame:
    """``set_id, component`` of all members, also of those without a link."""
    return saved(members.select("set_id").join(components(links), F.col("set_id") == F.col("node"), "left")
                 .select("set_id", F.coalesce("component", "set_id").alias("component")), "shingle-parts")


def _candidates(rows: DataFrame) -> DataFrame:
    """Pairs to verify first from rows ``group, members, set_id, n, bits, component``.

    A group larger than a block is cut into blocks. A few of its members, chosen by hash, meet
    all blocks, which joins the blocks' components."""
    blocks = F.ceil(F.col("members") / F.lit(BLOCK)).cast("int")
    meets_all = F.pmod(F.xxhash64("set_id"), F.col("members")) < 64
    own = F.pmod(F.xxhash64("set_id", F.lit(1)), blocks).cast("int")
    where = F.when((blocks > 1) & meets_all, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))
    rows = rows.select("group", F.explode(where).alias("block"), "set_id", "n", "bits", "component")
    return rows.groupBy("group", "block").applyInArrow(_compare, "a bigint, b bigint, sure boolean").distinct()


def _all_candidates(rows: DataFrame) -> DataFrame:
    """All pairs between different components that the bit maps allow, from rows with ``early`` too."""
    return _block_pairs(rows).groupBy("group", "x", "y").applyInArrow(_compare_blocks, "a bigint, b bigint, sure boolean").distinct()


def _block_pairs(rows: DataFrame) -> DataFrame:
    """Cut groups into pairs of blocks ``x, y`` to compare, each in a task of its own.

    The members of a large group are put into blocks by size, by whether the group's token is
    early in them and by whether they are outside its largest component. Two blocks meet only
    if their sizes are near enough, one has early members and one has members outside. Groups
    that belong together are left out."""
    sizes = rows.groupBy("group", "component").agg(F.count("*").alias("c"))
    most = sizes.groupBy("group").agg(F.max(F.struct("c", "component")).alias("most"), F.count("*").alias("parts"))
    rows = rows.join(most.where("parts > 1").select("group", F.col("most.component").alias("most")), "group")
    small = F.col("members") <= BLOCK
    # Sizes of similar sets differ by less than one step.
    step = F.floor(F.log(F.col("n")) / math.log(101 / PERCENT)).cast("int")
    kind = F.struct(F.when(small, 0).otherwise(step).alias("size"), (small | F.col("early")).alias("early"),
                    (small | (F.col("component") != F.col("most"))).alias("outside"))
    rows = rows.select("group", kind.alias("kind"), "set_id", "n", "bits", "component")
    counts = rows.groupBy("group", "kind").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    rows = rows.join(counts, ["group", "kind"]).withColumn(
        "block", F.struct("kind", F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("blocks")).cast("int").alias("nth")))
    blocks = saved(rows.select("group", "block").distinct(), "shingle-blocks")
    pairs = blocks.withColumnRenamed("block", "x").join(blocks.withColumnRenamed("block", "y"), "group").where(
        "x <= y AND y.kind.size - x.kind.size <= 1 AND (x.kind.early OR y.kind.early) AND (x.kind.outside OR y.kind.outside)")
    sides = pairs.select("group", "x", "y", F.col("x").alias("block"), F.lit(False).alias("second")).union(
        pairs.where("x <> y").select("group", "x", "y", "y", F.lit(True)))
    return rows.join(sides, ["group", "block"]).select("group", "x", "y", "second", "set_id", "n", "bits", "component")


def without_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Keep one row of every group of near copies: that with the smallest id, null ids last.

    Rows are told apart by id and text, so a text that shares its id with a copy stays. Of equal
    ids and texts one row stays. Rows without words are no copies and all stay."""
    known = saved(_components(docs, text, doc_id).where("component IS NOT NULL").groupBy("component", "doc_id", "text_key")
                  .agg(F.count("*").alias("n")), "near-copies")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    kept = known.groupBy("component").agg(F.min(row).alias("kept"))
    known = known.join(kept, "component").select(F.col("doc_id").alias("copy_id"), F.col("text_key").alias("copy_key"), "n", (row == F.col("kept")).alias("stays"))
    same = F.col(doc_id).eqNullSafe(F.col("copy_id")) & (F.xxhash64(F.col(text)) == F.col("copy_key"))
    repeated = saved(known.where("stays AND n > 1"), "repeated-rows")
    single = docs.join(saved(known.where("NOT stays OR n > 1"), "left-out-rows"), same, "left_anti")
    if repeated.isEmpty():
        return single
    return single.union(docs.join(repeated, same, "left_semi").dropDuplicates([doc_id, text]))
