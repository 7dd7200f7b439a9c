"""Scores of texts by a causal self-attention model on subword ids, and by word frequency."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesseltrack.llm.batches import bound_batches, chunks
from vesseltrack.llm.bpe import SPLIT_PATTERN, read_ranks
from vesseltrack.llm.jaccard import word_values
from vesseltrack.llm.tables import saved

#: A window holds this many tokens; the last ones are scored, the rest is context.
WINDOW, SCORED = 64, 48
WIDTH = 32
#: Subwords with an output of their own, in groups of 64; all others share what one more gets,
#: by their frequency.
KNOWN = 64 * 40 - 1
#: Each round learns from another share of the training texts, then tasks average their models.
ROUNDS = 6
#: Windows per step.
BATCH = 64
#: Targets of one output group that are multiplied together.
ROWS = 32
#: Pieces of the parameters that are averaged apart.
PIECES = 64
START, END = 0, 1
WORD_CACHE = 300_000
#: Text whose words one task counts, as a power of two of bytes.
BUCKET_BITS = 25


@dataclass
class AttentionModel:
    """``ids`` numbers the vocabulary's tokens by frequency (2 on; 0 starts, 1 ends a text).
    Those from ``KNOWN`` on share an output."""

    ids: np.ndarray
    params: dict[str, np.ndarray]
    rest: np.ndarray  # log probability of each subword among those that share an output


class Subwords:
    """Subword numbers of the words of a text, each followed by the next word's leading space."""

    def __init__(self, ranks: dict[bytes, int], ids: np.ndarray | None = None):
        self.encode = tiktoken.Encoding("subwords", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.ids, self.cache = ids, {}

    def __call__(self, text: str) -> np.ndarray:
        cache, out = self.cache, []
        for word in _words(text):
            known = cache.get(word)
            if known is None:
                if len(cache) > WORD_CACHE:
                    cache.clear()
                known = np.array(self.encode(" " + word), np.int32)
                known = cache[word] = (known if self.ids is None else self.ids[known]).tobytes()
            out.append(known)
        return np.frombuffer(b"".join(out), np.int32)


_ASCII_LOWER = {c: c + 32 for c in range(65, 91)} | {c: 32 for c in range(9, 14)}


def _words(text: str) -> list[str]:
    return [w for w in text.translate(_ASCII_LOWER).split(" ") if w]


def _windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets and the text of each window. Windows overlap, and every token is the target
    of exactly one; -1 pads. Inputs are the tokens before the targets. ``START`` stands before a
    text's first token and nothing before that, so a text's score depends on no other text."""
    sizes = np.array([len(t) + 1 for t in texts])
    counts = -(-sizes // SCORED)
    flat = np.full(int(counts.sum()) * SCORED, -1, np.int32)
    first = np.cumsum(counts) - counts
    for at, t in zip(first * SCORED, texts):
        flat[at:at + len(t)] = t
        flat[at + len(t)] = END
    targets = flat.reshape(-1, SCORED)
    of = np.repeat(np.arange(len(texts)), counts)
    # Places of the inputs within their text; START has place -1.
    place = ((np.arange(len(targets)) - first[of]) * SCORED)[:, None] + np.arange(WINDOW) - (WINDOW - SCORED) - 1
    inputs = flat[np.maximum(place + (first[of] * SCORED)[:, None], 0)]
    inputs[place == -1] = START
    inputs[place < -1] = -1
    return inputs, targets, of


_QUERY = np.arange(WINDOW - SCORED, WINDOW)
_FUTURE = np.arange(WINDOW)[None, :] > _QUERY[:, None]


def _attend(p: dict[str, np.ndarray], x: np.ndarray) -> dict[str, np.ndarray]:
    """Hidden states of the scored part: attention to earlier tokens, then a small network."""
    e = p["embed"][np.maximum(x, 0)] + p["place"]
    q, k, v = e[:, WINDOW - SCORED:] @ p["query"], e @ p["key"], e @ p["value"]
    a = q @ k.transpose(0, 2, 1) * np.float32(WIDTH ** -0.5)
    a += np.where((x < 0)[:, None, :] | _FUTURE, np.float32(-1e9), np.float32(0))
    a -= a.max(2, keepdims=True)
    np.exp(a, out=a)
    a /= a.sum(2, keepdims=True)
    c = a @ v
    h = (e[:, WINDOW - SCORED:] + c).reshape(-1, WIDTH)
    u = np.maximum(h @ p["up"] + p["up0"], 0)
    return {"e": e, "q": q, "k": k, "v": v, "a": a, "h": h, "u": u, "z": h + u @ p["down"]}


def _log_softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(1, keepdims=True)
    return z - np.log(np.exp(z).sum(1, keepdims=True))


def _outputs(p: dict[str, np.ndarray], z: np.ndarray, y: np.ndarray, grads: dict[str, np.ndarray] | None = None):
    """Log probability of each target: of its group of 64, then within the group. With
    ``grads`` also the gradient of the summed loss with respect to ``z``.

    Targets are put in order of their groups and cut into blocks of one group, which are
    multiplied in one batch."""
    group, member = y >> 6, y & 63
    lg = _log_softmax(z @ p["group"] + p["group0"])
    out = np.take_along_axis(lg, group[:, None], 1)[:, 0]
    order = np.argsort(group, kind="stable")
    sizes = np.bincount(group, minlength=len(p["member"]))
    blocks = -(-sizes // ROWS)
    of = np.repeat(np.arange(len(sizes)), blocks)
    ends = np.cumsum(sizes)
    at = np.empty(len(y), np.int64)  # place of each target in the padded blocks
    at[order] = np.arange(len(y)) - np.repeat(ends - sizes, sizes) + np.repeat((np.cumsum(blocks) - blocks) * ROWS, sizes)
    padded = np.zeros((len(of) * ROWS, WIDTH), np.float32)
    padded[at] = z
    padded = padded.reshape(-1, ROWS, WIDTH)
    lm = _log_softmax((padded @ p["member"][of] + p["member0"][of][:, None]).reshape(-1, 64))
    out += lm[at, member]
    if grads is None:
        return out, None
    d = np.exp(lg)
    d[np.arange(len(y)), group] -= 1
    grads["group"], grads["group0"], back = z.T @ d, d.sum(0), d @ p["group"].T
    d = np.zeros_like(lm)
    d[at] = np.exp(lm[at])
    d[at, member] -= 1
    d = d.reshape(-1, ROWS, 64)
    grads["member"], grads["member0"] = np.zeros_like(p["member"]), np.zeros_like(p["member0"])
    there, starts = np.unique(of, return_index=True)
    grads["member"][there] = np.add.reduceat(padded.transpose(0, 2, 1) @ d, starts)
    grads["member0"][there] = np.add.reduceat(d.sum(1), starts)
    return out, back + (d @ p["member"][of].transpose(0, 2, 1)).reshape(-1, WIDTH)[at]


def _gradients(p: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    f, grads = _attend(p, x), {}
    keep = y.ravel() >= 0
    dz = np.zeros_like(f["z"])
    dz[keep] = _outputs(p, f["z"][keep], y.ravel()[keep], grads)[1]
    du = (dz @ p["down"].T) * (f["u"] > 0)
    grads |= {"down": f["u"].T @ dz, "up": f["h"].T @ du, "up0": du.sum(0)}
    dh = (dz + du @ p["up"].T).reshape(len(x), SCORED, WIDTH)
    da = dh @ f["v"].transpose(0, 2, 1)
    ds = f["a"] * (da - (da * f["a"]).sum(2, keepdims=True)) * np.float32(WIDTH ** -0.5)
    dq, dk, dv = ds @ f["k"], ds.transpose(0, 2, 1) @ f["q"], f["a"].transpose(0, 2, 1) @ dh
    late = f["e"][:, WINDOW - SCORED:]

    def flat(t: np.ndarray) -> np.ndarray:
        return t.reshape(-1, WIDTH)
    grads |= {"query": flat(late).T @ flat(dq), "key": flat(f["e"]).T @ flat(dk), "value": flat(f["e"]).T @ flat(dv)}
    de = dk @ p["key"].T + dv @ p["value"].T
    de[:, WINDOW - SCORED:] += dh + dq @ p["query"].T
    grads["place"], grads["embed"] = de.sum(0), np.zeros_like(p["embed"])
    order = np.argsort(x, axis=None, kind="stable")
    tokens, starts = np.unique(x.ravel()[order], return_index=True)
    sums = np.add.reduceat(flat(de)[order], starts)
    grads["embed"][tokens[tokens >= 0]] = sums[tokens >= 0]
    return {k: g / keep.sum() for k, g in grads.items()}


def new_model(counts: np.ndarray, texts: int, seed: int = 11) -> AttentionModel:
    """A model that knows only how often each subword and the end of a text occur."""
    rng = np.random.default_rng(seed)
    order = np.argsort(-counts, kind="stable")
    ids = np.empty(len(counts), np.int32)
    ids[order] = np.arange(2, len(counts) + 2)
    rare = counts[order[KNOWN - 2:]] + 0.5
    groups = (KNOWN + 1) // 64
    seen = np.zeros(KNOWN + 1)
    seen[END] = texts
    np.add.at(seen, np.minimum(ids, KNOWN), counts)
    seen = seen.reshape(groups, 64) + 0.1
    shape = {"embed": (KNOWN + 1, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
             "value": (WIDTH, WIDTH), "up": (WIDTH, 2 * WIDTH), "down": (2 * WIDTH, WIDTH), "group": (WIDTH, groups),
             "member": (groups, WIDTH, 64)}
    p = {k: rng.normal(0, 0.5 if k == "embed" else 0.1, s) for k, s in shape.items()}
    p |= {"up0": np.zeros(2 * WIDTH), "group0": np.log(seen.sum(1) / seen.sum()), "member0": np.log(seen / seen.sum(1, keepdims=True))}
    return AttentionModel(ids, {k: v.astype(np.float32) for k, v in p.items()}, np.log(rare / rare.sum()))


class Fit:
    """Fits parameters by Adam to texts given as the model's numbers of their subwords."""

    def __init__(self, params: dict[str, np.ndarray], rate: float = 0.01, seed: int = 11):
        self.params, self.rate, self.rng = {k: a.copy() for k, a in params.items()}, rate, np.random.default_rng(seed)
        self.m, self.v = {k: 0 * a for k, a in params.items()}, {k: 0 * a for k, a in params.items()}
        self.steps = self.tokens = 0

    def learn(self, texts: list[np.ndarray], passes: int = 1) -> None:
        """Every token of the texts is a target once in each pass."""
        x, y, _ = _windows([np.minimum(t, KNOWN) for t in texts])
        self.tokens += int((y >= 0).sum())
        for _ in range(passes):
            order = self.rng.permutation(len(x))
            for lo in range(0, len(x), BATCH):
                self._step(x[order[lo:lo + BATCH]], y[order[lo:lo + BATCH]])

    def _step(self, x: np.ndarray, y: np.ndarray) -> None:
        self.steps += 1
        p, m, v = self.params, self.m, self.v
        for k, g in _gradients(p, x, y).items():
            m[k] += np.float32(0.1) * (g - m[k])
            v[k] += np.float32(0.01) * (g * g - v[k])
            p[k] -= np.float32(self.rate / (1 - 0.9 ** self.steps)) * m[k] / (np.sqrt(v[k] / np.float32(1 - 0.99 ** self.steps)) + np.float32(1e-8))


def score(model: AttentionModel, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each text, given as the model's numbers of its subwords."""
    x, y, of = _windows(texts)
    out = np.zeros(len(texts))
    for lo in range(0, len(x), BATCH):
        target = y[lo:lo + BATCH]
        keep = target.ravel() >= 0
        t = target.ravel()[keep]
        z = _attend(model.params, np.minimum(x[lo:lo + BATCH], KNOWN))["z"][keep]
        logs = _outputs(model.params, z, np.minimum(t, KNOWN))[0].astype(np.float64)
        logs[t >= KNOWN] += model.rest[t[t >= KNOWN] - KNOWN]
        out += np.bincount(np.repeat(of[lo:lo + BATCH], SCORED)[keep], logs, len(texts))
    return out / np.log(10)


def count_subwords(texts: DataFrame, ranks: dict[bytes, int]) -> np.ndarray:
    """How often each subword occurs in all texts of a table of one column."""
    size = max(ranks.values()) + 1
    shared = texts.sparkSession.sparkContext.broadcast(ranks)

    def count(batches):
        subwords, total = Subwords(shared.value), np.zeros(size, np.int64)
        for b in batches:
            for t in b.column(0):
                total += np.bincount(subwords(t.as_py() or ""), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["id", "n"])

    found = texts.mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found.column("id").to_numpy()] = found.column("n").to_numpy()
    return counts


def learn_model(training: DataFrame, text: str = "text", doc_id: str = "doc_id", ranks: dict[bytes, int] | None = None,
                passes: int = 1) -> AttentionModel:
    """Learn from every token of all training texts, ``passes`` times each.

    In each round tasks fit the model to their own texts of that round's share, chosen by the
    hash of the id, and their parameters are averaged by the number of tokens. Only sums reach
    the driver, whose size doesn't depend on the corpus."""
    ranks = ranks or read_ranks()
    context = training.sparkSession.sparkContext
    texts = training.select(F.col(text).alias("t"), F.pmod(F.xxhash64(F.col(doc_id).cast("string")), F.lit(ROUNDS)).alias("turn"))
    counts, n = count_subwords(texts.select("t"), ranks), texts.count()
    model = new_model(counts, n)
    for turn in range(ROUNDS):
        shared = context.broadcast((ranks, model))
        rate = 0.01 * min(1, 2 * (1 - (turn + 0.5) / ROUNDS))

        def fit(batches):
            ranks, model = shared.value
            subwords, own = Subwords(ranks, model.ids), Fit(model.params, rate)
            for b in batches:
                for lo, hi, _, _ in chunks(b.column(0)):
                    own.learn([subwords(t or "") for t in b.column(0)[lo:hi].to_pylist()], passes)
            if own.tokens:
                pieces = np.array_split(np.concatenate([a.ravel() for a in own.params.values()]), PIECES)
                yield pa.RecordBatch.from_pydict({"piece": np.arange(PIECES), "tokens": np.full(PIECES, own.tokens), "params": [x.tobytes() for x in pieces]})

        def average(group: pa.Table) -> pa.Table:
            tokens = group.column("tokens").to_numpy()
            total = sum(n * np.frombuffer(x.as_py(), np.float32).astype(np.float64) for n, x in zip(tokens, group.column("params")))
            return pa.table({"piece": group.column("piece")[:1], "params": [(total / tokens.sum()).astype(np.float32).tobytes()]})

        fitted = texts.where(F.col("turn") == turn).select("t").mapInArrow(fit, "piece bigint, tokens bigint, params binary")
        rows = fitted.groupBy("piece").applyInArrow(average, "piece bigint, params binary").collect()
        if rows:
            flat = np.frombuffer(b"".join(r["params"] for r in sorted(rows)), np.float32)
            edges = np.cumsum([a.size for a in model.params.values()])[:-1]
            params = {k: x.reshape(a.shape) for (k, a), x in zip(model.params.items(), np.split(flat, edges))}
            model = AttentionModel(model.ids, params, model.rest)
    return model


_PACKED = ("chunk string, bucket int, docs array<bigint>, held array<boolean>, sizes binary, scores binary, "
           "spots binary, words binary, counts binary")


def score_documents(docs: DataFrame, training: str, text: str = "text", doc_id: str = "doc_id",
                    ranks_path: str | None = None, passes: int = 1) -> DataFrame:
    """Score every whole text, learning from the rows where the condition ``training`` holds.

    Returns ``doc_id, held_out, n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed word frequency)
    and ``score`` (by the attention model). Null texts are empty and consist of an end. Word
    counts cover all training texts; words are compared by 64-bit values of their lower-case
    form. Repeated rows stay.

    Each stretch of documents sends every word once, with its count, to the bucket of its value.
    There a task adds up the counts and answers with the totals, from which the stretch's own
    documents are scored. So a frequent word takes no more room than others."""
    bound_batches(docs.sparkSession)
    ranks = read_ranks(ranks_path)
    learnt = F.coalesce(F.expr(training), F.lit(False))
    model = learn_model(docs.where(learnt), text, doc_id, ranks, passes)
    buckets = max(12, (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) >> BUCKET_BITS)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), (~learnt).alias("held"), F.col(text).alias("text"))

    def pack(batches):
        ranks, model = shared.value
        subwords, name = Subwords(ranks, model.ids), os.urandom(8).hex()
        for b in batches:
            for lo, hi, data, offsets in chunks(b.column(2)):
                values, first = word_values(data, offsets)
                sizes = np.diff(first)
                held = b.column(1)[lo:hi]
                texts = [subwords(t or "") for t in b.column(2)[lo:hi].to_pylist()]
                name = f"{int(name, 16) + 1:016x}"
                words, spots = np.unique(values, return_inverse=True)
                counts = np.bincount(spots, np.repeat(~held.to_numpy(zero_copy_only=False), sizes), len(words)).astype(np.uint32)
                order = np.argsort(words % np.uint64(buckets), kind="stable")
                place = np.empty(len(words), np.uint32)
                place[order] = np.arange(len(words))
                words, counts = words[order], counts[order]
                out = [{"chunk": name, "bucket": -1, "docs": b.column(0)[lo:hi].to_pylist(), "held": held.to_pylist(),
                        "sizes": sizes.astype(np.int64).tobytes(), "scores": score(model, texts).tobytes(), "spots": place[spots].tobytes()}]
                edges = np.searchsorted(words % np.uint64(buckets), np.arange(buckets + 1, dtype=np.uint64))
                for k, (i, j) in enumerate(zip(edges, edges[1:])):
                    if i < j:
                        out.append({"chunk": name, "bucket": k, "words": words[i:j].tobytes(), "counts": counts[i:j].tobytes()})
                yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("chunk", pa.string()), ("bucket", pa.int32()), ("docs", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_()))]
                       + [(c, pa.binary()) for c in ("sizes", "scores", "spots", "words", "counts")])
    packed = saved(rows.mapInArrow(pack, _PACKED), "packed-words")

    def count(group: pa.Table) -> pa.Table:
        words = [np.frombuffer(w, np.uint64) for w in group.column("words").to_pylist()]
        counts = [np.frombuffer(c, np.uint32) for c in group.column("counts").to_pylist()]
        names, at = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(at, np.concatenate(counts), len(names)).astype(np.int64)
        totals = [total[x].tobytes() for x in np.split(at, np.cumsum([len(w) for w in words])[:-1])]
        first = np.arange(len(words)) == 0
        return pa.table({"chunk": group.column("chunk"), "bucket": group.column("bucket"), "totals": pa.array(totals, pa.binary()),
                         "seen": first * int((total > 0).sum()), "words": first * int(total.sum())})

    sums = saved(packed.where("bucket >= 0").select("bucket", "chunk", "words", "counts").groupBy("bucket").applyInArrow(
        count, "chunk string, bucket int, totals binary, seen bigint, words bigint"), "word-sums")
    seen = sums.agg(F.sum("seen"), F.sum("words")).first()
    ends = docs.where(learnt).count()
    distinct, total = (seen[0] or 0) + (ends > 0), (seen[1] or 0) + ends
    share = float(np.log10(total + 0.5 * (distinct + 1)))
    end = float(np.log10(ends + 0.5))

    def unpack(key, heads: pa.Table, parts: pa.Table) -> pa.Table:
        head = heads.slice(0, 1).to_pylist()[0]
        sizes = np.frombuffer(head["sizes"], np.int64)
        totals = b"".join(r["totals"] for r in sorted(parts.to_pylist(), key=lambda r: r["bucket"]))
        seen = np.frombuffer(totals, np.int64)[np.frombuffer(head["spots"], np.uint32)]
        doc = np.repeat(np.arange(len(sizes)), sizes)
        known = np.bincount(doc, seen > 0, len(sizes)) + (ends > 0)
        logs = np.bincount(doc, np.log10(seen + 0.5), len(sizes)) + end
        return pa.table({"doc_id": pa.array(head["docs"], pa.int64()), "held_out": pa.array(head["held"], pa.bool_()),
                         "n_tokens": sizes + 1, "n_known": known.astype(np.int64), "train_tokens": np.full(len(sizes), total, np.int64),
                         "base_score": logs - (sizes + 1) * share, "score": np.frombuffer(head["scores"], np.float64)})

    heads = packed.where("bucket < 0").select("chunk", "docs", "held", "sizes", "scores", "spots").groupBy("chunk")
    return heads.cogroup(sums.select("chunk", "bucket", "totals").groupBy("chunk")).applyInArrow(
        unpack, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
