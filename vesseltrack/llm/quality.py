"""Document quality by attention over passages (multiple-instance learning), in numpy.

A document is a bag of passages of which only the whole has a label. Every passage is encoded
on its own, gated attention weighs the passages, and the weighted representation is scored, so
one long stretch of junk can decide about an otherwise clean text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesseltrack.llm.batches import add_columns, chunks, hash_sample

PASSAGE_BYTES = 384
HIDDEN = 24
ATTENTION = 12
#: Labelled documents the model learns from at most.
SAMPLE_DOCUMENTS = 4000
#: Documents scoring less are predicted to be of low quality.
THRESHOLD = 0.3


@dataclass
class QualityModel:
    params: dict[str, np.ndarray]


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of a chunk of texts, and each text's first passage.

    A passage is a stretch of bytes; its features are the square roots of the shares that byte
    values have in it, and of the shares of pairs by kind of byte (letter, capital, digit,
    space, other sign, beyond ASCII). An empty text is one passage of zeros."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.cumsum(counts) - counts
    of = np.repeat(first, sizes) + (np.arange(len(data)) - np.repeat(offsets[:-1], sizes)) // PASSAGE_BYTES
    total = int(counts.sum())
    out = np.bincount(of * 256 + data, minlength=total * 256).reshape(total, 256)
    kind = _KINDS[data]
    same = of[1:] == of[:-1]
    pairs = np.bincount(of[1:][same] * 36 + kind[:-1][same] * 6 + kind[1:][same], minlength=total * 36)
    out = np.concatenate([out, pairs.reshape(total, 36)], 1).astype(np.float32)
    return np.sqrt(out / np.maximum(1, out[:, :256].sum(1, keepdims=True))), first


_KINDS = np.full(256, 4, np.int64)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 0, 1, 2, 5
_KINDS[[32, 9, 10, 11, 12, 13]] = 3
FEATURES = 256 + 36


def _forward(p: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    counts = np.diff(np.append(first, len(x)))
    e = np.tanh(x @ p["encode"] + p["encode0"])
    t, s = np.tanh(e @ p["tanh"]), 1 / (1 + np.exp(-(e @ p["gate"])))
    a = (t * s) @ p["attend"]
    a = np.exp(a - np.repeat(np.maximum.reduceat(a, first), counts))
    a /= np.repeat(np.add.reduceat(a, first), counts)
    z = np.add.reduceat(e * a[:, None], first)
    score = 1 / (1 + np.exp(-np.clip(z @ p["score"] + p["score0"], -30, 30)))
    return {"e": e, "t": t, "s": s, "a": a, "z": z, "score": score, "counts": counts}


def _spread(f: dict, per_document: np.ndarray) -> np.ndarray:
    """A row per document repeated for each of its passages."""
    return np.repeat(per_document, f["counts"], 0)


def train(bags: list[np.ndarray], y: np.ndarray, epochs: int = 30, batch: int = 64, rate: float = 0.01,
          seed: int = 5) -> QualityModel:
    """Fit encoder, gated attention and score together by Adam on the documents' labels."""
    rng = np.random.default_rng(seed)
    shape = {"encode": (FEATURES, HIDDEN), "encode0": (HIDDEN,), "tanh": (HIDDEN, ATTENTION),
             "gate": (HIDDEN, ATTENTION), "attend": (ATTENTION,), "score": (HIDDEN,), "score0": (1,)}
    p = {k: (rng.normal(0, s[0] ** -0.5, s) if k[-1] != "0" else np.zeros(s)).astype(np.float32) for k, s in shape.items()}
    m, v, step = {k: 0 * x for k, x in p.items()}, {k: 0 * x for k, x in p.items()}, 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for lo in range(0, len(order), batch):
            rows = order[lo:lo + batch]
            x = np.concatenate([bags[i] for i in rows])
            first = np.cumsum([0] + [len(bags[i]) for i in rows[:-1]])
            f = _forward(p, x, first)
            error = (f["score"] - y[rows]) / len(rows)
            dz = _spread(f, error[:, None] * p["score"])
            da = (dz * f["e"]).sum(1)
            da = f["a"] * (da - _spread(f, np.add.reduceat(da * f["a"], first)))
            dh = da[:, None] * p["attend"]
            dt, ds = dh * f["s"] * (1 - f["t"] ** 2), dh * f["t"] * f["s"] * (1 - f["s"])
            de = dz * f["a"][:, None] + dt @ p["tanh"].T + ds @ p["gate"].T
            de *= 1 - f["e"] ** 2
            grads = {"encode": x.T @ de, "encode0": de.sum(0), "tanh": f["e"].T @ dt, "gate": f["e"].T @ ds,
                     "attend": (f["t"] * f["s"]).T @ da, "score": f["z"].T @ error, "score0": error.sum(keepdims=True)}
            step += 1
            for k, g in grads.items():
                g = g + 1e-5 * p[k]
                m[k] += 0.1 * (g - m[k])
                v[k] += 0.01 * (g * g - v[k])
                p[k] -= rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(p)


def learn_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                  label: str = "quality", documents: int = SAMPLE_DOCUMENTS) -> QualityModel | None:
    """Train on at most ``documents`` labelled rows, chosen by the hash of their key.

    Rows with a null key or label are no examples; neither are labels without a document.
    Returns None if fewer than two classes remain, and then every score is the neutral 0.5."""
    known = labels.select(F.xxhash64(F.col(key).cast("string")).alias("h"), F.col(key).alias("k"),
                          F.col(label).cast("double").alias("y")).dropna()
    chosen = hash_sample(known, "h", documents).drop("h")
    known = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).join(F.broadcast(chosen), "k")

    def pack(texts):
        bags = []
        for _, _, data, offsets in chunks(texts):
            x, first = passages(data, offsets)
            bags += [b.tobytes() for b in np.split(np.round(x * 255).astype(np.uint8), first[1:])]
        return [bags]

    rows = add_columns(known, "t", "bag binary", pack, ["k", "y"]).collect()
    rows.sort(key=lambda r: (str(r["k"]), r["y"], bytes(r["bag"])))
    y = np.array([r["y"] > 0 for r in rows], np.float32)
    if len(set(y.tolist())) < 2:
        return None
    return train([np.frombuffer(r["bag"], np.uint8).reshape(-1, FEATURES).astype(np.float32) / 255 for r in rows], y)


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text",
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Quality of every whole text: the ``keep`` columns, ``score`` (0 to 1, higher is better)
    and ``predicted`` (1 from ``THRESHOLD`` on). A null text scores like an empty one."""
    def make(texts):
        scores = []
        for _, _, data, offsets in chunks(texts):
            x, first = passages(data, offsets)
            scores.append(_forward(model.params, x, first)["score"] if model else np.full(len(first), 0.5))
        s = np.concatenate(scores).astype(float) if scores else np.zeros(0)
        return [s.tolist(), (s >= THRESHOLD).astype(int).tolist()]

    return add_columns(docs, text, "score double, predicted int", make, list(keep))
