"""Language identification by a byte-level convolutional network trained in numpy."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesseltrack.llm.batches import add_columns, chunks, hash_sample

UNKNOWN = "und"
WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Labelled documents the network learns from at most, and windows of each.
SAMPLE_DOCUMENTS = 4000
SAMPLE_WINDOWS = 4
_LETTER = re.compile(r"[^\W\d_]")
# A-Z read as a-z, so that headings count like sentences.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class LanguageModel:
    """Filters of each width as one table per position (byte by filter), and the softmax on
    their maxima over a window."""

    languages: list[str]
    tables: list[np.ndarray]  # per width: (width, 256, filters)
    biases: np.ndarray
    weights: np.ndarray  # (widths * filters, languages)
    offsets: np.ndarray


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fixed-length windows that cover every text, and the row each belongs to. The last window
    of a longer text ends with it; a shorter text is padded with spaces."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // WINDOW_BYTES))
    row = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.minimum(nth * WINDOW_BYTES, np.maximum(0, sizes[row] - WINDOW_BYTES))
    at = (offsets[row] + start)[:, None] + np.arange(WINDOW_BYTES)
    padded = np.concatenate([data, np.full(WINDOW_BYTES, 32, np.uint8)])
    out = _LOWER[padded[np.minimum(at, len(padded) - 1)]]
    short = np.flatnonzero(sizes[row] < WINDOW_BYTES)
    if len(short):
        out[short] = np.where(np.arange(WINDOW_BYTES) < sizes[row[short], None], out[short], 32)
    return out, row


def _maxima(tables, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Largest response of every filter in every window, and where it is."""
    best, where = [], []
    for table in tables:
        width = len(table)
        n = x.shape[1] - width + 1
        response = table[0][x[:, :n]]
        for k in range(1, width):
            response += table[k][x[:, k:k + n]]
        at = response.argmax(1)
        where.append(at)
        best.append(np.take_along_axis(response, at[:, None], 1)[:, 0])
    return np.concatenate(best, 1), where


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(1, keepdims=True))
    return z / z.sum(1, keepdims=True)


def train(x: np.ndarray, y: np.ndarray, languages: list[str], epochs: int = 6, batch: int = 128,
          rate: float = 0.01, seed: int = 7) -> LanguageModel:
    """Fit the network by Adam on windows ``x`` of languages ``y``; each language weighs alike."""
    rng = np.random.default_rng(seed)
    tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    wide = len(WIDTHS) * FILTERS
    params = tables + [np.zeros(wide, np.float32), rng.normal(0, 0.3, (wide, len(languages))).astype(np.float32),
                       np.zeros(len(languages), np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    weight = len(y) / np.maximum(1, np.bincount(y, minlength=len(languages))) / len(languages)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for lo in range(0, len(x), batch):
            rows = order[lo:lo + batch]
            xb, yb = x[rows], y[rows]
            best, where = _maxima(params[:len(WIDTHS)], xb)
            hidden = np.maximum(best + params[-3], 0)
            error = _softmax(hidden @ params[-2] + params[-1])
            error[np.arange(len(yb)), yb] -= 1
            error *= (weight[yb] / len(yb))[:, None]
            back = (error @ params[-2].T) * (hidden > 0)
            grads = []
            for i, width in enumerate(WIDTHS):
                g, part = np.zeros_like(params[i]), back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(width):
                    np.add.at(g[k], (np.take_along_axis(xb, where[i] + k, 1), np.arange(FILTERS)), part)
                grads.append(g)
            grads += [back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return LanguageModel(languages, params[:len(WIDTHS)], params[-3], params[-2], params[-1])


def classify(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of each language for each text: the mean over its windows."""
    x, row = windows(data, offsets)
    out = np.zeros((len(offsets) - 1, len(model.languages)))
    for lo in range(0, len(x), 256):
        hidden = np.maximum(_maxima(model.tables, x[lo:lo + 256])[0] + model.biases, 0)
        np.add.at(out, row[lo:lo + 256], _softmax(hidden @ model.weights + model.offsets))
    return out / np.bincount(row, minlength=len(out))[:, None]


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Train on at most ``documents`` rows with a language and a letter in the text, chosen by
    the hash of their key, and ``SAMPLE_WINDOWS`` windows spread over each of them.

    Without such rows the model knows no language and answers ``und``."""
    part = F.length("t") / SAMPLE_WINDOWS
    rows = (labelled.select(F.xxhash64(F.col(key).cast("string")).alias("h"), F.col(text).alias("t"), F.col(lang).alias("l"))
            .where(F.col("l").isNotNull() & F.col("t").rlike(r"\p{L}"))
            .select("h", "l", F.array(*[F.substring("t", (part * k).cast("int") + 1, F.lit(WINDOW_BYTES))
                                        for k in range(SAMPLE_WINDOWS)]).alias("w")))
    rows = hash_sample(rows, "h", documents).collect()
    languages = sorted({r["l"] for r in rows})
    texts = [(w.encode()[:WINDOW_BYTES], languages.index(r["l"])) for r in rows for w in r["w"] if _LETTER.search(w)]
    if not texts:
        return LanguageModel([], [], np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    x = np.frombuffer(b"".join(w.ljust(WINDOW_BYTES) for w, _ in texts), np.uint8).reshape(-1, WINDOW_BYTES)
    return train(_LOWER[x], np.array([y for _, y in texts]), languages)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Language of every whole text: the ``keep`` columns, ``lang_pred`` and ``score`` (0 to 1).

    A null or empty text, or one without any letter, is ``und`` with score 0. Repeated rows
    stay; equal texts get equal answers."""
    def make(texts):
        names, scores = [], []
        for lo, hi, data, offsets in chunks(texts):
            if model.languages:
                p = classify(model, data, offsets)
            for i, t in enumerate(texts[lo:hi].to_pylist()):
                known = bool(model.languages) and t is not None and _LETTER.search(t) is not None
                names.append(model.languages[int(p[i].argmax())] if known else UNKNOWN)
                scores.append(float(min(1.0, p[i].max())) if known else 0.0)
        return [names, scores]

    return add_columns(docs, text, "lang_pred string, score double", make, list(keep))
