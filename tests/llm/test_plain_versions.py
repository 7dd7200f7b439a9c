"""Corpus operators against plain versions written from their definitions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from vesseltrack.llm import mixing, pii, quality, simhash


def plain_fingerprint(text: str | None) -> int:
    """Every word votes on each of 64 bits with its weight; more than half sets the bit."""
    votes, total = [0] * 64, 0
    for word in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()):
        if word:
            h, weight = xxhash.xxh64_intdigest(word.encode(), 42), max(len(word) - 2, 1)
            total += weight
            votes = [v + weight * (h >> k & 1) for k, v in enumerate(votes)]
    print_ = sum(1 << k for k, v in enumerate(votes) if 2 * v > total)
    return print_ - (1 << 64) if print_ >> 63 else print_


def test_fingerprints_equal_plain_votes(spark):
    rng = random.Random(3)
    texts = [None, "", "  ", "one", "A a\tA b\n\n", "été ÉCOLE 東京 x"]
    texts += [" ".join(rng.choice(["ship", "Harbour", "of", "a", "anchor", "12"]) for _ in range(n)) for n in (2, 7, 50, 20_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.simhash for r in simhash.fingerprints(docs).collect()}
    assert got == {i: plain_fingerprint(t) for i, t in enumerate(texts)}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost matches of each kind's pattern; those that fail their check are dropped."""
    def digits(s):
        return re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, good) in kinds.items() for m in re.finditer(pattern, text) if good(m[0])]


def test_base_spans_equal_plain_patterns():
    # Pieces made up for this test; joined at random they give near misses of every kind.
    pieces = ["a.b@c.de", "@", "x@y", "@z.org", ".", "..", "-", " ", "+", "+4", "9", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.255",
              "10.0.0.256", "1.2.3", "0000.1.1.1", "+49 (30) 123-4567", "(", ")", "é", "東", "％", "\n", "7" * 12, "0" * 13, "word"]
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 12)))
        assert [s for s in pii.find_spans(text) if s[0] in pii.BASE_KINDS] == plain_spans(text), text


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1000, 10, 10, 1], [0, 5, 500], [7], [1, 1, 1, 10_000, 3]])
def test_mix_targets_equal_step_by_step_sharing(spark, sizes):
    weights = [1 + i % 3 for i in range(len(sizes))]
    want, open_ = {}, set(range(len(sizes)))
    while open_:
        left = sum(sizes) - sum(want.values())
        share = {i: left * weights[i] / sum(weights[k] for k in open_) for i in open_}
        full = {i for i in open_ if share[i] > 3 * sizes[i]}
        want |= {i: 3.0 * sizes[i] for i in full} if full else share
        open_ = open_ - full if full else set()
    rows = [(str(i), s, w) for i, (s, w) in enumerate(zip(sizes, weights))]
    got = mixing.targets(spark.createDataFrame(rows, "source string, source_size long, weight int"), 3).collect()
    assert {int(r.source): r.target for r in got} == pytest.approx(want)


def test_quality_is_learnt_from_a_passage_among_others(spark):
    """A bad document differs in one passage only; held-out ones are told apart."""
    rng = random.Random(7)

    def some(words, n):
        return " ".join(rng.choice(words) for _ in range(n))
    plain, bad = ["harbour", "vessel", "anchor", "morning", "captain"], ["$$$", "CLICK", "FREE!!!", "WIN"]
    texts = [f"{some(plain, 300)} {some(bad if i % 2 else plain, 150)} {some(plain, 300)}" for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (400, None), (401, ""), (402, some(plain, 100_000))], "doc_id int, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 400, 1 - F.col("doc_id") % 2).alias("quality"))
    model = quality.learn_quality(docs, labels.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    held_out = np.array([scores[i] for i in range(300, 400)])
    assert ((held_out > 0.5) == (np.arange(300, 400) % 2 == 0)).mean() >= 0.9
    assert scores[400] == scores[401] and scores[402] > 0.5 and len(scores) == 403
