"""Corpus operators on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
from array import array

import numpy as np
import pytest
import tiktoken
from pyspark.sql import Row
from pyspark.sql import functions as F

from vesseltrack.llm import bpe, chat, embeddings, jaccard, language, lm, mixing, pii, quality, simhash

SCHEMA = "doc_id long, text string, lang string, source string, score double"


def docs_of(spark, texts):
    """Documents with an extra column named like a result."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", 0.0) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def test_bpe_equals_the_public_library_and_survives_edits(ranks):
    own = bpe.Encoder(ranks)
    public = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    parts = ["the", "er", " ", "  ", "\n", "\t", "é", "中", "½", "'s", "12", "!!", "\xa0", "🙂", "A", "\r\n"]
    for text in ["", "a" * 3000, " " * 500] + ["".join(rng.choices(parts, k=20)) for _ in range(1500)]:
        packed = own.encode(text)
        assert array("I", packed).tolist() == public.encode_ordinary(text)
        assert own.decode(packed) == text.encode()
    for _ in range(200):
        piece = "".join(rng.choices(["the", "er", "on", "t"], k=30)).encode()
        at = rng.randrange(len(piece))
        made, last = own.edit(piece, own.extend(piece), at, min(len(piece), at + 3), b"zq")
        assert last == own.extend(made) and own.ids(made, last) == own.ids(made)


def test_personal_data_needs_its_check_or_context():
    # Made-up addresses and numbers.
    text = "x a.b@mail.example.com 10.0.0.300 10.0.0.3 card 4111 1111 1111 1111 or 4111111111111112 +1 (555) 555-0100"
    kinds = [(k, text[a:b]) for k, a, b in pii.find_spans(text)]
    assert kinds == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    key = "0123456789abcdef0123456789abcdef01234567"
    assert pii.find_spans(f"commit {key}") == []
    assert pii.redact(f"token = {key}", pii.find_spans(f"token = {key}")) == "token = <secret>"
    assert [k for k, _, _ in pii.find_spans("GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert pii.find_spans("") == [] and pii.find_spans("a" * 100_000) == []


@pytest.mark.parametrize("block", [jaccard.BLOCK, 8])
def test_near_copies_match_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    base = rng.choices(words, k=120)
    texts = [None, "", " \n", "One two", "one\tTWO", "é"]
    for _ in range(40):  # near copies of one text, some too far from each other
        t = list(base)
        for _ in range(rng.randrange(5)):
            t[rng.randrange(len(t))] = rng.choice(words)
        texts.append(" ".join(t))
    texts += [" ".join(base[:30] + rng.choices(words, k=100)) for _ in range(20)] + [" ".join(base)] * 5
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    part = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    part[i] = part[j] = min(part[i], part[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_copies(docs_of(spark, texts)).collect()}
    assert got == {i: (len(s), p) for i, (s, p) in enumerate(zip(sets, part))}


def test_large_groups_are_compared_once_in_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 32)
    rng = random.Random(8)
    sets = [(7, 400, i, i % 3 > 0, rng.randrange(50, 90), b"", max(i, 40)) for i in range(400)]
    rows = spark.createDataFrame(sets, "group long, members long, set_id long, early boolean, n int, bits binary, component long")
    units = {}
    for r in jaccard._block_pairs(rows).collect():
        units.setdefault((r.x, r.y), ([], []))[r.second].append(r.set_id)
    assert max(len(x) + len(y) for x, y in units.values()) <= 4 * jaccard.BLOCK
    met = [(min(a, b), max(a, b)) for x, y in units.values() for i, a in enumerate(x) for b in y or x[i + 1:]]
    assert len(met) == len(set(met))
    near = {(a[2], b[2]) for a in sets for b in sets if a[2] < b[2] and a[6] != b[6] and (a[3] or b[3])
            and 100 * min(a[4], b[4]) >= 80 * max(a[4], b[4])}
    assert near <= set(met)


def test_long_near_copies_that_are_only_like_their_original(spark):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(5504)]
    text = np.frombuffer(" ".join(base).encode(), np.uint8)
    words, _ = jaccard.word_values(text, np.array([0, len(text)]))
    values = sum(words[k:k + 5500] * np.uint64(pow(jaccard._BASE, k + 1, 1 << 64)) for k in range(5))
    values = jaccard._mixed(values)
    # Edits spare the shingles that come first, so that all versions meet in the same group.
    first = values <= np.sort(values)[1200]
    spots = [i for i in range(4, 5500) if not first[i - 4:i + 1].any()]
    texts = [" ".join(base)]
    for v in range(300):
        own, taken = list(base), set()
        for i in rng.sample(spots, len(spots)):
            if len(taken) < 86 and not taken & set(range(i - 4, i + 5)):
                taken.add(i)
                own[i] = f"v{v}x{i}"
        texts.append(" ".join(own))
    # 5,070 of 5,930 shingles are shared with the original, less than 0.8 with other versions.
    assert {r.component_id for r in jaccard.near_copies(docs_of(spark, texts)).collect()} == {0}


def test_near_vectors_match_a_full_comparison(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(30, 16))
    x = np.concatenate([centre, centre[:10] + rng.normal(scale=0.1, size=(10, 16)), centre[:3]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [])]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i].n_links for i in range(len(x))] == links.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (100, 101, 102, 103))


def test_mix_meets_its_targets_and_repeats_itself(spark):
    docs = docs_of(spark, [None, ""] + ["a b c " * (i % 7) for i in range(200)])
    rows = mixing.mix_sources(docs, mixing.cycled_weights(docs)).collect()
    assert all(r.taken <= 3 * r.size for r in rows)
    for name in ("s0", "s1", "s2"):
        own = [r for r in rows if r.source == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2
    again = mixing.mix_sources(docs, mixing.cycled_weights(docs)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert mixing.mixed_documents(docs, mixing.cycled_weights(docs)).columns == docs.columns


def test_simhash_of_equal_texts_and_search_by_radius(spark):
    rows = simhash.fingerprints(docs_of(spark, ["A b cde", "a B CDE", None, ""])).orderBy("doc_id").collect()
    assert rows[0].simhash == rows[1].simhash and rows[2].simhash == rows[3].simhash == 0
    rng = random.Random(5)
    prints = [rng.getrandbits(63) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(63), k)) for p in prints[:30] for k in (2, 3, 4)]
    df = spark.createDataFrame([(p,) for p in prints], "simhash long")
    got = sorted((r.query, r.found) for r in simhash.near_fingerprints(df, df).collect())
    assert got == sorted({(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3})


def test_chats_read_back_with_control_strings(spark):
    # Made-up turns that hold the template's own marks.
    said = ["<|end|>\n", r"<\|x </s>[INST]", "", None]
    turns = [(1, i, r, t) for i, (r, t) in enumerate(zip(["user", "assistant"] * 2, said))] + [(2, 0, "assistant", "hi")]
    got = {r.conv_id: r for r in chat.chat_digests(chat.format_chats(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    full = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in turns[:4])
    assert got[1].turns_sha256 == hashlib.sha256(full.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(said[1].encode()).hexdigest()
    assert got[1].valid_order and not got[2].valid_order


def test_learnt_models_on_held_out_rows(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    held = F.col("doc_id") % 3 == 0
    model = language.learn_languages(docs.where(~held))
    found = language.identify_language(docs.where(held), model, keep=("lang",)).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    odd = language.identify_language(docs_of(spark, [None, "", "12 !"]), model).collect()
    assert [r.lang_pred for r in odd] == ["und"] * 3
    assert [r.score for r in quality.score_quality(docs_of(spark, [None, "a"]), None).collect()] == [0.5, 0.5]


def test_attention_scores_each_token_once_and_sums_to_one():
    texts = [np.array(t, np.int32) for t in ([], [2], list(range(2, 60)))]
    _, targets, of = lm._windows(texts)
    for i, t in enumerate(texts):
        own = targets[of == i].ravel()
        assert own[own >= 0].tolist() == [*t.tolist(), lm.END]
    learnt = [np.arange(50, dtype=np.int32) % 7] * 4
    model = lm.new_model(np.bincount(np.concatenate(learnt), minlength=5000), len(learnt))
    fit = lm.Fit(model.params)
    fit.learn([model.ids[t] for t in learnt], passes=20)
    assert fit.steps == 20 and fit.tokens == 4 * 51
    z = lm._attend(fit.params, np.zeros((1, lm.WINDOW), np.int32))["z"][:1]
    every = np.arange(lm.KNOWN + 1)
    total = np.exp(lm._outputs(fit.params, np.repeat(z, len(every), 0), every)[0]).sum()
    assert abs(total - 1) < 1e-3
    assert abs(np.exp(model.rest).sum() - 1) < 1e-6


def test_attention_model_learns_from_whole_texts(spark):
    # Made-up texts whose last words, in one fixed order, are found only by reading all of them.
    rng = random.Random(9)
    texts = [" ".join(rng.choices("abcdefgh", k=4000)) + " yellow river" * 60 for _ in range(12)]
    docs = docs_of(spark, [*texts, "yellow river yellow river", "river river yellow yellow"]).select("doc_id", "text")
    got = {r.doc_id: r.score for r in lm.score_documents(docs, "doc_id < 12", passes=30).collect()}
    assert got[12] > got[13] + 1


def test_word_counts_move_a_frequent_word_once_per_stretch(spark, monkeypatch):
    tables, write = {}, lm.saved
    monkeypatch.setattr(lm, "saved", lambda df, name: tables.setdefault(name, write(df, name)))
    texts = ["the " * 20_000 + "end", "The cat", None, "a dog"]
    got = {r.doc_id: r for r in lm.score_documents(docs_of(spark, texts).select("doc_id", "text"), "doc_id < 3").collect()}
    counts = {"the": 20_001, "end": 1, "cat": 1, "": 3}  # "" ends a text
    for i, t in enumerate(texts):
        words = [*(t or "").lower().split(), ""]
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (20_006 + 0.5 * 5)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), 20_006)
        assert abs(got[i].base_score - base) < 1e-6 * len(words)
    moved = tables["packed-words"].where("bucket >= 0")
    size = sum(F.coalesce(F.length(c), F.lit(0)) for c in ("words", "counts", "spots"))
    assert moved.agg(F.max(size)).first()[0] < 1000


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert jaccard.near_copies(none).count() == 0
    assert mixing.mix_sources(none, mixing.cycled_weights(none)).count() == 0
    assert pii.find_personal_data(none).count() == bpe.encode_documents(none).count() == simhash.fingerprints(none).count() == 0
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert lm.score_documents(none.select("doc_id", "text"), "true").count() == 0


def test_pairs_that_fail_a_further_order_fetch_no_text(spark, monkeypatch):
    rng = random.Random(12)
    base = rng.choices([f"w{i}" for i in range(900)], k=60)
    texts = [" ".join(base[:9] + rng.choices([f"v{i}" for i in range(900)], k=51)) for _ in range(60)] + [" ".join([*base, "end"]), " ".join(base)]
    values = [jaccard.shingle_values(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]))[0] for t in texts]
    none = np.zeros(0, np.uint64)
    first = [jaccard._first_tokens(v, none) for v in values]
    near = [(i, j) for i in range(62) for j in range(i) if 100 * len(np.intersect1d(values[i], values[j])) >= 80 * len(np.union1d(values[i], values[j]))]
    assert near == [(61, 60)] and jaccard._meet(first[60], first[61])
    rows = [(i, len(v), f, None) for i, (v, f) in enumerate(zip(values, first))]
    members = spark.createDataFrame(rows, "set_id long, n long, later binary, wide binary")
    pairs = spark.createDataFrame([(i, j, False) for i in range(62) for j in range(i)], "a long, b long, sure boolean")
    kept = {(r.a, r.b) for r in jaccard._possible(pairs, members).where("possible").collect()}
    assert kept == {(i, j) for i in range(62) for j in range(i) if jaccard._meet(first[i], first[j])}
    assert (61, 60) in kept and len(kept) < 0.8 * pairs.count()


def test_one_row_of_each_group_stays_with_odd_ids(spark):
    a, b = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(None, a), (None, a), (3, a + " end"), (3, b), (4, b), (3, b), (5, b + " end"), (6, ""), (6, None), (7, "one two"), (None, "one two"), (None, "xy")]
    got = jaccard.without_near_copies(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component int"))
    assert sorted(map(str, got.select("doc_id", "text").collect())) == sorted(map(str, map(lambda r: Row(doc_id=r[0], text=r[1]), [
        (3, a + " end"), (3, b), (6, ""), (6, None), (7, "one two"), (None, "xy")])))
    assert got.columns == ["doc_id", "text", "component"]
    found = jaccard.near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.component_id for r in found.where("doc_id IS NULL AND n_shingles > 1").collect()] == [3, 3]


def plain_score(model, text):
    """Log10 probability of one text, token by token, from the same windows of context."""
    p, text, total = model.params, [int(t) for t in text] + [lm.END], 0.0
    for i, t in enumerate(text):
        start = i - i % lm.SCORED - (lm.WINDOW - lm.SCORED)
        before = [(lm.START if k == 0 else min(text[k - 1], lm.KNOWN), k - start) for k in range(max(0, start), i + 1)]
        e = np.array([p["embed"][token] + p["place"][place] for token, place in before], float)
        a = (e @ p["key"]) @ (e[-1] @ p["query"]) / lm.WIDTH ** 0.5
        a = np.exp(a - a.max()) / np.exp(a - a.max()).sum()
        h = e[-1] + a @ (e @ p["value"])
        z = h + np.maximum(h @ p["up"] + p["up0"], 0) @ p["down"]
        known = min(t, lm.KNOWN)
        for scores, one in ((z @ p["group"] + p["group0"], known >> 6), (z @ p["member"][known >> 6] + p["member0"][known >> 6], known & 63)):
            total += scores[one] - np.log(np.exp(scores).sum())
        total += model.rest[t - lm.KNOWN] if t >= lm.KNOWN else 0
    return total / np.log(10)


def test_attention_scores_equal_a_plain_version_and_need_no_other_text():
    rng = np.random.default_rng(7)
    texts = [rng.integers(2, 4000, n).astype(np.int32) for n in (0, 1, 15, 31, 47, 48, 49, 200)]
    model = lm.new_model(np.bincount(np.concatenate(texts), minlength=5000), len(texts))
    fit = lm.Fit(model.params)
    fit.learn([np.minimum(t, lm.KNOWN) for t in texts], passes=3)
    model.params = fit.params
    got = lm.score(model, texts)
    assert np.allclose(got, [plain_score(model, t) for t in texts], rtol=1e-4)
    for i, t in enumerate(texts):
        assert np.allclose(lm.score(model, [t]), got[i], rtol=1e-5)


def test_gradients_of_the_attention_model():
    rng = np.random.default_rng(8)
    x, y, _ = lm._windows([rng.integers(2, 300, 70).astype(np.int32), rng.integers(2, 300, 5).astype(np.int32)])
    p = {k: v.astype(np.float64) for k, v in lm.new_model(np.ones(5000, int), 2).params.items()}

    def loss(p):
        keep = y.ravel() >= 0
        return -lm._outputs(p, lm._attend(p, x)["z"][keep], y.ravel()[keep])[0].mean()
    for name, grad in lm._gradients(p, x, y).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        moved = {k: v.copy() for k, v in p.items()}
        moved[name][at] += 1e-3
        high = loss(moved)
        moved[name][at] -= 2e-3
        assert abs((high - loss(moved)) / 2e-3 - grad[at]) < 1e-3 * max(1, abs(grad[at])), name
