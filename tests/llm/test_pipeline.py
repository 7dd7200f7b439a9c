"""Each stage of the corpus pipeline on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, lang_pred string"
WORDS = {"en": "the of and to in that was for with his they which from".split(), "de": "der und die das nicht sich mit auf eine dem werden".split()}


def rows_of(spark, rows):
    """Documents with extra columns named like results."""
    return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t), 5.0, "x") for i, t, lang, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [(i, " ".join(rng.choices(WORDS[lang], k=40)), lang, f"s{i % 3}") for i, lang in enumerate(["en", "de"] * 60)]


def test_language_decides_and_keeps_clean_documents(spark, texts):
    odd = [(900, None, "en", "a"), (901, "", "en", "a"), (902, "12 !", None, None), (903, texts[0][1], None, "a"), (904, texts[0][1], "de", "a"),
           (None, texts[1][1], None, None), (None, texts[1][1], None, None)]
    got = pipeline.known_language(spark, rows_of(spark, texts + odd), "")
    assert got.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    rows = got.collect()
    assert {r.score for r in rows} == {5.0} and {r.lang_pred for r in rows} == {"x"}
    want = [(i, lang) for i, _, lang, _ in texts] + [(903, "en"), (904, "en"), (None, "de"), (None, "de")]
    assert sorted(map(str, ((r.doc_id, r.lang) for r in rows))) == sorted(map(str, want))


def test_documents_stay_where_no_language_is_known(spark, texts):
    rows = [(i, t, None, s) for i, t, _, s in texts] + [(900, None, None, "a"), (901, "--", None, "a")]
    assert pipeline.known_language(spark, rows_of(spark, rows), "").count() == len(texts)


def test_one_document_of_each_group_stays(spark, texts):
    rows = texts + [(i + 500, t + " end", lang, s) for i, t, lang, s in texts[:20]] + [(900, None, None, None), (901, "", None, None)]
    got = pipeline.one_of_each_group(spark, rows_of(spark, rows), "")
    assert sorted(r.doc_id for r in got.collect()) == [r[0] for r in texts] + [900, 901]


def test_personal_data_goes_and_the_rest_stays(spark, texts):
    # A made-up address.
    rows = [*texts, (900, "write to a.b@mail.example.com now", "en", "a"), (901, None, None, None)]
    got = {r.doc_id: r for r in pipeline.without_personal_data(spark, rows_of(spark, rows), "").collect()}
    assert [got[i].text for i, *_ in texts] == [t for _, t, *_ in texts]
    assert got[900].text == "write to <email> now" and got[900].n_chars == len(got[900].text)
    assert got[901].text is None and got[901].n_chars is None


def test_mix_weighs_sources(spark, texts):
    got = pipeline.mixed_sources(spark, rows_of(spark, [*texts, (900, None, None, None)]), "")
    words = {}
    for r in got.collect():
        words[r.source] = words.get(r.source, 0) + len((r.text or "").split())
    assert abs(words["s1"] - 2 * words["s0"]) <= 80 and abs(words["s2"] - 3 * words["s0"]) <= 120


def test_stages_on_an_empty_table(spark):
    docs = rows_of(spark, [])
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0, name


def test_whole_pipeline(spark, odd_dir):
    got = pipeline.run(spark, odd_dir)
    assert got.where("lang IS NULL").count() == 0 and got.count() > 0
