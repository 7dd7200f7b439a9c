"""Corpus preparation: language, near copies, personal data, source mix, token ids.

Every stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesseltrack.llm import bpe, jaccard, language, mixing, pii
from vesseltrack.llm.queries import read
from vesseltrack.llm.tables import saved


#: Documents are rejected whose best language is less likely than this. Texts in one language,
#: single words too, lie above it.
LEAST_LIKELY = 0.45


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents whose text has a language, and set ``lang`` to it.

    The model learns from the documents with a language, so that a few wrong ones are put right.
    Null and empty texts and those without a letter go. If no document has a language, all others
    stay as they are. Repeated rows stay; columns of any name are kept."""
    names = docs.columns
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Numbered, as a column may be named like a result.
    numbered = docs.toDF(*[f"column_{i}" for i in range(len(names))])
    found = language.identify_language(numbered, model, text=f"column_{names.index('text')}", keep=tuple(numbered.columns))
    found = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LIKELY))
    return found.select(*[F.col("lang_pred" if c == "lang" else n).alias(c) for c, n in zip(names, numbered.columns)])


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of every group of near copies: that with the smallest id, null ids last.

    Of rows with equal ids and texts one stays. Texts without words are no copies and stay."""
    return jaccard.without_near_copies(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text.

    All rows stay; a null text stays null, and so does its ``n_chars``."""
    clean = pii.redact_personal_data(docs)
    return clean.selectExpr(*["length(text) AS n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take every source to its share of the mix; documents may repeat.

    A null source is one of its own. Documents without words take no room in the mix, so as many
    of them stay as of others of their source."""
    return mixing.mixed_documents(docs, mixing.cycled_weights(docs))


def encoded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document; null and empty texts have none. Repeated rows stay."""
    return bpe.encode_documents(docs, keep=("doc_id", "lang", "source"), ids=True)


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each_group),
    ("personal_data", without_personal_data),
    ("source_mix", mixed_sources),
    ("token_ids", encoded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name)
    return docs
