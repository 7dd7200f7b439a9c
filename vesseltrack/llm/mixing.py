"""Mix sources to target weights: hash order within each source, cut at an exact budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from vesseltrack.llm.tables import saved

#: Most times a source's own size that the mix may take from it.
MAX_EPOCHS = 3
#: Ranges of hash keys per source. Words are first summed by range; only the range in which a
#: source's budget ends is sorted.
KEY_RANGE_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), source: str = "source") -> DataFrame:
    """Weights given to sources in turn, by code point order, the null source last."""
    names = docs.select(F.col(source).alias("source")).distinct()
    nth = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1  # a row per source
    given = F.array(*[F.lit(float(w)) for w in weights])
    return names.select("source", F.get(given, nth % len(weights)).alias("weight"))


def targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to rows ``source, source_size, weight`` (one per source).

    All sizes together are shared by weight. No target exceeds ``max_epochs`` times its source;
    the excess goes to the others by weight. With sources in order of cap per weight, the level
    that fills them is the highest share per weight left after capping those before."""
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = W.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
    total = F.sum("source_size").over(W.partitionBy())
    share = (total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    level = F.max("share").over(W.partitionBy())
    return (sizes.withColumn("share", share)
            .withColumn("target", F.least(cap, F.col("weight") * level)).drop("share"))


def _key(doc_id: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))


def plan_mix(docs: DataFrame, weights: DataFrame, text: str = "text", doc_id: str = "doc_id",
             source: str = "source", seed: int = 1, max_epochs: int = MAX_EPOCHS) -> tuple[DataFrame, DataFrame]:
    """What a mix takes from each source, and the sized documents it was planned from.

    The first result has a row per source: ``source, source_size, target, epochs`` (times every
    document is taken) and the end of one more, partial epoch in hash order: documents before
    ``(cut_key, cut_id)`` are taken once more, those at it give ``cut_share`` of their words.
    The second has ``doc_id, source, size, key`` per document. Both are stored tables. A null
    text has no words; a source without a weight is not taken; equal ids are cut together."""
    sized = saved(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), _key(doc_id, seed).alias("key"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    band = F.shiftright("key", 64 - KEY_RANGE_BITS).alias("band")
    bands = saved(sized.groupBy("source", band).agg(F.sum("size").alias("words")), "mix-bands")
    given = weights.select(F.col("source").alias("given"), F.col("weight").cast("double"))
    sizes = bands.groupBy("source").agg(F.sum("words").alias("source_size"))
    sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("given"))).drop("given")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    plan = saved(targets(sizes, max_epochs).withColumn("epochs", epochs.cast("long"))
                 .withColumn("rest", budget - F.col("epochs") * F.col("source_size")), "mix-targets")

    # The range of keys in which each source's partial epoch ends, then the document.
    part = plan.where("rest > 0").select(F.col("source").alias("of"), "rest")
    here = F.col("source").eqNullSafe(F.col("of"))
    upto = F.sum("words").over(W.partitionBy("source").orderBy("band"))
    last = (bands.withColumn("upto", upto).join(part, here)
            .where("upto - words < rest and upto >= rest")
            .select("of", F.col("band").alias("at"), (F.col("rest") - F.col("upto") + F.col("words")).alias("rest")))
    units = (sized.join(saved(last, "mix-ends"), here & (F.shiftright("key", 64 - KEY_RANGE_BITS) == F.col("at")))
             .groupBy("source", "key", "doc_id", "rest").agg(F.sum("size").alias("words")))
    upto = F.sum("words").over(W.partitionBy("source").orderBy("key", "doc_id"))
    cut = (units.withColumn("upto", upto).where("upto - words < rest and upto >= rest")
           .select(F.col("source").alias("of"), F.col("key").alias("cut_key"), F.col("doc_id").alias("cut_id"),
                   ((F.col("rest") - F.col("upto") + F.col("words")) / F.col("words")).alias("cut_share")))
    return saved(plan.join(cut, here, "left").drop("of", "rest", "weight"), "mix-plan"), sized


def _last_share() -> Column:
    """Share of a document's words in the partial epoch."""
    at = (F.col("key") == F.col("cut_key")) & F.coalesce(F.col("doc_id") == F.col("cut_id"), F.col("doc_id").isNull())
    first = (F.col("key") < F.col("cut_key")) | ((F.col("key") == F.col("cut_key")) & (F.col("doc_id") < F.col("cut_id")))
    return F.when(at, F.col("cut_share")).when(first, 1.0).otherwise(0.0)


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Words taken of every document: ``doc_id, source, size, source_size, target, taken``.

    ``options`` are those of :func:`plan_mix`. The same rows and seed give the same mix."""
    plan, sized = plan_mix(docs, weights, **options)
    plan = plan.withColumnRenamed("source", "of")
    taken = F.col("epochs") * F.col("size") + F.round(_last_share() * F.col("size")).cast("long")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", source: str = "source",
                    seed: int = 1, **options) -> DataFrame:
    """The mix itself: whole documents, each as many times as it is taken, in the columns of
    ``docs``. The document at which a budget ends is taken if half of it or more fits."""
    plan, _ = plan_mix(docs, weights, doc_id=doc_id, source=source, seed=seed, **options)
    share = plan.select(F.struct("*").alias("mix_plan"))
    names = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(source).alias("source"),
                       F.col(doc_id).alias("doc_id"), _key(doc_id, seed).alias("key"))
    rows = rows.join(share, F.col("source").eqNullSafe(F.col("mix_plan.source")))
    rows = rows.select("row", "doc_id", "key", "mix_plan.epochs", "mix_plan.cut_key", "mix_plan.cut_id", "mix_plan.cut_share")
    times = (F.col("epochs") + F.round(_last_share())).cast("int")
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")
