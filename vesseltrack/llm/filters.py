"""How document filters interact: what each removes, in every order they could be applied in."""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesseltrack.llm.tables import saved

#: Failure conditions of the text filters; ``words`` holds the words of ``text``.
TEXT_FILTERS = {
    "A": "size(words) < 50",
    "B": "100 * size(array_distinct(words)) < 65 * size(words)",
    "C": "100 * length(regexp_replace(text, '[^A-Z]+', '')) > 5 * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
#: The filter that a document fails if one with a smaller id has the same text.
REPEATED = "E"

_COUNTS = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
           "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, good, toxic`` of every document; bit k of ``mask`` is set if it fails filter k.

    Filters are those of ``TEXT_FILTERS`` in their order, then ``REPEATED``. A null text is
    empty, a null source the part ''. Rows that share text and id don't repeat each other, and
    those with a null id repeat nothing. A document is good or toxic if any label of its id
    says so."""
    text = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    text = text.withColumn("words", F.array_remove(F.split("text", r"[ \t-\r]+"), ""))
    bits = [F.expr(f"IF({fails}, {1 << k}, 0)") for k, fails in enumerate(TEXT_FILTERS.values())]
    rows = saved(text.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("text_key"), sum(bits[1:], bits[0]).alias("mask")), "failed-filters")

    # Joined by text and id, so the copies of one text are spread over all tasks.
    first = rows.where("doc_id IS NOT NULL").groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    known = labels.where("quality = 1 OR toxic = 1").groupBy("doc_id").agg(
        F.max(F.coalesce("quality", F.lit(0)) == 1).alias("good"), F.max(F.coalesce("toxic", F.lit(0)) == 1).alias("toxic"))
    repeated = F.when(F.col("doc_id").isNotNull() & F.col("is_first").isNull(), 1 << len(TEXT_FILTERS)).otherwise(0)
    return (rows.join(first, ["text_key", "doc_id"], "left").join(known, "doc_id", "left")
            .select("part", (F.col("mask") + repeated).alias("mask"),
                    F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))


def surviving(cells: np.ndarray) -> np.ndarray:
    """Sums over the rows that survive each set of filters.

    ``cells[m]`` holds the sums over rows that fail exactly the filters in the bits of ``m``.
    The sets are walked in Gray-code order, so that one filter is switched at a time: a cell
    counts how many active filters it fails, and leaves or rejoins the running sums as that
    count leaves or reaches zero."""
    states = np.zeros_like(cells)
    masks, failing = np.arange(len(cells)), np.zeros(len(cells), int)
    running, active = cells.sum(0), 0
    states[0] = running
    for step in range(1, len(cells)):
        switched = step & -step
        active ^= switched
        hit = masks & switched > 0
        if active & switched:
            running = running - cells[hit & (failing == 0)].sum(0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            running = running + cells[hit & (failing == 0)].sum(0)
        states[active] = running
    return states


def order_steps(cells: np.ndarray, names: str) -> list[tuple]:
    """``order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley`` for
    every step of every order of the filters; columns of ``cells`` are rows, good and toxic ones."""
    states, masks = surviving(cells), np.arange(len(cells))
    k = len(names)
    fails = [int(cells[masks >> f & 1 == 1, 0].sum()) for f in range(k)]
    # In how many orders do exactly the filters of a set come before the next one?
    orders = np.array([factorial(int(m).bit_count()) * factorial(max(0, k - 1 - int(m).bit_count())) for m in masks])
    shapley = []
    for f in range(k):
        before = masks[masks >> f & 1 == 0]
        shapley.append(int((orders[before] * (states[before, 0] - states[before | 1 << f, 0])).sum()))
    out = []
    for order in permutations(range(k)):
        active, name = 0, "".join(names[f] for f in order)
        for step, f in enumerate(order, 1):
            after = active | 1 << f
            removed, good, toxic = (states[active] - states[after]).tolist()
            out.append((name, step, int(states[after, 0]), removed, fails[f] - removed, int(cells[1 << f, 0]), good, toxic, shapley[f]))
            active = after
    return out


def filter_interactions(rows: DataFrame, names: str) -> DataFrame:
    """Effects of every order of the filters ``names`` on each part, from rows
    ``part, mask, good, toxic``: one row per part, order and step.

    ``kept`` rows are left after the step and ``removed`` ones go in it, ``good_lost`` and
    ``toxic_lost`` of them good or toxic; ``redundant`` ones fail the step's filter but went
    earlier, ``unique_fails`` fail no other filter. ``shapley`` sums what the filter removes over
    all orders. Spark counts the rows of each part and mask; only those counts are walked."""
    counted = rows.groupBy("part", "mask").agg(*[F.count_if(c).alias(n) for n, c in (("n", F.lit(True)), ("good", F.col("good")), ("toxic", F.col("toxic")))])
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))

    def walk(batches):
        for batch in batches:
            for part, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                cells = np.zeros((1 << len(names), 3), np.int64)
                for c in found:
                    cells[c["mask"]] = c["n"], c["good"], c["toxic"]
                columns = list(zip(*order_steps(cells, names)))
                steps = [pa.array(c, pa.string() if i == 0 else pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(columns)]
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(columns[0])), *steps], names=[f.split()[0] for f in _COUNTS.split(", ")])

    return parts.mapInArrow(walk, _COUNTS)
