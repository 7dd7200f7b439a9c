"""SimHash fingerprints of texts, and a search for all fingerprints within a Hamming radius."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
#: Two votes are counted in one long, 32 bits apart.
_LANES = 0x0000000100000001
SPACE = r"[\x20\x09-\x0D]+"
RADIUS = 3


def fingerprints(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``simhash`` (a 64-bit long) of every whole text to the ``keep`` columns.

    Every word votes on each bit with the hash of its lower-case form. Its weight is its length
    less two, one at least, since short words are the common ones. A bit is set if more than
    half of the weight votes for it. Null and empty texts have fingerprint 0. Repeated rows
    stay, equal texts have equal fingerprints. ``keep`` columns must not hold maps."""
    of = [f"of{i}" for i in range(len(keep) + 1)]
    rows = docs.select(F.monotonically_increasing_id().alias(of[0]), *[F.col(c).alias(a) for a, c in zip(of[1:], keep)],
                       F.split(F.lower(F.col(text)), SPACE).alias("words"))
    words = rows.select(*of, F.explode_outer("words").alias("word"))
    length = F.length("word")
    votes = words.select(*of, F.xxhash64("word").alias("h"),
                         F.when(length > 0, F.greatest(length - 2, F.lit(1))).otherwise(0).cast("long").alias("w"))
    ones = [F.sum(F.shiftright("h", k).bitwiseAND(F.lit(_LANES)) * F.col("w")).alias(f"ones{k}") for k in range(BITS // 2)]
    counted = votes.groupBy(*of).agg(F.sum("w").alias("all"), *ones)
    low = [F.col(f"ones{k}").bitwiseAND(F.lit(0xFFFFFFFF)) for k in range(BITS // 2)]
    high = [F.shiftrightunsigned(f"ones{k}", 32) for k in range(BITS // 2)]
    bits = [F.when(n * 2 > F.col("all"), F.lit(_signed(1 << k))).otherwise(F.lit(0).cast("long"))
            for k, n in enumerate(low + high)]
    return counted.select(*[F.col(a).alias(c) for a, c in zip(of[1:], keep)], reduce(Column.bitwiseOR, bits).alias("simhash"))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def _blocks(radius: int) -> list[int]:
    """Masks of ``radius + 2`` blocks of bits; two of them at least survive ``radius`` flips."""
    n = radius + 2
    edges = [BITS * k // n for k in range(n + 1)]
    return [_signed(((1 << b) - 1) ^ ((1 << a) - 1)) for a, b in zip(edges, edges[1:])]


def near_fingerprints(queries: DataFrame, stored: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs ``query, found`` of fingerprints at most ``radius`` bits apart.

    Both inputs have a column ``simhash``; equal fingerprints count once, so groups of copies
    cost no more than one text. There is a table per pair of blocks, keyed by the bits of both;
    a pair of fingerprints is taken from the first table in which it meets."""
    masks = _blocks(radius)
    tables = list(combinations(range(len(masks)), 2))

    def keyed(df: DataFrame, name: str) -> DataFrame:
        keys = [F.struct(F.lit(t).alias("t"), F.col("simhash").bitwiseAND(F.lit(masks[a] | masks[b])).alias("k"))
                for t, (a, b) in enumerate(tables)]
        return df.select("simhash").dropna().distinct().select(F.col("simhash").alias(name), F.explode(F.array(*keys)).alias("key"))

    differs = F.col("query").bitwiseXOR(F.col("found"))
    meets = [differs.bitwiseAND(F.lit(masks[a] | masks[b])) == 0 for a, b in tables]
    first = reduce(lambda rest, t: F.when(meets[t], t).otherwise(rest), reversed(range(len(tables))), F.lit(-1))
    q, s = keyed(queries, "query"), keyed(stored, "found").withColumnRenamed("key", "other")
    near = (F.col("key.t") == F.col("other.t")) & (F.col("key.k") == F.col("other.k"))
    return (q.join(s, near & (F.bit_count(differs) <= radius) & (first == F.col("key.t")))
            .select("query", "found"))


def count_near(prints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For every fingerprint of ``queries``, the rows of ``prints`` within the radius."""
    weight = prints.groupBy(F.col("simhash").alias("found")).agg(F.count("*").alias("rows"))
    return (near_fingerprints(queries, prints, radius).join(weight, "found")
            .groupBy(F.col("query").alias("simhash")).agg(F.sum("rows").alias("n_near")))
