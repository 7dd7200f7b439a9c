"""Arrow helpers: run a function over whole texts in batches of bounded bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes handled at once inside a task. A single longer text is handled alone.
CHUNK_BYTES = 2 << 20
#: Rows are sent to Python in batches that end once they hold this much.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Have the session send whole texts to Python in batches of bounded size.

    The default counts rows, so a batch of long texts takes hundreds of megabytes, in the
    executor and in Python. A bound set by the user stays."""
    name, unset = "spark.sql.execution.arrow.maxBytesPerBatch", "1g"
    if spark.conf.get(name, unset) == unset:
        spark.conf.set(name, str(BATCH_BYTES))


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into row ranges of at most ``limit`` bytes (one row at least).

    Yields ``first row, end row, UTF-8 bytes, offsets``; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def hash_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows: those with the smallest ``key``, a 64-bit hash.

    A bound on the hash, set by the number of rows, precedes the sort, so that all tasks
    together report little more than ``most`` rows, however many tasks there are."""
    share = min(1.0, 1.25 * most / max(1, rows.count()))
    bound = min(int(share * (1 << 64)) - (1 << 63), (1 << 63) - 1)
    return rows.where(F.col(key) <= bound).orderBy(key, *[c for c in rows.columns if c != key]).limit(most)


def add_columns(docs: DataFrame, text: str, fields: str,
                make: Callable[[pa.Array], list], keep: list[str]) -> DataFrame:
    """Append columns computed from the ``text`` column to the ``keep`` columns.

    ``make`` takes the texts of one Arrow batch and returns one array or list per field of the
    DDL string ``fields``. Input columns named like a new field are replaced; columns not in
    ``keep`` are dropped before any row reaches Python."""
    bound_batches(docs.sparkSession)
    new = T.StructType.fromDDL(fields)
    kept = [c for c in keep if c not in new.names]
    schema = T.StructType([docs.schema[c] for c in kept] + new.fields)
    spare = "text_to_read"
    while spare in kept:
        spare += "_"
    types = [_arrow(f.dataType) for f in new.fields]

    def run(batches):
        for b in batches:
            made = make(b.column(len(kept)))
            cols = [b.column(i) for i in range(len(kept))]
            cols += [m.cast(t) if isinstance(m, pa.Array) else pa.array(m, t) for m, t in zip(made, types)]
            yield pa.RecordBatch.from_arrays(cols, names=schema.names)

    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias(spare)).mapInArrow(run, schema)


def _arrow(kind: T.DataType) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
            "boolean": pa.bool_(), "binary": pa.binary(),
            "array<bigint>": pa.list_(pa.int64())}[kind.simpleString()]
