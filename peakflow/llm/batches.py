"""Run a function over the texts of a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from ..session import ship_package

#: Rows of one Arrow batch.  Documents can be long, so batches are kept small.
ROWS_PER_BATCH = 256


def prepare(spark: SparkSession) -> None:
    """Ship the package to the executors and bound the rows of an Arrow batch."""
    ship_package(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ROWS_PER_BATCH:
        spark.conf.set(key, str(ROWS_PER_BATCH))


def map_texts(df: DataFrame, text: str, added: dict[str, DataType],
              make: Callable[[], Callable[[list], list[pa.Array]]], keep_text: bool = False) -> DataFrame:
    """``df`` with the columns ``added``, computed from the column ``text``.

    ``make`` runs once per task and returns the function that turns a list of
    texts (None for null) into one Arrow array per added column.  Columns of
    ``df`` that carry an added name are replaced.  The text itself is left
    out of the result unless ``keep_text`` is set.
    """
    prepare(df.sparkSession)
    new = {name.lower() for name in added}
    kept = [f for f in df.schema if f.name.lower() not in new and (keep_text or f.name != text)]
    names, width = [f.name for f in kept], len(kept)
    schema = StructType(kept + [StructField(n, t) for n, t in added.items()])
    labels = [f.name for f in schema]

    def run(batches):
        work = make()
        for batch in batches:
            texts = batch.column(width).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(width)] + work(texts), names=labels)

    # The text travels last, under its own name or a second one if it is also kept.
    source = df.select(*[df[f"`{n}`"] for n in names], df[f"`{text}`"].cast("string").alias("_text"))
    return source.mapInArrow(run, schema)


def int_lists(parts: list[bytes]) -> pa.Array:
    """A list<int32> array from the little-endian bytes of each list."""
    import numpy as np

    ends = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) // 4 for p in parts], out=ends[1:])
    values = pa.array(np.frombuffer(b"".join(parts), dtype="<i4"))
    return pa.ListArray.from_arrays(pa.array(ends), values)
