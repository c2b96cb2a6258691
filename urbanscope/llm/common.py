"""Helpers shared by the corpus operators: Arrow batches, staging, hash folds."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanscope.session import new_work_dir

# Closures that run on executors refer to helpers here; shipping the module by
# value lets them run without the package installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Rows of whole texts that Spark hands to Python at once.
TEXT_ROWS = 1000


def use_small_batches(spark: SparkSession) -> None:
    """Let the session hand at most ``TEXT_ROWS`` rows at once to Python.

    Spark's default of 10,000 is meant for short rows. With whole texts every
    task would hold tens of megabytes, several times over.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXT_ROWS:
        spark.conf.set(setting, str(TEXT_ROWS))


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: readers of the copy never recompute what made it, and a
    lost executor costs only the tasks that were reading.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_fold(column: str | Column, folds: int) -> Column:
    """The fold (0 to ``folds - 1``) of a row by the CRC-32 of its id as text.

    A null id counts as the empty text, so every row has a fold.
    """
    key = F.col(column) if isinstance(column, str) else column
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit(""))), F.lit(folds)).cast("int")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def map_text(df: DataFrame, text: str, compute: Callable[[], Callable[[list], list]],
             fields: list[tuple[str, str]], keep_text: bool = False) -> DataFrame:
    """Replace the column ``text`` by columns computed from it, batch by batch.

    ``compute`` is called once per task and returns a function from a list of
    texts (null: ``None``) to one sequence per field. All other columns pass
    through unchanged, with ``keep_text`` the texts too, so rows are never
    shuffled. Batches are cut so that a task turns few texts into Python
    strings at a time.
    """
    keep = [f for f in df.schema.fields if keep_text or f.name != text]
    added = [T.StructField(n, T._parse_datatype_string(t), True) for n, t in fields]
    names = [f.name for f in keep] + [n for n, _ in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        for batch in batches:
            for part in bounded_slices(batch, text):
                columns = function(part.column(text).to_pylist())
                arrays = [part.column(f.name) for f in keep]
                arrays += [c if isinstance(c, pa.Array) else pa.array(c, arrow_type(f.dataType))
                           for c, f in zip(columns, added)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, T.StructType(keep + added))


def bounded_slices(batch: pa.RecordBatch, text: str, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts have about ``most`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(part)]):
        yield batch.slice(start, stop - start)


def portions(texts: list, most: int = 4_000_000) -> Iterator[list]:
    """``texts`` in runs of about ``most`` characters, to bound what a task holds."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(arrow_type(kind.elementType))
    return {
        "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "float": pa.float32(),
        "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(),
    }[kind.simpleString()]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
