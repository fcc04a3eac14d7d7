"""Vectors in shared files, so that rows which meet in many comparison groups carry only the vector's place.

Moving the vectors themselves takes disk space that grows with the comparisons, not with the vectors.
The files lie under the shared ``spark.checkpoint.dir``, which may be on any store that Arrow reaches.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from postlens.session import checkpoint_root, cut_lineage, new_work_dir

_HEAD = 16
#: Rows of a file that lie no farther apart are read at once.
_NEAR_ROWS = 32
#: Vectors that a task reads at once.
_READ_ROWS = 2048


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def kinds(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def folder_of(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/postlens/vectors"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder for vectors that only one computation needs; it is removed at the end."""
    folder = new_work_dir(spark, "vectors")
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    try:
        yield folder
    finally:
        store.delete_dir(path)


def in_files(df: DataFrame, folder: str | None = None) -> DataFrame:
    """``df`` with the vectors of ``value`` moved to files; ``file`` and ``row`` say where each one is.

    A file is written by one attempt of one task under a name of its own. Numbers are stored in four bytes where that loses nothing.
    """
    folder, rest = folder or folder_of(df.sparkSession), [c for c in df.columns if c != "value"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        for batch in batches:
            if len(batch):
                x, file = matrix(batch.column("value")), uuid.uuid4().int >> 65
                with np.errstate(over="ignore"):
                    short = x.astype("<f4")
                x = short if np.array_equal(short, x) else x.astype("<f8")
                with store.open_output_stream(f"{path}/{file}") as out:
                    out.write(np.array([x.shape[1], x.itemsize], "<i8").tobytes())
                    out.write(x.tobytes())
                places = [pa.array(np.full(len(batch), file, np.int64)), pa.array(np.arange(len(batch)))]
                yield pa.RecordBatch.from_arrays([*batch.select(rest).columns, *places], [*rest, "file", "row"])

    return cut_lineage(df.mapInArrow(run, f"{kinds(df.select(rest))}, file long, row long"))


def reader(spark: SparkSession, folder: str | None = None) -> Callable[[pa.Table], np.ndarray]:
    """A function for tasks that gives the vectors of a table with the columns ``file`` and ``row``."""
    folder = folder or folder_of(spark)

    def read(table: pa.Table) -> np.ndarray:
        file, row = table.column("file").to_numpy(), table.column("row").to_numpy()
        order = np.lexsort((row, file))
        store, path = open_store(folder)
        found = np.zeros((len(file), 0))
        for own in np.split(order, np.flatnonzero(np.diff(file[order])) + 1) if len(order) else []:
            with store.open_input_file(f"{path}/{file[own[0]]}") as given:
                dim, size = np.frombuffer(given.read_at(_HEAD, 0), "<i8").tolist()
                if not found.shape[1]:
                    found = np.zeros((len(file), dim))
                for near in np.split(own, np.flatnonzero(np.diff(row[own]) > _NEAR_ROWS) + 1):
                    first, last = int(row[near[0]]), int(row[near[-1]])
                    data = given.read_at((last - first + 1) * dim * size, _HEAD + first * dim * size)
                    found[near] = np.frombuffer(data, f"<f{size}").reshape(-1, dim)[row[near] - first]
        return found

    return read


def with_vectors(df: DataFrame, folder: str | None = None) -> DataFrame:
    """``df`` with the column ``value``, read from the files where ``file`` and ``row`` say; unchanged if it has ``value``.

    Tables that only hold places are cheap to store, join and group, so vectors are read where they are used.
    """
    if "value" in df.columns:
        return df
    read, rest = reader(df.sparkSession, folder), [c for c in df.columns if c not in ("file", "row")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _READ_ROWS):
                own = batch.slice(at, _READ_ROWS)
                x = read(pa.Table.from_batches([own]))
                value = pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * x.shape[1], x.ravel())
                yield pa.RecordBatch.from_arrays([*own.select(rest).columns, value], [*rest, "value"])

    # A fixed number of partitions: places are small, but the work on their vectors is not.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_file = df.repartition(tasks, "file").sortWithinPartitions("file", "row")
    return by_file.mapInArrow(run, ", ".join(filter(None, [kinds(df.select(rest)), "value array<double>"])))
