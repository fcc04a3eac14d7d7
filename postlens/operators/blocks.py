"""Blocks of vectors in shared files, compared with each other.

Vectors that lie near each other are written together, about ``block_rows`` to a file.
A task takes one block and reads those it must be compared with, one after the
other. So only names of files move between tasks: disk space grows with the vectors, never
with the comparisons, and a task holds two blocks at a time.

Two bounds save most comparisons. A block is skipped if the balls around both are more than
epsilon apart, and of two blocks that meet, only rows that reach the other one along the line
between their middles are compared. The driver holds each block's middle and radius, about a thousandth of the vectors.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.components import contract
from postlens.operators.neighbors import stars, within
from postlens.operators.vector_files import folder_of, matrix, open_store, reader, with_vectors
from postlens.session import cut_lineage

BLOCK_ROWS = 2048
PIVOTS = 64
#: Rows that are first searched for a link between two blocks; near blocks mostly have one among them.
FIRST_ROWS = 64


@dataclass(frozen=True)
class Block:
    """Distinct vectors with their ids and weights. With ``grids``, only vectors that share a cell of a grid are compared."""

    rep: np.ndarray
    weight: np.ndarray
    grids: np.ndarray
    x: np.ndarray

    def near(self, rows: np.ndarray, other: Block, others: np.ndarray, eps: float) -> np.ndarray:
        """Which of ``rows`` here and ``others`` there are neighbours."""
        found = within(self.x[rows], other.x[others], eps)
        if self.grids.shape[1]:
            found &= (self.grids[rows][:, None, :] == other.grids[others][None, :, :]).any(2)
        return found


def _write(folder: str, *arrays: np.ndarray) -> int:
    """Write arrays to a new file; returns its number."""
    held, name = io.BytesIO(), uuid.uuid4().int >> 65
    for x in arrays:
        np.save(held, x)
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(held.getbuffer())
    return name


def _read(folder: str, name: int, n: int) -> list[np.ndarray]:
    store, path = open_store(folder)
    with store.open_input_file(f"{path}/{name}") as given:
        held = io.BytesIO(given.read())
    return [np.load(held) for _ in range(n)]


def read_block(folder: str, name: int) -> Block:
    rep, weight, grids, x = _read(folder, name, 4)
    return Block(rep, weight, grids, x.astype(np.float64))


@dataclass(frozen=True)
class Blocks:
    """All blocks' file names, middles and radii."""

    folder: str
    names: np.ndarray
    middles: np.ndarray
    radii: np.ndarray

    def around(self, at: int, reach: float) -> np.ndarray:
        """Numbers of the blocks that may hold something within ``reach`` of a vector of block ``at``, itself first, then by distance."""
        with np.errstate(invalid="ignore"):
            far = np.sqrt(((self.middles - self.middles[at]) ** 2).sum(1))
            apart = far > (self.radii + self.radii[at] + reach) * (1 + 1e-9) + 1e-9
        far[at] = -1
        order = np.argsort(far, kind="stable")
        return order[~apart[order]]


def in_blocks(reps: DataFrame, block_rows: int = BLOCK_ROWS, folder: str | None = None) -> Blocks:
    """Write distinct vectors ``(rep, weight, file, row)``, and their cells in ``grids`` if there are any, as blocks.

    Vectors are ordered by their nearest pivot and their distance from it. A block holds vectors of one pivot.
    ``folder`` holds the vectors and gets the blocks.
    """
    folder = folder or folder_of(reps.sparkSession)
    read = reader(reps.sparkSession, folder)
    if "grids" not in reps.columns:
        reps = reps.withColumn("grids", F.array().cast("array<long>"))
    chosen = with_vectors(reps.select("rep", "file", "row").orderBy(F.xxhash64("rep"), "rep").limit(PIVOTS), folder).orderBy("rep").collect()
    if not chosen:
        return Blocks(folder, np.zeros(0, np.int64), np.zeros((0, 1)), np.zeros(0))
    pivots = np.array([r["value"] for r in chosen], float)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with np.errstate(invalid="ignore", over="ignore"):
                x = matrix(batch.column("value"))
                far = np.stack([((x - p) ** 2).sum(1) for p in pivots], 1)
            far = np.where(np.isfinite(far), far, np.finfo(float).max)
            places = [pa.array(far.argmin(1)), pa.array(far.min(1))]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, *places], [*kept, "pivot", "far"])

    kept = ["rep", "weight", "grids", "held_in", "held_at"]
    given = with_vectors(reps.select("*", F.col("file").alias("held_in"), F.col("row").alias("held_at")), folder).select(*kept, "value")
    columns = "rep long, weight long, grids array<long>, file long, row long, pivot long, far double"
    placed = cut_lineage(given.mapInArrow(place, columns.replace("file", "held_in").replace("row", "held_at")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def save(rows: pa.Table) -> pa.RecordBatch:
            x = read(rows)
            with np.errstate(over="ignore", invalid="ignore"):
                short, middle = x.astype(np.float32), x.mean(0)
                radius = np.sqrt(((x - middle) ** 2).sum(1)).max()
            grids = matrix(rows.column("grids").combine_chunks()) if len(rows.column("grids")[0]) else np.zeros((len(rows), 0), np.int64)
            ids, weight = (rows.column(c).to_numpy() for c in ("rep", "weight"))
            name = _write(folder, ids, weight, grids, short if np.array_equal(short, x) else x)
            return pa.RecordBatch.from_pylist([{"block": name, "middle": middle.tolist(), "radius": float(radius)}])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            pivot = batch.column("pivot").to_numpy()
            at = 0
            while at < len(batch):
                own = held[0].column("pivot")[0].as_py() if held else pivot[at]
                size = sum(map(len, held))
                end = min(at + block_rows - size, int(np.searchsorted(pivot, own, "right")))
                if end > at:
                    held.append(batch.slice(at, end - at))
                if end < len(batch):
                    yield save(pa.Table.from_batches(held))
                    held = []
                at = max(at, end)
        if held:
            yield save(pa.Table.from_batches(held))

    parts = -(-placed.count() // (4 * block_rows))
    ordered = placed.withColumnsRenamed({"held_in": "file", "held_at": "row"}).repartitionByRange(parts, "pivot", "far", "rep")
    written = ordered.sortWithinPartitions("pivot", "far", "rep").mapInArrow(write, "block long, middle array<double>, radius double")
    table = written.toArrow().sort_by("block")
    return Blocks(folder, table["block"].to_numpy(), matrix(table["middle"].combine_chunks()), table["radius"].to_numpy())


def each_block(spark: SparkSession, blocks: Blocks, run: Callable[[int], pa.Table], schema: str) -> DataFrame:
    """What ``run`` gives for every block's number, with one task for each."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in batch.column("id").to_pylist():
                yield from run(at).to_batches()

    n = len(blocks.names)
    return cut_lineage(spark.range(0, n, 1, max(1, n)).mapInArrow(apply, schema))


def _crossing(x: np.ndarray, y: np.ndarray, eps: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``x`` and of ``y`` that are not more than ``eps`` short of the others along the line between the middles."""
    with np.errstate(invalid="ignore", over="ignore"):
        line = y.mean(0) - x.mean(0)
        length = np.sqrt((line**2).sum())
        if not length > 0:
            return np.arange(len(x)), np.arange(len(y))
        px, py = x @ (line / length), y @ (line / length)
        reach = eps + 1e-9 * (1 + eps + np.abs(px).max() + np.abs(py).max())
        return np.flatnonzero(~(px < py.min() - reach)), np.flatnonzero(~(py > px.max() + reach))


def density(spark: SparkSession, blocks: Blocks, eps: float, min_pts: int) -> DataFrame:
    """``(rep, core, joined, near, at, marks)``: one row per vector.

    A vector is searched for neighbours only until it has ``min_pts``. ``near`` lists those of a vector with fewer, so the lists
    are short. ``joined`` is a core vector of the same block that a core vector is connected with, the same one for all that are.
    File ``marks`` says the same for the whole block number ``at``.
    """

    def run(at: int) -> pa.Table:
        mine = read_block(blocks.folder, blocks.names[at])
        n = len(mine.rep)
        total, rows, ids = np.zeros(n, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for k in blocks.around(at, eps):
            looking = np.flatnonzero(total < min_pts)
            if not len(looking):
                break
            if k == at:
                other, there = mine, np.arange(n)
                near = mine.near(looking, mine, there, eps)
                near[looking, looking] = True  # also where an undefined element allows no distance
            else:
                other = read_block(blocks.folder, blocks.names[k])
                reaching, there = _crossing(mine.x[looking], other.x, eps)
                looking = looking[reaching]
                near = mine.near(looking, other, there, eps)
            total[looking] += near @ other.weight[there]
            few = total[looking] < min_pts
            i, j = np.nonzero(near[few])
            rows, ids = np.concatenate([rows, looking[few][i]]), np.concatenate([ids, other.rep[there[j]]])
            still = total[rows] < min_pts
            rows, ids = rows[still], ids[still]
        core = np.flatnonzero(total >= min_pts)
        own = np.full(n, -1)
        own[core] = core
        us, vs = stars(mine.near(core, mine, core, eps), core, core)
        u, v = contract(np.concatenate([core[:0], *us]), np.concatenate([core[:0], *vs]))
        own[u] = v
        order = np.argsort(rows, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))]).astype(np.int32)
        return pa.table({
            "rep": mine.rep,
            "core": total >= min_pts,
            "joined": pa.array(mine.rep[own], mask=own < 0),
            "near": pa.ListArray.from_arrays(ends, ids[order]),
            "at": np.full(n, at),
            "marks": np.full(n, _write(blocks.folder, own)),
        })

    return each_block(spark, blocks, run, "rep long, core boolean, joined long, near array<long>, at long, marks long")


def _renamed(groups: np.ndarray, nodes: np.ndarray, names: np.ndarray) -> np.ndarray:
    place = np.minimum(np.searchsorted(nodes, groups), len(nodes) - 1)
    return np.where(nodes[place] == groups, names[place], groups)


def bridges(left: Block, right: Block, own: np.ndarray, other: np.ndarray, rows: np.ndarray, others: np.ndarray, eps: float):
    """Links ``(i, j)`` that connect all groups of ``rows`` with those of ``others`` that hold neighbours of them.

    ``own`` and ``other`` number the groups. Rows that links found so far connect are not compared. Returns the links and the groups
    of ``left`` after joining.
    """
    found = [(rows[:0], rows[:0])]
    start, size = 0, FIRST_ROWS
    while start < len(rows) and len(others):
        some = rows[start : start + size]
        names, counts = np.unique(other[others], return_counts=True)
        main = names[counts.argmax()]
        inside = own[some] == main
        for few, there in ((some[inside], others[other[others] != main]), (some[~inside], others)):
            if not len(few) or not len(there):
                continue
            near = left.near(few, right, there, eps) & (own[few][:, None] != other[there][None, :])
            i, j = np.nonzero(near)
            if len(i):
                pairs, first = np.unique(np.stack([own[few[i]], other[there[j]]]), axis=1, return_index=True)
                found.append((few[i[first]], there[j[first]]))
                joined = contract(*pairs)
                own, other = _renamed(own, *joined), _renamed(other, *joined)
        start, size = start + size, size * 2
    i, j = (np.concatenate(x) for x in zip(*found))
    return i, j, own


def links_between(spark: SparkSession, blocks: Blocks, marks: np.ndarray, eps: float) -> DataFrame:
    """Links ``(u, v)`` between core vectors of different blocks, enough to connect all that are connected; ``marks`` are files of :func:`density`."""

    def run(at: int) -> pa.Table:
        mine, (own,) = read_block(blocks.folder, blocks.names[at]), _read(blocks.folder, marks[at], 1)
        core, us, vs = np.flatnonzero(own >= 0), [mine.rep[:0]], [mine.rep[:0]]
        for turn, k in enumerate(blocks.around(at, eps)):
            # Each two blocks meet once, and every block has about as many to visit.
            if not len(core) or k == at or (k > at) == bool((k + at) % 2):
                continue
            (other,) = _read(blocks.folder, marks[k], 1)
            there = np.flatnonzero(other >= 0)
            if not len(there):
                continue
            theirs = read_block(blocks.folder, blocks.names[k])
            reaching, reached = _crossing(mine.x[core], theirs.x[there], eps)
            # Numbers that no other block's groups have in this task.
            i, j, own = bridges(mine, theirs, own, other + (turn + 1) * (1 << 32), core[reaching], there[reached], eps)
            us.append(mine.rep[i])
            vs.append(theirs.rep[j])
        return pa.table({"u": np.concatenate(us), "v": np.concatenate(vs)})

    return each_block(spark, blocks, run, "u long, v long")


def lowest_near(reps: DataFrame, eps: float, block_rows: int = BLOCK_ROWS, folder: str | None = None) -> DataFrame:
    """``(rep, component)`` for vectors ``(rep, component, file, row)`` without a component: the smallest one among their neighbours, if any has one."""
    none = np.iinfo(np.int64).max
    blocks = in_blocks(reps.withColumn("weight", F.coalesce("component", F.lit(none))), block_rows, folder)

    def run(at: int) -> pa.Table:
        mine = read_block(blocks.folder, blocks.names[at])
        looking = np.flatnonzero(mine.weight == none)
        lowest = np.full(len(looking), none)
        for k in blocks.around(at, eps) if len(looking) else []:
            other = mine if k == at else read_block(blocks.folder, blocks.names[k])
            there = np.flatnonzero(other.weight < lowest.max())
            if len(there):
                near = mine.near(looking, other, there, eps)
                lowest = np.minimum(lowest, np.where(near, other.weight[there], none).min(1))
        found = lowest < none
        return pa.table({"rep": mine.rep[looking[found]], "component": lowest[found]})

    return each_block(reps.sparkSession, blocks, run, "rep long, component long")


def marked_and_linked(
    reps: DataFrame, eps: float, min_pts: int, block_rows: int = BLOCK_ROWS, folder: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(rep, core)`` for all distinct vectors, and the links ``(u, v, border)`` of :func:`postlens.operators.neighbors.core_links`."""
    spark, blocks = reps.sparkSession, in_blocks(reps, block_rows, folder)
    found = density(spark, blocks, eps, min_pts)
    marks = found.groupBy("at").agg(F.min("marks").alias("marks")).toArrow().sort_by("at")["marks"].to_numpy()
    inner = found.where("core").select(F.col("rep").alias("u"), F.col("joined").alias("v"), F.lit(False).alias("border"))
    border = found.where("not core").select(F.col("rep").alias("u"), F.explode("near").alias("v"), F.lit(True).alias("border"))
    between = links_between(spark, blocks, marks, eps).select("u", "v", F.lit(False).alias("border"))
    return found.select("rep", "core"), inner.unionByName(between).unionByName(border)
