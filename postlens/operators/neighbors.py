"""Epsilon-neighbour search over vectors, exact and approximate.

Both searches work on *distinct* vectors: identical vectors (reposts, the
same bot text) are first collapsed into one weighted representative. Callers
expand representatives back to points where they need to.

The searches deal the representatives out into comparison groups
(:func:`exact_groups`, :func:`approx_groups`), and a NumPy kernel compares
each group in ``applyInArrow``, ``TILE_ROWS`` rows against as many at a time. A
group holds up to ``block_rows`` home rows and up to about as many halo rows
(rows are spread by hash), however dense a region is. Its rows carry only the
places of their vectors in shared files. What a kernel returns is up to the caller: all pairs
(:func:`pairs_within`), weighted neighbour counts (:func:`neighbour_counts`)
or the links between dense points (:func:`core_links`). The last two return
a number of rows that grows with the vectors, never with the pairs.

Exact search
    Each vector gets a cell: ``floor(x . u_i / eps)`` along ``k`` unit
    directions ``u_i``, the raw axes for low dimensions and otherwise the top
    principal directions of all vectors. For any unit ``u``,
    ``|x.u - y.u| <= |x - y|``, so two vectors within ``eps`` sit in the same
    or adjacent cells in every direction. Vectors meet those of their own
    cell and travel, as halo rows, to the occupied cells below theirs, so
    each pair is compared in exactly one group. The work still grows with the
    square of the density of a region.

Approximate search
    ``tables`` randomly shifted grids of cells ``width * eps`` wide, without
    halo rows. Vectors that share a cell in any grid are compared exactly, in
    the first such grid only. A pair is missed when every grid splits it,
    each with a chance of at most ``sqrt(k) / width``; it is far smaller when
    the difference of the two vectors spreads over many dimensions.

Distances are checked in double precision as ``sqrt(sum((x - y)^2))``
summed left to right, the same way the SQL expression in
:func:`postlens.functions.vectors.euclidean_distance` computes them.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.components import contract
from postlens.operators.vector_files import in_files, reader, with_vectors
from postlens.session import cut_lineage

PAIR_SCHEMA = "a long, b long, distance double"
GROUP_KEY = ["home", "chunk", "part"]
# Rows of one cell join the cell table under this many keys, so a dense cell is no hot key.
CELL_SALTS = 16
BLOCK_ROWS = 1 << 14
TILE_ROWS = 2048
MOST_BALLS = 64


def stored_points(points: DataFrame, folder: str | None = None) -> DataFrame:
    """``points`` with their vectors in files, and a digest ``(h1, h2)`` of 128 bits by which equal ones are known."""
    digest = [F.xxhash64("value").alias("h1"), F.xxhash64(F.lit(1), "value").alias("h2")]
    return in_files(points.select("*", *digest), folder)


def smallest_of_each(stored: DataFrame, folder: str | None = None) -> DataFrame:
    """One row for each id of :func:`stored_points`: the one whose vector is the smallest in element order.

    Vectors are read only for ids that have several different ones.
    """
    digest, place = F.struct("h1", "h2"), F.struct("file", "row")
    known = cut_lineage(stored.groupBy("id").agg(F.min(digest).alias("low"), F.max(digest).alias("high"), F.min(place).alias("place")))
    one = known.where("low = high").select("id", "low.*", "place.*")
    several = stored.join(known.where("low != high"), "id", "left_semi").select("*", F.col("file").alias("held_in"), F.col("row").alias("held_at"))
    least = with_vectors(several, folder).groupBy("id").agg(F.min(F.struct("value", "h1", "h2", "held_in", "held_at")).alias("v"))
    return cut_lineage(one.unionByName(least.select("id", "v.h1", "v.h2", F.col("v.held_in").alias("file"), F.col("v.held_at").alias("row"))))


def collapse_duplicates(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group identical vectors.

    Returns ``reps (rep, weight, file, row)`` with one row per distinct vector
    (``rep`` = its smallest point id) and ``members (id, rep)``. The vectors are
    written to shared files once, unless ``points`` come from :func:`stored_points`, and
    none is moved; :func:`postlens.operators.vector_files.with_vectors` reads them.
    """
    stored = stored_points(points.select("id", "value")) if "value" in points.columns else points
    grouped = stored.groupBy("h1", "h2").agg(F.min(F.struct("id", "file", "row")).alias("first"), F.count("*").alias("weight"))
    grouped = cut_lineage(grouped)
    reps = grouped.select(F.col("first.id").alias("rep"), "weight", "first.file", "first.row")
    members = stored.join(grouped, ["h1", "h2"]).select("id", F.col("first.id").alias("rep"))
    return reps, members


def _directions(reps: DataFrame, dim: int, k: int) -> np.ndarray:
    """``k`` unit directions: the axes when ``dim <= k``, else the top principal directions of all vectors."""
    if dim <= k or reps.limit(2).count() < 2:
        return np.eye(dim)[:k]
    model = PCA(k=k, inputCol="v", outputCol="p").fit(reps.select(array_to_vector("value").alias("v")))
    found = model.pc.toArray().T
    # Rounded, so that the order of summation in the fit does not move a cell border.
    return np.round(found / np.linalg.norm(found, axis=1, keepdims=True), 9)


def _cell(directions: np.ndarray, width: float, shifts=None):
    """Cell coordinates of ``value`` along the directions."""
    coords = []
    for u, shift in zip(directions, shifts if shifts is not None else np.zeros(len(directions))):
        products = F.zip_with("value", F.array(*[F.lit(float(x)) for x in u]), lambda a, b: a * b)
        dot = F.aggregate(products, F.lit(0.0), lambda total, v: total + v)
        coords.append(F.floor(dot / F.lit(width) + F.lit(float(shift))).cast("long"))
    return F.array(*coords)


def _groups(placed: DataFrame, offsets: list[tuple[int, ...]], block_rows: int) -> DataFrame:
    """Deal rows with a ``cell`` out into bounded comparison groups.

    A cell's rows are cut into chunks, and all rows that a chunk must meet
    (later chunks of its cell, and the cells at ``offsets`` above it) into
    parts. Each (cell, chunk, part) is one group: the chunk's rows with
    ``halo`` false, the part's rows with ``halo`` true.
    """
    sizes = placed.groupBy("cell").agg(F.count("*").alias("n"))
    own = sizes.select("cell", F.col("cell").alias("home"), "n")
    near = own
    if offsets:
        steps = F.explode(F.array(*[F.array(*[F.lit(v).cast("long") for v in o]) for o in offsets]))
        below = sizes.select("cell", "n", steps.alias("step")).select(
            "cell", F.zip_with("cell", "step", lambda c, s: c - s).alias("home"), "n"
        )
        near = own.unionByName(below.join(sizes.select(F.col("cell").alias("home")), "home", "left_semi"))
    met = near.groupBy("home").agg(
        F.sum(F.when(F.col("cell") == F.col("home"), F.col("n"))).alias("n"),
        F.sum(F.when(F.col("cell") != F.col("home"), F.col("n")).otherwise(0)).alias("others"),
    )
    chunks = F.ceil(F.col("n") / block_rows).cast("int")
    rest = F.col("others") + F.when(F.col("n") > block_rows, F.col("n")).otherwise(0)
    parts = F.greatest(F.lit(1), F.ceil(rest / block_rows)).cast("int")
    targets = near.select("cell", "home").join(met.select("home", chunks.alias("chunks"), parts.alias("parts")), "home")
    targets = targets.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(CELL_SALTS - 1))))

    mine = F.pmod(F.xxhash64("rep"), F.col("chunks")).cast("int")
    part = F.pmod(F.xxhash64("rep", F.lit(1)), F.col("parts")).cast("int")
    at_home = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda p: F.struct(mine.alias("chunk"), p.alias("part"), F.lit(False).alias("halo")),
    )
    visits = F.transform(
        F.sequence(F.lit(0), F.col("chunks") - 1),
        lambda c: F.struct(c.alias("chunk"), part.alias("part"), F.lit(True).alias("halo")),
    )
    same = F.col("cell") == F.col("home")
    places = F.when(same, F.concat(at_home, F.filter(visits, lambda v: v["chunk"] < mine))).otherwise(visits)
    salted = placed.withColumn("salt", F.pmod(F.xxhash64("rep", F.lit(2)), F.lit(CELL_SALTS)).cast("int"))
    dealt = salted.join(targets, ["cell", "salt"])
    return dealt.select("home", F.inline(places), *[c for c in placed.columns if c != "cell"])


def exact_groups(reps: DataFrame, eps: float, dim: int, k: int = 4, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Groups in which every two representatives within ``eps`` meet exactly once."""
    k, reps = min(k, dim), with_vectors(reps)
    # A little wider than eps, so that rounding in a projection cannot part neighbours.
    cell = _cell(_directions(reps, dim, k), eps * (1 + 1e-6))
    forward = [o for o in itertools.product((-1, 0, 1), repeat=k) if next((v for v in o if v), 0) > 0]
    placed = reps.withColumn("cell", cell).withColumn("grids", F.array().cast("array<long>")).withColumn("grid", F.lit(0))
    return _groups(in_files(placed.sortWithinPartitions("cell")), forward, block_rows)


def _shifted_cells(reps: DataFrame, eps: float, dim: int, k: int, tables: int, width: float, seed: int):
    """The cell of each vector in each of the randomly shifted grids."""
    k = min(k, dim)
    directions = _directions(reps, dim, k)
    shifts = np.random.default_rng(seed).uniform(size=(tables, k))
    return F.array(*[_cell(directions, width * eps, s) for s in shifts])


def _grids():
    return F.transform("cells", lambda c: F.xxhash64(c))


def with_grids(reps: DataFrame, eps: float, dim: int, k: int = 4, tables: int = 2, width: float = 2.0, seed: int = 17,
               folder: str | None = None) -> DataFrame:
    """``reps``, whose vectors lie in files, with their cells in the grids of :func:`approx_groups` as ``grids``."""
    given = with_vectors(reps.select("*", F.col("file").alias("held_in"), F.col("row").alias("held_at")), folder)
    placed = given.withColumn("cells", _shifted_cells(given, eps, dim, k, tables, width, seed)).withColumn("grids", _grids())
    return cut_lineage(placed.drop("value", "cells").withColumnsRenamed({"held_in": "file", "held_at": "row"}))


def approx_groups(
    reps: DataFrame, eps: float, dim: int, k: int = 4, tables: int = 2, width: float = 2.0, seed: int = 17,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Groups in which most representatives within ``eps`` meet. Deterministic for a given ``seed``."""
    reps = with_vectors(reps)
    placed = reps.withColumn("cells", _shifted_cells(reps, eps, dim, k, tables, width, seed))
    placed = placed.withColumn("grids", _grids())
    placed = in_files(placed.sortWithinPartitions("cells")).select("*", F.posexplode("cells").alias("grid", "at")).drop("cells")
    placed = placed.withColumn("cell", F.concat(F.array(F.col("grid").cast("long")), "at")).drop("at")
    return _groups(placed, [], block_rows)


def ordered_distance(x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Distances of the rows ``x[i]`` and ``y[j]``, summed dimension by dimension as SQL does."""
    total = np.zeros(len(i))
    for a, b in zip(np.ascontiguousarray(x.T), np.ascontiguousarray(y.T)):
        d = a[i] - b[j]
        total += d * d
    return np.sqrt(total)


def within(x: np.ndarray, y: np.ndarray, eps: float) -> np.ndarray:
    """Which rows of ``x`` and ``y`` are within ``eps``: a matrix product, and exact sums where rounding could decide."""
    sx, sy = np.einsum("ij,ij->i", x, x), np.einsum("ij,ij->i", y, y)
    gap = sx[:, None] + sy[None, :] - 2.0 * (x @ y.T) - eps * eps
    slack = 1e-9 * (1.0 + sx[:, None] + sy[None, :])
    near = gap < -slack
    i, j = np.nonzero(np.abs(gap) <= slack)
    near[i, j] = ordered_distance(x, y, i, j) <= eps
    return near


def _tiles(rows: np.ndarray) -> list[np.ndarray]:
    return [rows[at : at + TILE_ROWS] for at in range(0, len(rows), TILE_ROWS)]


def _comparisons(table: pa.Table, vectors: np.ndarray, eps: float):
    """``(left rows, right rows, near)`` for tiles of a group: its home rows with themselves, then with the halo rows."""
    halo = table.column("halo").to_numpy()
    home, visiting = _tiles(np.flatnonzero(~halo)), _tiles(np.flatnonzero(halo))
    grid = table.column("grid")[0].as_py()
    grids = table.column("grids").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    # Home rows meet in the first part only; the other parts hold them for further halo rows.
    first = table.column("part")[0].as_py() == 0
    for at, left in enumerate(home):
        for right in (home[at:] if first else []) + visiting:
            near = within(vectors[left], vectors[right], eps)
            for earlier in range(grid):
                near &= grids[left, earlier][:, None] != grids[right, earlier][None, :]
            yield left, right, near


def pairs_within(groups: DataFrame, eps: float) -> DataFrame:
    """All unordered pairs ``(a < b, distance)`` of representatives within ``eps`` that share a group."""

    read = reader(groups.sparkSession)

    def kernel(table: pa.Table) -> pa.Table:
        ids = table.column("rep").to_numpy()
        vectors = read(table)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for left, right, near in _comparisons(table, vectors, eps):
            i, j = np.nonzero(np.triu(near, 1) if left is right else near)
            a, b = ids[left[i]], ids[right[j]]
            found.append((np.minimum(a, b), np.maximum(a, b), ordered_distance(vectors[left], vectors[right], i, j)))
        return pa.table(dict(zip(("a", "b", "distance"), map(np.concatenate, zip(*found)))))

    return groups.groupBy(*GROUP_KEY).applyInArrow(kernel, PAIR_SCHEMA)


def neighbour_counts(groups: DataFrame, eps: float) -> DataFrame:
    """``(rep, neighbours)``: points within ``eps`` of each representative, itself and its copies included."""

    read = reader(groups.sparkSession)

    def kernel(table: pa.Table) -> pa.Table:
        weight = table.column("weight").to_numpy().astype(np.float64)
        total = np.zeros(len(weight))
        for left, right, near in _comparisons(table, read(table), eps):
            near = near.astype(np.float64)
            total[left] += near @ weight[right]
            if left is not right:
                total[right] += weight[left] @ near
        hit = total > 0
        return pa.table({"rep": table.column("rep").to_numpy()[hit], "w": total[hit].astype(np.int64)})

    counted = groups.groupBy(*GROUP_KEY).applyInArrow(kernel, "rep long, w long")
    return counted.groupBy("rep").agg(F.sum("w").alias("neighbours"))


def dense_balls(reps: DataFrame, eps: float, min_pts: int, dim: int, k: int = 4) -> DataFrame:
    """``(rep, ball)`` for vectors in balls of radius ``eps / 2`` that hold ``min_pts`` points; ``ball`` is the one in the middle.

    All vectors of such a ball are within ``eps`` of each other, so they are
    core points of one cluster, and no pairs need comparing to know that. Balls are
    looked for among the rows of one cell in one batch, ``MOST_BALLS`` times at most;
    what is not found here is found by comparing.
    """
    reps = with_vectors(reps)
    cell = F.xxhash64(_cell(_directions(reps, dim, min(k, dim)), eps))

    def balls(vectors: np.ndarray, weight: np.ndarray) -> np.ndarray:
        middle, left = np.full(len(weight), -1), np.arange(len(weight))
        for _ in range(MOST_BALLS):
            if weight[left].sum() < min_pts:
                break
            inside = np.sqrt(((vectors[left] - vectors[left[0]]) ** 2).sum(1)) <= eps / 2 * (1 - 1e-9)
            if weight[left[inside]].sum() >= min_pts:
                middle[left[inside]] = left[0]
                left = left[~inside]
            else:
                left = left[1:]
        return middle

    def run(batches):
        for batch in batches:
            vectors = batch.column("value").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            ids, weight, cells = (batch.column(c).to_numpy() for c in ("rep", "weight", "cell"))
            cuts = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(batch)]
            middle = np.concatenate([np.zeros(0, int)] + [np.where((m := balls(vectors[a:b], weight[a:b])) < 0, -1, m + a) for a, b in zip(cuts[:-1], cuts[1:]) if a < b])
            found = middle >= 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(ids[middle[found]])], ["rep", "ball"])

    # A second key lets the range borders cut through a dense cell.
    dealt = reps.select("rep", "value", "weight", cell.alias("cell")).repartitionByRange("cell", F.xxhash64("rep"))
    return dealt.sortWithinPartitions("cell").mapInArrow(run, "rep long, ball long")


def stars(near: np.ndarray, left: np.ndarray, right: np.ndarray):
    """Links ``(u, v)`` that connect what ``near`` connects, one for each id of a connected part."""
    us, vs = [], []
    todo_l, todo_r = near.any(axis=1), np.ones(len(right), bool)
    while todo_l.any():
        front = np.flatnonzero(todo_l)[:1]
        centre = left[front[0]]
        while len(front):
            todo_l[front] = False
            reached = near[front].any(axis=0) & todo_r
            todo_r &= ~reached
            us += [left[front], right[reached]]
            front = np.flatnonzero(near[:, reached].any(axis=1) & todo_l)
        vs.append(np.full(sum(map(len, us)) - sum(map(len, vs)), centre))
    return us, vs


def core_links(groups: DataFrame, eps: float) -> DataFrame:
    """Links from representatives to core ones, for groups with a column ``core``.

    ``border`` false: ``u`` and ``v`` are core and connected; together these
    links connect all core representatives that neighbour each other.
    ``border`` true: ``u`` is not core and has the core neighbour ``v``. Such a
    ``u`` has fewer neighbours than a core point needs, so these stay few.
    """

    read = reader(groups.sparkSession)

    def kernel(table: pa.Table) -> pa.Table:
        ids, core = table.column("rep").to_numpy(), table.column("core").to_numpy()
        us, vs, loose_us, loose_vs = ([np.zeros(0, np.int64)] for _ in range(4))
        for left, right, near in _comparisons(table, read(table), eps):
            cl, cr = core[left], core[right]
            u, v = stars(near[np.ix_(cl, cr)], ids[left[cl]], ids[right[cr]])
            us, vs = us + u, vs + v
            sides = [(left, right, near)] if left is right else [(left, right, near), (right, left, near.T)]
            for some, others, adjacent in sides:
                loose, dense = some[~core[some]], others[core[others]]
                i, j = np.nonzero(adjacent[np.ix_(~core[some], core[others])])
                loose_us.append(ids[loose[i]])
                loose_vs.append(ids[dense[j]])
        u, v = contract(np.concatenate(us), np.concatenate(vs))
        border = np.arange(len(u) + sum(map(len, loose_us))) >= len(u)
        return pa.table({"u": np.concatenate([u, *loose_us]), "v": np.concatenate([v, *loose_vs]), "border": border})

    return groups.groupBy(*GROUP_KEY).applyInArrow(kernel, "u long, v long, border boolean")


def listed_pairs(points: DataFrame, groups: DataFrame, eps: float) -> DataFrame:
    """Every ordered pair ``(src, dst, distance)`` of ``points (id, value)`` that ``groups`` of all single points show to be within ``eps``.

    Each point pairs with itself. The pairs come straight from the comparisons and are never moved. Copies of a vector with an
    infinite or undefined element are at distance 0 too, although no difference tells so.
    """
    found = pairs_within(groups, eps)
    ways = F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")), F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))
    both = found.select(F.inline(ways), "distance")
    itself = points.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("distance"))
    endless = points.where(~F.forall("value", lambda x: F.abs(x) < float("inf")))
    copies = endless.withColumnRenamed("id", "src").join(endless.withColumnRenamed("id", "dst"), "value").where("src != dst")
    return both.unionByName(itself).unionByName(copies.select("src", "dst", F.lit(0.0).alias("distance")))
