"""DBSCAN and cluster reports against brute force (SQL and NumPy)."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from postlens.operators.vector_files import with_vectors
from postlens.plans import clustering as C
from postlens.plans import expected_sql as R
from postlens.plans.dump_topics import dump_topic_clusters
from postlens.session import checkpoint_root
from tests.oracle import assert_same, duck

CASES = [
    (C.points_from_vectors, R.POINTS_FROM_VECTORS_SQL),
    (C.eps_neighbors, R.EPS_NEIGHBORS_SQL),
    (C.k_distances, R.K_DISTANCES_SQL),
    (C.core_points, R.CORE_POINTS_SQL),
    (C.connected_components, R.CONNECTED_COMPONENTS_SQL),
    (C.dbscan_clusters, R.DBSCAN_SQL),
    (C.dbscan_first_two, R.DBSCAN_FIRST_TWO_SQL),
    (C.topic_clusters, R.DBSCAN_SQL),
    (C.cluster_join, R.CLUSTER_JOIN_SQL),
    (C.cluster_plot_points, R.CLUSTER_PLOT_POINTS_SQL),
    (C.cluster_summary, R.CLUSTER_SUMMARY_SQL),
    (C.distinct_components, R.DISTINCT_COMPONENTS_SQL),
    (C.assignment_preview, R.ASSIGNMENT_PREVIEW_SQL),
    (C.topic_emotion_mix, R.TOPIC_EMOTION_MIX_SQL),
    (C.cluster_examples, R.CLUSTER_EXAMPLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES[4:6], ids=["dbscan", "dbscan_first_two"])
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd, sql))


def _brute(points: np.ndarray, eps: float, min_pts: int):
    """Plain NumPy DBSCAN with the same tie rules."""
    n = len(points)
    d = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(-1))
    adj = d <= eps
    core = adj.sum(1) >= min_pts
    comp = np.full(n, -1)
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack, members = [i], []
            comp[i] = i
            while stack:
                j = stack.pop()
                members.append(j)
                for k in np.flatnonzero(adj[j] & core):
                    if comp[k] < 0:
                        comp[k] = i
                        stack.append(k)
            comp[members] = min(members)
    out = {}
    for i in range(n):
        if core[i]:
            out[i] = (int(comp[i]), "core")
        else:
            near = [comp[k] for k in np.flatnonzero(adj[i] & core)]
            out[i] = (int(min(near)), "border") if near else (None, "noise")
    return out


def test_approx_laws(spark, sf001):
    exact = {r.point: (r.component, r.role) for r in C.dbscan_clusters(spark, sf001).collect()}
    approx = {r.point: (r.component, r.role) for r in C.topic_clusters_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    exact_core = {p for p, (_, role) in exact.items() if role == "core"}
    approx_core = {p for p, (_, role) in approx.items() if role == "core"}
    assert approx_core <= exact_core
    assert len(approx_core) >= 0.9 * len(exact_core)
    by_comp = {}
    for p, (c, _) in approx.items():
        if c is not None:
            by_comp.setdefault(c, set()).add(exact[p][0])
    assert all(len(v) == 1 for v in by_comp.values())


def test_approx_pairs_are_true_and_recall(spark, sf001):
    exact = C.eps_neighbors(spark, sf001)
    approx = C.eps_neighbors_approx(spark, sf001)
    e = {(r.src, r.dst): r.distance for r in exact.collect()}
    a = {(r.src, r.dst): r.distance for r in approx.collect()}
    assert set(a) <= set(e)
    assert all(abs(a[k] - e[k]) < 1e-12 for k in a)
    assert all((k[1], k[0]) in a for k in a)
    distinct_true = {k for k in e if k[0] < k[1]}
    found = {k for k in a if k[0] < k[1]}
    assert len(found) >= 0.9 * len(distinct_true)
    again = {(r.src, r.dst) for r in C.eps_neighbors_approx(spark, sf001).collect()}
    assert again == set(a)


def test_no_cartesian_product_in_plan(spark, sf001):
    plan = C.eps_neighbors(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_components_match_union_find(spark, seed):
    from postlens.operators.components import connected_components

    rng = np.random.default_rng(seed)
    nodes = list(range(0, 600, 2))
    edges = [(int(a), int(b)) for a, b in rng.choice(nodes, size=(250, 2))]
    # A long chain in shuffled order, which needs many rounds of naive propagation.
    chain = list(range(1000, 1400))
    rng.shuffle(chain)
    edges += list(zip(chain[:-1], chain[1:]))
    nodes += chain
    nd = spark.createDataFrame([(n,) for n in nodes], "node long").repartition(5)
    ed = spark.createDataFrame(edges, "u long, v long").repartition(7)
    got = {r.node: r.component for r in connected_components(nd, ed, verify=True).collect()}
    assert got == _union_find(nodes, edges)


def test_basics(spark):
    import datetime as dt

    from postlens.functions.vectors import first_embedding, first_label
    from postlens.operators import basics as B

    # Made-up raw posts.
    raw = spark.createDataFrame(
        [(1, dt.datetime(2022, 5, 1, tzinfo=dt.timezone.utc), "hi", ("u",), "en"),
         (2, dt.datetime(2022, 5, 2, tzinfo=dt.timezone.utc), None, None, "es")],
        "id long, date timestamp, content string, user struct<username string>, lang string",
    )
    assert [r.tweet_id for r in B.post_project(B.lang_filter(raw)).collect()] == [1]
    assert B.slice_count(B.drop_null_text(B.post_project(raw))) == 1
    assert B.slice_count(B.date_eq_filter(B.post_project(raw), "2022-05-02")) == 1
    docs = B.document_assemble(B.post_project(raw)).select(first_label("document").alias("l"), first_embedding("document").alias("e"))
    assert [(r.l, r.e) for r in docs.orderBy("l").collect()] == [(None, None), ("hi", None)]
    vec = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0]), (3, None), (4, [1.0, None])], "i int, v array<float>")
    assert [r.id for r in B.vector_dim_filter(B.points_project(vec, "i", "v"), 2).collect()] == [1]


@pytest.mark.parametrize("search", ["exact_groups", "approx_groups"])
def test_groups_stay_bounded_in_a_dense_region(spark, search):
    from postlens.operators import neighbors as N

    pts = np.random.default_rng(3).normal(size=(3000, 6)) * 0.05
    reps = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(pts)], "rep long, value array<double>, weight long")
    groups = getattr(N, search)(reps, 1.0, 6, block_rows=200)
    sizes = groups.groupBy(*N.GROUP_KEY).agg(F.count_if("halo").alias("n_halo"), F.count_if(~F.col("halo")).alias("n_home"))
    largest = sizes.agg(F.max("n_halo"), F.max("n_home")).first()
    # Hashing spreads rows evenly but not exactly.
    assert max(largest) <= 1.4 * 200
    # All 4.5 million pairs are neighbours, but what is stored for them stays near the number of group rows.
    marked = groups.withColumn("core", F.lit(True))
    assert N.core_links(marked, 1.0).count() <= 2 * groups.count()
    assert N.neighbour_counts(groups, 1.0).where("neighbours = 3000").count() == 3000


def test_reports_read_saved_clusters(spark, sf001, scratch):
    C.topic_clusters(spark, sf001, out=f"{scratch}/topics.csv")
    assert_same(C.cluster_summary(spark, sf001, saved=f"{scratch}/topics.csv"), duck(sf001, R.CLUSTER_SUMMARY_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_points_join_saved_topics(spark, data_dir, folder):
    from postlens.operators.dedupe import latest_days
    from postlens.sources.tables import POSTS, read_table

    root = f"{data_dir}/{folder}"
    days = {r.tweet_id: str(r.post_date) for r in latest_days(read_table(spark, root, POSTS)).collect() if r.post_date}
    points = sorted((r.id, r.value) for r in C.points_from_vectors(spark, root).collect() if r.id in days)
    old = [(i, v) for i, v in points if days[i] < "2022-07-01"]
    new = [(i, v) for i, v in points if days[i] >= "2022-07-01"]
    values = np.array([v for _, v in old])
    plain = _brute(values, 1.0, 5)
    expected = {}
    for i, v in new:
        near = np.flatnonzero(np.sqrt(((values - np.array(v)) ** 2).sum(1)) <= 1.0)
        expected[i] = min((old[plain[j][0]][0] for j in near if plain[j][1] == "core"), default=None)
    assert {r.point: r.component for r in C.topic_assign_new(spark, root).collect()} == expected


def test_dump_topics_equal_clustering_each_dump_alone(spark, sf001, scratch):
    from postlens.plans.dump_topics import dump_topic_clusters

    got = {(r.dump_day, r.point): (r.component, r.role) for r in dump_topic_clusters(spark, sf001, out=scratch).collect()}
    vectors = {}
    for r in spark.read.parquet(f"{scratch}/vectors").collect():
        vectors.setdefault(r.dataset[-10:], []).append((r.tweet_id, r.embeddings))
    expected = {}
    for day, points in vectors.items():
        points.sort()
        for i, (first, role) in _brute(np.array([v for _, v in points]), 7.0, 5).items():
            expected[day, points[i][0]] = (None if first is None else points[first][0], role)
    assert {(str(day), point): v for (day, point), v in got.items()} == expected
    with pytest.raises(FileExistsError):
        dump_topic_clusters(spark, sf001, out=scratch)


def test_copies_are_found_without_moving_vectors(spark):
    """Distinct vectors come as places in files, and reading those gives each vector once, with its copies counted."""
    from postlens.operators import neighbors as N

    rows = [(5, [0.0, 1.5]), (3, [-0.0, 1.5]), (4, [0.1, 2.0]), (9, [float("nan"), 1.0]), (8, [float("nan"), 1.0])]
    reps, members = N.collapse_duplicates(spark.createDataFrame(rows, "id long, value array<double>"))
    assert set(reps.columns) == {"rep", "weight", "file", "row"}
    found = {r.rep: (r.weight, r.value[1]) for r in N.with_vectors(reps).collect()}
    assert found == {3: (2, 1.5), 4: (1, 2.0), 8: (2, 1.0)}
    assert sorted(map(tuple, members.select("id", "rep").collect())) == [(3, 3), (4, 4), (5, 3), (8, 8), (9, 8)]


def test_what_is_stored_grows_with_the_vectors_not_with_their_pairs(spark):
    """In a region where all are neighbours, tables hold a few short rows for each vector, however many blocks it is cut into."""
    from postlens.operators import neighbors as N
    from postlens.operators.blocks import density, in_blocks, links_between

    points = [(i, p.tolist()) for i, p in enumerate(np.random.default_rng(5).normal(size=(1500, 6)) * 0.05)]
    reps, _ = N.collapse_duplicates(spark.createDataFrame(points, "id long, value array<double>"))
    blocks = in_blocks(reps, 100)
    n = len(blocks.names)
    assert 15 <= n <= 150
    for min_pts, cores in ((5, 1500), (1501, 0)):
        found = density(spark, blocks, 1.0, min_pts)
        assert found.count() == 1500 and found.where("core").count() == cores
        assert found.agg(F.max(F.size("near"))).first()[0] < min_pts
        marks = np.array([r.marks for r in found.groupBy("at").agg(F.min("marks").alias("marks")).orderBy("at").collect()])
        assert links_between(spark, blocks, marks, 1.0).count() == (n * (n - 1) // 2 if cores else 0)


@pytest.mark.parametrize("job", [C.cluster_join, C.topic_assign_new, dump_topic_clusters], ids=lambda job: job.__name__)
def test_no_vectors_are_left_behind(spark, tiny, job):
    def held() -> set[Path]:
        return {p for p in Path(checkpoint_root(spark).removeprefix("file:")).glob("postlens/vectors*/**/*") if p.is_file()}

    before = held()
    assert job(spark, tiny).count() > 0
    assert held() == before
