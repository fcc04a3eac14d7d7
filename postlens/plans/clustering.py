"""Topic clustering of post vectors with DBSCAN, and reports over the clusters.

Each report clusters the vectors of the data folder, or reads the assignments
that ``topic_clusters`` wrote to ``saved``.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.dates import as_date, cluster_set_name, vector_set_name
from postlens.functions.vectors import vector_xy
from postlens.operators.blocks import lowest_near
from postlens.operators.cluster_tree import cluster_tree
from postlens.operators.dbscan import DbscanResult, dbscan, stored_dbscan
from postlens.operators.dedupe import current_labels, latest_days, latest_posts
from postlens.operators.neighbors import (
    TILE_ROWS,
    approx_groups,
    collapse_duplicates,
    exact_groups,
    listed_pairs,
    neighbour_counts,
    pairs_within,
    smallest_of_each,
    stored_points,
)
from postlens.operators.pivots import k_nearest_distance
from postlens.operators.vector_files import passing_folder
from postlens.schemas import CLUSTERS, EMOTIONS
from postlens.session import cut_lineage, new_work_dir
from postlens.sources.sinks import clusters_csv_sink
from postlens.sources.tables import POST_VECTORS, POSTS, SENTIMENT, read_table

# Settings for the 256-element topic vectors.
DIM = 256
TOPIC_EPSILON = 1.0
TOPIC_MIN_PTS = 5
# Settings for the plane of the first two elements.
PLANE_EPSILON = 0.03
PLANE_MIN_PTS = 5


def points_from_vectors(spark: SparkSession, root: str, dim: int = DIM) -> DataFrame:
    """Stored vectors as typed points ``(id, value array<double>)``.

    Keeps non-null vectors of exactly ``dim`` non-null elements; an id with
    several different vectors keeps the smallest in element order.
    """
    return vector_points(read_table(spark, root, POST_VECTORS), dim)


def _well_formed(vectors: DataFrame, dim: int) -> DataFrame:
    return vectors.where(
        F.col("embeddings").isNotNull()
        & (F.size("embeddings") == F.lit(dim))
        & F.forall("embeddings", lambda x: x.isNotNull())
    )


def vector_points(vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """The points of a table of vectors ``(tweet_id, embeddings)``."""
    one = _well_formed(vectors, dim).groupBy("tweet_id").agg(F.min("embeddings").alias("embeddings"))
    return one.select(F.col("tweet_id").alias("id"), F.col("embeddings").cast("array<double>").alias("value"))


def _stored_vector_points(spark: SparkSession, root: str, folder: str, dim: int = DIM) -> DataFrame:
    """The points of :func:`points_from_vectors` with their vectors in files of ``folder``: written once and never moved."""
    rows = _well_formed(read_table(spark, root, POST_VECTORS), dim)
    value = F.col("embeddings").cast("array<double>").alias("value")
    return smallest_of_each(stored_points(rows.select(F.col("tweet_id").alias("id"), value), folder), folder)


def _topic_dbscan(spark: SparkSession, root: str, epsilon: float, min_pts: int, approximate: bool = False) -> DbscanResult:
    with passing_folder(spark) as folder:
        return stored_dbscan(_stored_vector_points(spark, root, folder), folder, epsilon, min_pts, DIM, approximate)


def eps_neighbors(spark: SparkSession, root: str, epsilon: float = TOPIC_EPSILON) -> DataFrame:
    """Every ordered pair of points within ``epsilon``, self pairs included."""
    points = cut_lineage(points_from_vectors(spark, root))
    return listed_pairs(points, exact_groups(points.withColumnRenamed("id", "rep"), epsilon, DIM, block_rows=TILE_ROWS), epsilon)


def eps_neighbors_approx(spark: SparkSession, root: str, epsilon: float = TOPIC_EPSILON) -> DataFrame:
    """Neighbour pairs from randomly shifted grids: exact distances, a few pairs missed."""
    points = cut_lineage(points_from_vectors(spark, root))
    return listed_pairs(points, approx_groups(points.withColumnRenamed("id", "rep"), epsilon, DIM, block_rows=TILE_ROWS), epsilon)


def core_points(spark: SparkSession, root: str, epsilon: float = TOPIC_EPSILON, min_pts: int = TOPIC_MIN_PTS) -> DataFrame:
    """Points with at least ``min_pts`` neighbours (themselves included)."""
    reps, members = collapse_duplicates(points_from_vectors(spark, root))
    counts = neighbour_counts(exact_groups(reps, epsilon, DIM), epsilon)
    core = counts.where(F.col("neighbours") >= F.lit(min_pts))
    return members.join(core, "rep").select("id", "neighbours")


def k_distances(spark: SparkSession, root: str, k: int = TOPIC_MIN_PTS) -> DataFrame:
    """Each point's distance to its ``k``-th nearest point, itself included: the curve from which epsilon is chosen.

    A point is a core point for ``min_pts = k`` exactly if this is at most
    epsilon. Null if there are fewer than ``k`` points.
    """
    reps, members = collapse_duplicates(points_from_vectors(spark, root))
    found = k_nearest_distance(reps, k)
    return members.join(found, "rep", "left").select("id", "k_distance")


def topic_tree(spark: SparkSession, root: str, min_pts: int = TOPIC_MIN_PTS, out: str | None = None) -> DataFrame:
    """The topics for every epsilon at once, saved as a table in ``out``.

    One row per point, see :func:`postlens.operators.cluster_tree.cluster_tree`;
    :func:`postlens.operators.cluster_tree.clusters_at` reads the topics of one epsilon from it.
    """
    out = out or new_work_dir(spark, "topic-tree")
    tree = cluster_tree(points_from_vectors(spark, root), min_pts)
    tree.write.parquet(out)
    return spark.read.schema(tree.schema).parquet(out)


def connected_components(spark: SparkSession, root: str, epsilon: float = TOPIC_EPSILON, min_pts: int = TOPIC_MIN_PTS) -> DataFrame:
    """Core points with the smallest id of their linked group."""
    r = _topic_dbscan(spark, root, epsilon, min_pts)
    return r.points().where(F.col("role") == F.lit("core")).select(F.col("point").alias("id"), "component")


def dbscan_clusters(spark: SparkSession, root: str, epsilon: float = TOPIC_EPSILON, min_pts: int = TOPIC_MIN_PTS) -> DataFrame:
    """DBSCAN over the topic vectors: ``(point, component, role)`` for every point."""
    return _topic_dbscan(spark, root, epsilon, min_pts).points()


def dbscan_first_two(spark: SparkSession, root: str, epsilon: float = PLANE_EPSILON, min_pts: int = PLANE_MIN_PTS) -> DataFrame:
    """DBSCAN over the plotted plane: the first two elements of each vector."""
    pts = points_from_vectors(spark, root).select("id", F.slice("value", 1, 2).alias("value"))
    return dbscan(pts, epsilon, min_pts, 2).points()


def saved_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Assignments written by :func:`topic_clusters`: ``(point, component, role)``."""
    return spark.read.schema(CLUSTERS).option("header", "false").csv(path)


def _clusters(spark: SparkSession, root: str, saved: str | None) -> DataFrame:
    return saved_clusters(spark, saved) if saved else dbscan_clusters(spark, root)


def _write_assignments(df: DataFrame, out: str) -> DataFrame:
    clusters_csv_sink(df, out)
    return saved_clusters(df.sparkSession, out)


def topic_clusters(spark: SparkSession, root: str, out: str | None = None, epsilon: float = TOPIC_EPSILON,
                   min_pts: int = TOPIC_MIN_PTS) -> DataFrame:
    """Cluster the exported vectors and write the assignments as header-less CSV.

    Fails if the output already exists. Returns the assignments read back.
    """
    out = out or f"{new_work_dir(spark, 'clusters')}/post_vectors_clusters.csv"
    return _write_assignments(_topic_dbscan(spark, root, epsilon, min_pts).points(), out)


def export_clusters(spark: SparkSession, exports: str, day, out: str, model: str, epsilon: float = TOPIC_EPSILON,
                    min_pts: int = TOPIC_MIN_PTS) -> DataFrame:
    """Cluster the vectors that :func:`postlens.plans.vectors.embedding_export` wrote for one dump.

    The vectors are found under ``exports`` and the assignments written under ``out`` by the dump's day and the model.
    Fails if the output already exists.
    """
    vectors = spark.read.schema("tweet_id long, embeddings array<double>").parquet(f"{exports}/{vector_set_name(model, as_date(day))}")
    return _write_assignments(dbscan(vector_points(vectors), epsilon, min_pts, DIM).points(), f"{out}/{cluster_set_name(model, as_date(day))}")


def topic_clusters_approx(spark: SparkSession, root: str, out: str | None = None, epsilon: float = TOPIC_EPSILON,
                          min_pts: int = TOPIC_MIN_PTS) -> DataFrame:
    """Topic clustering over approximate neighbour pairs, for inputs too large for exact pairs."""
    out = out or f"{new_work_dir(spark, 'clusters')}/post_vectors_clusters_approx.csv"
    return _write_assignments(_topic_dbscan(spark, root, epsilon, min_pts, approximate=True).points(), out)


def cluster_join(spark: SparkSession, root: str, saved: str | None = None) -> DataFrame:
    """Each point's vector with its cluster; unclustered points keep nulls."""
    points = points_from_vectors(spark, root)
    clusters = _clusters(spark, root, saved)
    return points.join(clusters, points["id"] == clusters["point"], "left").select("id", "value", "component", "role")


def cluster_plot_points(spark: SparkSession, root: str, saved: str | None = None) -> DataFrame:
    """Plot coordinates (elements 0 and 1) and cluster of each point."""
    points = points_from_vectors(spark, root)
    clusters = _clusters(spark, root, saved)
    x, y = vector_xy("value")
    return points.join(clusters, points["id"] == clusters["point"], "left").select(
        "id", x.alias("x_coord"), y.alias("y_coord"), "component"
    )


def cluster_summary(spark: SparkSession, root: str, saved: str | None = None) -> DataFrame:
    """Size, core count and centroid of each cluster; noise is left out."""
    points = points_from_vectors(spark, root)
    clusters = _clusters(spark, root, saved).where(F.col("component").isNotNull())
    joined = clusters.join(points, clusters["point"] == points["id"])
    agg = joined.groupBy("component").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("role") == F.lit("core")).alias("cores"),
        Summarizer.mean(array_to_vector("value")).alias("mean"),
    )
    return agg.select(
        "component",
        F.col("size").cast("long"),
        F.col("cores").cast("long"),
        vector_to_array("mean").alias("centroid"),
    )


def distinct_components(spark: SparkSession, root: str, saved: str | None = None) -> DataFrame:
    """The cluster ids found."""
    return _clusters(spark, root, saved).where(F.col("component").isNotNull()).select("component").distinct()


def assignment_preview(spark: SparkSession, root: str, n: int = 10, saved: str | None = None) -> DataFrame:
    """The ``n`` assignments with the smallest point ids."""
    return _clusters(spark, root, saved).orderBy("point").limit(n)


def topic_emotion_mix(spark: SparkSession, root: str, saved: str | None = None) -> DataFrame:
    """How each cluster's labelled points split across emotions (zeros kept)."""
    clusters = _clusters(spark, root, saved).where(F.col("component").isNotNull())
    labels = current_labels(read_table(spark, root, SENTIMENT)).where(F.col("emotion").isNotNull())
    joined = clusters.join(labels, clusters["point"] == labels["tweet_id"])
    wide = joined.groupBy("component").agg(
        *[F.count_if(F.col("emotion") == F.lit(e)).alias(e) for e in EMOTIONS], F.count("*").alias("_total")
    )
    entries = [F.struct(F.lit(e).alias("emotion"), F.col(e).cast("long").alias("posts")) for e in EMOTIONS]
    return wide.select("component", "_total", F.inline(F.array(*entries))).select(
        "component", "emotion", "posts", (F.col("posts") / F.col("_total")).alias("share")
    )


def cluster_examples(spark: SparkSession, root: str, per_cluster: int = 5, saved: str | None = None) -> DataFrame:
    """Up to ``per_cluster`` example texts per cluster: its members with text and the smallest ids.

    The per-cluster limit is applied partially before the shuffle, so a big
    cluster never lands whole in one task.
    """
    clusters = _clusters(spark, root, saved).where(F.col("component").isNotNull())
    texts = latest_posts(read_table(spark, root, POSTS)).where(F.col("content").isNotNull()).select("tweet_id", "content")
    joined = clusters.join(texts, clusters["point"] == texts["tweet_id"]).select("component", "tweet_id", "content")
    w = Window.partitionBy("component").orderBy("tweet_id")
    return joined.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_cluster).drop("_r")


def topic_assign_new(spark: SparkSession, root: str, first_new: str = "2022-07-01", saved: str | None = None) -> DataFrame:
    """Place the posts from ``first_new`` on into the topics of the posts before that day.

    The older posts are clustered once and their clusters saved (or read from
    ``saved``). A new post joins the smallest cluster with a core point within
    epsilon, or none; it never changes a cluster.
    """
    days = latest_days(read_table(spark, root, POSTS)).where(F.col("post_date").isNotNull())
    is_new = F.col("post_date") >= F.lit(as_date(first_new))
    with passing_folder(spark) as folder:
        points = _stored_vector_points(spark, root, folder)
        dated = cut_lineage(points.join(days.select(F.col("tweet_id").alias("id"), is_new.alias("is_new")), "id"))
        old, new = (dated.where(own).drop("is_new") for own in ("not is_new", "is_new"))
        if saved:
            clusters = saved_clusters(spark, saved)
        else:
            path = f"{new_work_dir(spark, 'clusters')}/before_{first_new}.csv"
            clusters = _write_assignments(stored_dbscan(old, folder, TOPIC_EPSILON, TOPIC_MIN_PTS, DIM).points(), path)
        core = clusters.where(F.col("role") == "core").select(F.col("point").alias("id"), "component")
        known, copies = collapse_duplicates(old.join(core, "id", "left_semi"))
        placed = known.drop("weight").join(copies.join(core, "id").groupBy("rep").agg(F.min("component").alias("component")), "rep")
        reps, members = collapse_duplicates(new)
        both = cut_lineage(placed.unionByName(reps.select("rep", F.lit(None).cast("long").alias("component"), "file", "row")))
        found = lowest_near(both, TOPIC_EPSILON, folder=folder)
    return members.join(found, "rep", "left").select(F.col("id").alias("point"), "component")
