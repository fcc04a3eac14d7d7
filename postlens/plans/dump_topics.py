"""Topics of each daily dump: encode its posts, export the vectors, cluster each export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.dates import cluster_set_name, dataset_names
from postlens.functions.fields import dump_day, parse_tweet_id
from postlens.operators.dbscan import stored_dbscan
from postlens.operators.neighbors import stored_points
from postlens.operators.neural import NeuralTextModel
from postlens.operators.vector_files import passing_folder
from postlens.schemas import CLUSTERS
from postlens.session import cut_lineage, new_work_dir
from postlens.sources.tables import DUMP_ROWS, ENCODER_TOKENS, NEURAL_LAYERS, embeddings_scan, read_table

MODEL = "neural512"
DIM = 512
EPSILON = 7.0
MIN_PTS = 5
#: A dump's posts are encoded by up to so many tasks.
DUMP_TASKS = 8


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target))


def export_dump_vectors(spark: SparkSession, root: str, out: str, dumps: list[str] | None = None) -> None:
    """Write the neural vectors of the named dumps (all by default) as ``<out>/dataset=<model>_embeddings_<day>``.

    A dump's posts are its rows with text and a valid id, one per id (smallest text).
    """
    rows = read_table(spark, root, DUMP_ROWS).where(dump_day("dump_name").isNotNull() & F.col("text").isNotNull())
    if dumps is not None:
        rows = rows.where(F.col("dump_name").isin(dumps))
    model = NeuralTextModel.from_tables(read_table(spark, root, ENCODER_TOKENS), read_table(spark, root, NEURAL_LAYERS))
    posts = rows.select(dump_day("dump_name").alias("day"), parse_tweet_id("tweet_id").alias("tweet_id"), "text")
    one = posts.where(F.col("tweet_id").isNotNull()).groupBy("day", "tweet_id").agg(F.min("text").alias("text"))
    # Texts are dealt out, not their vectors, which take far more space.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = one.repartition(tasks, "day", F.pmod(F.xxhash64("tweet_id"), F.lit(DUMP_TASKS)))
    vectors = dealt.select(
        "tweet_id", model.sentence_vector("text").alias("embeddings"), dataset_names(F.col("day"), MODEL)["vectors"].alias("dataset")
    )
    vectors.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("dataset").parquet(out)


def dump_topic_clusters(
    spark: SparkSession, root: str, out: str | None = None, dumps: list[str] | None = None,
    epsilon: float = EPSILON, min_pts: int = MIN_PTS,
) -> DataFrame:
    """Cluster each dump's posts on their own: ``(dump_day, point, component, role)``.

    Assignments are written as header-less CSV under
    ``<out>/clusters/dataset=<model>_clusters_<day>``; the job fails if one of
    them exists. All dumps are clustered in one run: an extra vector element
    holds them farther apart than ``epsilon`` and adds nothing within a dump.
    """
    out = out or new_work_dir(spark, "dump_topics")
    export_dump_vectors(spark, root, f"{out}/vectors", dumps)
    stored = embeddings_scan(spark, f"{out}/vectors").withColumn("day", F.to_date(F.substring("dataset", -10, 10)))
    if dumps is not None:
        stored = stored.where(F.concat(F.lit("tweet_dump_"), F.col("day").cast("string"), F.lit(".csv")).isin(dumps))
    # One row per day, a list that grows with the calendar only.
    days = [r.day for r in stored.select("day").distinct().orderBy("day").collect()]
    for day in days:
        if _exists(spark, f"{out}/clusters/dataset={cluster_set_name(MODEL, day)}"):
            raise FileExistsError(f"the clusters of {day} exist in {out}")

    apart = F.datediff("day", F.lit(days[0] if days else None).cast("date")) * F.lit(2.0 * epsilon)
    with passing_folder(spark) as folder:
        points = stored_points(stored.select("day", "tweet_id", F.concat("embeddings", F.array(apart)).alias("value")), folder)
        # Numbers in the order of (day, id): a post can be in several dumps, and the smallest core point names a cluster.
        numbered = cut_lineage(points.orderBy("day", "tweet_id").withColumn("id", F.monotonically_increasing_id()))
        found = stored_dbscan(numbered, folder, epsilon, min_pts, DIM + 1).points()

    names = numbered.select(F.col("id").alias("component"), F.col("tweet_id").alias("first"))
    named = found.join(names, "component", "left").join(numbered.select(F.col("id").alias("point"), "day", "tweet_id"), "point")
    dataset = dataset_names(F.col("day"), MODEL)["clusters"]
    rows = named.select(F.col("tweet_id").alias("point"), F.col("first").alias("component"), "role", dataset.alias("dataset"))
    rows.hint("rebalance", F.col("dataset")).write.mode("append").partitionBy("dataset").csv(f"{out}/clusters")
    back = spark.read.schema(T.StructType([*CLUSTERS.fields, T.StructField("dataset", T.StringType())])).csv(f"{out}/clusters")
    back = back.withColumn("dump_day", F.to_date(F.substring("dataset", -10, 10)))
    return back.where(F.col("dump_day").isin(days)).select("dump_day", "point", "component", "role")
