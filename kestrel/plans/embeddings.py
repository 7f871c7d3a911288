"""Embedding jobs: exact and approximate cosine neighbours, kNN label accuracy, clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.vectors import exact_neighbors, ivf_neighbors, unit_vectors


def embedding_nearest_neighbors(embeddings: DataFrame, k: int = 5) -> DataFrame:
    """Exact ``k`` most cosine-similar other vectors of every vector, ties by smaller id."""
    return exact_neighbors(unit_vectors(embeddings), k)


def approx_similar_vectors(embeddings: DataFrame, k: int = 5, n_cells: int = 16, n_probe: int = 12) -> DataFrame:
    """Approximate neighbours through an inverted-file index (exact similarities returned)."""
    return ivf_neighbors(unit_vectors(embeddings), k, n_cells=n_cells, n_probe=n_probe)


def embedding_knn_accuracy(embeddings: DataFrame, k: int = 5) -> DataFrame:
    """Leave-one-out accuracy of a k-nearest-neighbour majority vote, per true label.

    A tie in votes goes to the label whose best-ranked neighbour comes first. Vectors without
    neighbours (zero norm) count as wrong.
    """
    nn = embedding_nearest_neighbors(embeddings, k)
    labels = embeddings.select(F.col("vec_id").alias("neighbor_id"), F.col("label").alias("nl"))
    votes = nn.join(labels, "neighbor_id").groupBy("vec_id", "nl").agg(
        F.count(F.lit(1)).alias("votes"), F.min("rnk").alias("best")
    )
    w = Window.partitionBy("vec_id").orderBy(F.col("votes").desc(), F.col("best").asc())
    pred = votes.withColumn("_p", F.row_number().over(w)).filter(F.col("_p") == 1).select(
        "vec_id", F.col("nl").alias("predicted")
    )
    j = embeddings.select("vec_id", "label").join(pred, "vec_id", "left")
    correct = F.coalesce(F.col("predicted") == F.col("label"), F.lit(False))
    return j.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_vectors"),
        F.count(F.when(correct, 1)).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_vectors"))


def embedding_clusters(embeddings: DataFrame, k: int = 10, seed: int = 1) -> DataFrame:
    """Spherical k-means (Spark ML on unit vectors) and the label mix of every cluster.

    One row per cluster and label: vectors of that label in the cluster, the cluster size, the
    label's share of the cluster and whether it is the cluster's majority label.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    units = unit_vectors(embeddings).join(embeddings.select("vec_id", "label"), "vec_id")
    feats = units.withColumn("features", array_to_vector("v"))
    if feats.isEmpty():
        return units.sparkSession.createDataFrame(
            [], "cluster INT, label INT, n_vectors BIGINT, cluster_size BIGINT, share_of_cluster DOUBLE, "
            "is_majority BOOLEAN"
        )
    model = KMeans(k=k, seed=seed, maxIter=30, featuresCol="features", predictionCol="cluster").fit(feats)
    assigned = model.transform(feats).select("vec_id", "label", F.col("cluster").cast("int"))
    mix = assigned.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n_vectors"))
    size = F.sum("n_vectors").over(Window.partitionBy("cluster"))
    top = F.max("n_vectors").over(Window.partitionBy("cluster"))
    return mix.select(
        "cluster",
        "label",
        "n_vectors",
        size.alias("cluster_size"),
        (F.col("n_vectors") / size).alias("share_of_cluster"),
        (F.col("n_vectors") == top).alias("is_majority"),
    )
