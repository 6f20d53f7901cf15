"""Clusters of titles that match no profession, to find names the dictionary lacks.

The distinct normalised titles without a match are turned into TF-IDF vectors of
their words (hashed), so that words shared by many unrelated titles (seniority,
work format, location) weigh little and the occupation word dominates. k-means with
cosine distance (Spark ML, distributed, restarted from several seeds with the
tightest fit kept) groups them; each cluster is labelled with
its most frequent word, counted over rows, and reports its total rows, which ranks
the candidates for new dictionary entries.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.operators.title_model import TOKEN_PATTERN, unmatched_titles

#: Hashed words: few enough for dense cluster centres.
FEATURES = 1 << 13

#: Clusters to form, whatever the number of titles.
CLUSTERS = 60


def title_words(title: F.Column) -> F.Column:
    """The words of a title, as for the classifier."""
    return F.regexp_extract_all(title, F.lit(TOKEN_PATTERN), F.lit(0))


def cluster_titles(titles: DataFrame, k: int = CLUSTERS, seeds: tuple = (11, 3, 29, 47)) -> DataFrame:
    """(cluster, label, cluster_rows, lower_name, rows) for titles with (lower_name, rows).

    A title without words, such as one of punctuation, counts as a word of its own.
    """
    found = title_words(F.col("lower_name"))
    words = titles.withColumn("_words", F.when(F.size(found) > 0, found).otherwise(F.array("lower_name"))).checkpoint()
    n = words.count()
    if n == 0:
        return words.select(
            F.lit(None).cast("int").alias("cluster"),
            F.lit(None).cast("string").alias("label"),
            F.lit(None).cast("bigint").alias("cluster_rows"),
            "lower_name",
            "rows",
        ).limit(0)
    clusters = min(k, n)
    vectors = (
        Pipeline(
            stages=[
                HashingTF(inputCol="_words", outputCol="_tf", numFeatures=FEATURES),
                IDF(inputCol="_tf", outputCol="features"),
            ]
        )
        .fit(words)
        .transform(words)
        .checkpoint()
    )
    # k-means finds a local optimum: fit from several seeds, keep the tightest fit
    best = None
    for seed in seeds:
        model = KMeans(k=clusters, seed=seed, distanceMeasure="cosine", maxIter=50).fit(vectors)
        if best is None or model.summary.trainingCost < best.summary.trainingCost:
            best = model
    assigned = best.transform(vectors).select(F.col("prediction").alias("cluster"), "lower_name", "rows", "_words")
    word_rows = (
        assigned.select("cluster", "rows", F.explode(F.array_distinct("_words")).alias("word"))
        .groupBy("cluster", "word")
        .agg(F.sum("rows").alias("_n"))
    )
    top = Window.partitionBy("cluster").orderBy(F.col("_n").desc(), F.col("word").asc())
    labels = word_rows.withColumn("_r", F.row_number().over(top)).where(F.col("_r") == 1).select(
        "cluster", F.col("word").alias("label")
    )
    totals = assigned.groupBy("cluster").agg(F.sum("rows").alias("cluster_rows"))
    return assigned.join(labels, "cluster").join(totals, "cluster").select(
        "cluster", "label", "cluster_rows", "lower_name", "rows"
    )


def title_clusters(vacancies: DataFrame, profession: DataFrame, k: int = CLUSTERS) -> DataFrame:
    return cluster_titles(unmatched_titles(vacancies, profession), k)
