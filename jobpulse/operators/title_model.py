"""Profession classifier for titles that match no alias.

Keyword matching leaves many titles unclassified: word order differs from the
alias ("разработчик python"), a word is inflected or abbreviated, or two alias words
are split by other words. The classifier learns from the titles that keyword
matching does classify: every distinct normalised title matching exactly one
profession is a training example labelled with that profession. Each distinct
title counts once (weighting by rows would tilt the priors towards the most posted
professions and costs accuracy). Features are the title's words and adjacent word
pairs, hashed; the model is multinomial naive Bayes (Spark ML), fitted by one
distributed aggregation.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.operators.classify import classify, unmatched

# Tokens: runs of letters, digits and the characters that occur in technology names.
TOKEN_PATTERN = r"[\p{L}\p{N}+#]+"
# Hashed features; the model holds a number for each of them and each profession.
FEATURES = 1 << 14


def labelled_titles(vacancies: DataFrame, profession: DataFrame) -> DataFrame:
    """(lower_name, label, rows) for titles that match exactly one profession."""
    matched = classify(vacancies.where(F.col("profession").isNotNull()), profession)
    per_title = matched.groupBy("lower_name").agg(
        F.collect_set("profession_id").alias("_ids"), F.count(F.lit(1)).alias("_matches")
    )
    single = per_title.where(F.size("_ids") == 1)
    return single.select(
        "lower_name",
        F.col("_ids")[0].alias("label"),
        F.col("_matches").cast("double").alias("rows"),
    )


def unmatched_titles(vacancies: DataFrame, profession: DataFrame) -> DataFrame:
    """(lower_name, rows) for titles that match no profession."""
    rows = unmatched(vacancies.where(F.col("profession").isNotNull()), profession)
    return rows.groupBy("lower_name").agg(F.count(F.lit(1)).alias("rows"))


def fit(titles: DataFrame, smoothing: float = 0.1, weighted: bool = False):
    """Fit the classifier; profession ids are indexed as classes and mapped back."""
    labelled = titles.withColumn("_label_text", F.col("label").cast("string"))
    indexer = StringIndexer(inputCol="_label_text", outputCol="_class").fit(labelled)
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial", labelCol="_class")
    if weighted:
        nb = nb.setWeightCol("rows")
    stages = [
        RegexTokenizer(inputCol="lower_name", outputCol="_words", pattern=TOKEN_PATTERN, gaps=False),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="features", numFeatures=FEATURES),
        nb,
        IndexToString(inputCol="prediction", outputCol="_predicted", labels=indexer.labels),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(labelled))


def assign(model, titles: DataFrame) -> DataFrame:
    """(lower_name, profession_id, probability, rows) for each title."""
    scored = model.transform(titles)
    return scored.select(
        "lower_name",
        F.col("_predicted").cast("int").alias("profession_id"),
        F.array_max(vector_to_array(F.col("probability"))).alias("probability"),
        "rows",
    )


def classify_unmatched(vacancies: DataFrame, profession: DataFrame) -> DataFrame:
    train = labelled_titles(vacancies, profession).checkpoint()
    model = fit(train)
    return assign(model, unmatched_titles(vacancies, profession))
