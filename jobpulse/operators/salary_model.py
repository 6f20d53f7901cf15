"""A salary model: predicts a vacancy's rouble salary midpoint from its profession,
city, experience, schedule and skills.

Training rows are the latest scrape of each vacancy that matches a profession (the
smallest matching profession id when several match), paid in roubles with both
bounds. Salaries behave multiplicatively (a city or a level raises every
profession's pay by a similar factor), so the model is a ridge-regularised linear
regression (Spark ML, fitted on the executors) on the logarithm of the salary,
over one-hot profession, city, experience and schedule and a binary bag of
canonical skill names. The names are hashed, so every skill counts and no vocabulary
has to be gathered. With all features together below 4,096, Spark solves the regression
in one pass over the rows instead of many.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.salary import is_home_currency, midpoint
from jobpulse.functions.skills import canonical_skill
from jobpulse.operators import latest
from jobpulse.operators.classify import classify
from jobpulse.session import stored

SKILL_FEATURES = 1 << 11


def labelled_rows(vacancies: DataFrame, profession: DataFrame) -> DataFrame:
    """(vacancy_id, profession_id, city, experience, schedule, skill_names, label)."""
    current = latest.current_vacancies(vacancies).where(
        is_home_currency() & F.col("salary_from").isNotNull() & F.col("salary_to").isNotNull()
    )
    tagged = classify(current, profession)
    first = Window.partitionBy("vacancy_id").orderBy("profession_id")
    one = tagged.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1)
    names = F.array_distinct(
        F.filter(F.transform(F.coalesce("skills", F.array().cast("array<string>")), canonical_skill), lambda s: s.isNotNull())
    )
    return one.select(
        "vacancy_id",
        F.col("profession_id").cast("string").alias("profession"),
        F.coalesce(F.col("city_id").cast("string"), F.lit("none")).alias("city"),
        F.coalesce("experience", F.lit("none")).alias("experience_level"),
        F.coalesce("schedule", F.lit("none")).alias("work_schedule"),
        names.alias("skill_names"),
        midpoint().alias("label"),
        F.col("profession_id"),
        F.col("experience"),
    )


def fit(train: DataFrame, reg_param: float = 0.01, max_iter: int = 200):
    """Fit the feature pipeline and the regression on labelled rows."""
    cats = ["profession", "city", "experience_level", "work_schedule"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in cats]
    stages += [
        OneHotEncoder(
            inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep"
        ),
        HashingTF(inputCol="skill_names", outputCol="skill_vec", numFeatures=SKILL_FEATURES, binary=True),
        VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["skill_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_label", regParam=reg_param, maxIter=max_iter),
    ]
    data = train.where(F.col("label") > 0).withColumn("log_label", F.log(F.col("label")))
    return Pipeline(stages=stages).fit(data)


def predict(model, rows: DataFrame) -> DataFrame:
    """(vacancy_id, predicted_salary) for labelled or unlabelled rows."""
    return model.transform(rows).select("vacancy_id", F.exp("prediction").alias("predicted_salary"))


def is_test_row() -> F.Column:
    """The held-out rows: vacancy ids divisible by ten."""
    return F.pmod(F.col("vacancy_id"), F.lit(10)) == 0


def train_and_predict(vacancies: DataFrame, profession: DataFrame) -> DataFrame:
    rows = stored(labelled_rows(vacancies, profession), "salary-rows")
    model = fit(rows.where(~is_test_row()))
    return predict(model, rows.where(is_test_row()))
