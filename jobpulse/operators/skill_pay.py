"""What a skill adds to pay, with profession, city, experience and the other skills held equal."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.salary import home_salary
from jobpulse.functions.skills import canonical_skill
from jobpulse.operators.classify import classify, with_lower_name
from jobpulse.operators.joins import bounded_broadcast

#: Skills listed by fewer rows get no coefficient.
LEAST_ROWS = 30
ALL = 2**31 - 1


def paid_rows(vacancies: DataFrame, profession: DataFrame) -> DataFrame:
    """(job, skills, log_salary) for every row with a profession and a salary in roubles.

    job names the row's professions, city and experience; skills its distinct canonical skills.
    """
    rows = with_lower_name(vacancies).withColumn("salary", home_salary()).where("salary > 0 AND lower_name IS NOT NULL")
    # far fewer titles than rows
    titles = rows.select(F.col("lower_name").alias("profession")).distinct()
    matches = classify(titles, profession).groupBy("lower_name").agg(F.collect_set("profession_id").alias("ids"))
    job = F.concat(
        F.transform("ids", lambda i: F.concat(F.lit("profession "), i.cast("string"))),
        F.array(F.concat(F.lit("city "), F.col("city_id").cast("string")), F.concat(F.lit("experience "), "experience")),
    )
    names = F.array_distinct(F.transform(F.coalesce("skills", F.array().cast("array<string>")), canonical_skill))
    return rows.join(bounded_broadcast(matches), "lower_name").select(
        F.filter(job, lambda x: x.isNotNull()).alias("job"),
        F.filter(names, lambda x: x.isNotNull()).alias("skills"),
        F.log("salary").alias("log_salary"),
    )


def skill_pay(vacancies: DataFrame, profession: DataFrame, least_rows: int = LEAST_ROWS) -> DataFrame:
    """(skill, vacancies, pay_factor): 1.1 means that vacancies asking for the skill pay 10% more.

    A ridge regression of the logarithm of pay on everything at once, so that a skill isn't
    credited with the pay of the cities and professions that ask for it. It minimises the
    sum of squared errors plus the sum of squared coefficients.
    """
    spark = vacancies.sparkSession
    rows = paid_rows(vacancies, profession).checkpoint()
    skills = rows.select(F.explode("skills").alias("skill")).groupBy("skill").agg(F.count(F.lit(1)).alias("vacancies"))
    skills = skills.where(F.col("vacancies") >= least_rows)
    n, spread = rows.agg(F.count(F.lit(1)), F.stddev_pop("log_salary")).first()
    if skills.isEmpty():
        return skills.withColumn("pay_factor", F.lit(1.0))
    if not spread:  # all pay the same
        return skills.withColumn("pay_factor", F.lit(1.0))
    # Spark divides the errors by their number and the penalty by the label's deviation
    model = Pipeline(
        stages=[
            CountVectorizer(inputCol="job", outputCol="job_vector", vocabSize=ALL, binary=True),
            CountVectorizer(inputCol="skills", outputCol="skill_vector", vocabSize=ALL, minDF=least_rows, binary=True),
            VectorAssembler(inputCols=["skill_vector", "job_vector"], outputCol="features"),
            LinearRegression(labelCol="log_salary", regParam=spread / n, standardization=False, tol=1e-10, maxIter=1000),
        ]
    ).fit(rows)
    # as many as the model has coefficients
    learned = [(skill, float(c)) for skill, c in zip(model.stages[1].vocabulary, model.stages[3].coefficients)]
    factors = spark.createDataFrame(learned, "skill string, coefficient double")
    return skills.join(factors, "skill").select("skill", "vacancies", F.exp("coefficient").alias("pay_factor"))
