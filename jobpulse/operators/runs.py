"""Runs of days: jobs posted again and again, and days that a scrape left empty.

Both first reduce the rows to the distinct days of a key, so the windows sort at most one
row per key and calendar day, however many rows the key has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.titles import normalize_title
from jobpulse.operators.classify import classify

GAP_DAYS = 7
#: The city that the daily scrape covers.
SCRAPED_CITY = 1


def duplicate_postings(vacancies: DataFrame, vacancy_employers: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Jobs that an employer posted under several vacancy ids.

    Rows of one employer, city and normalised title belong together as long as no more
    than gap_days lie between neighbouring publication days. Each run with at least two
    distinct ids gives a row: employer_id, city_id, title, first_dt, last_dt, postings,
    vacancy_ids. Rows without an id, city, title or known employer are left out. Copies
    and repeated scrapes of one id are no second posting.
    """
    rows = vacancies.select("vacancy_id", "city_id", normalize_title(F.col("profession")).alias("title"), "dt")
    rows = rows.where(F.col("vacancy_id").isNotNull() & F.col("city_id").isNotNull() & F.col("title").isNotNull())
    employers = vacancy_employers.where(F.col("employer_id").isNotNull()).select("vacancy_id", "employer_id")
    job = ["employer_id", "city_id", "title"]
    days = rows.join(employers, "vacancy_id").groupBy(*job, "dt").agg(F.collect_set("vacancy_id").alias("ids"))
    in_order = Window.partitionBy(*job).orderBy("dt")
    starts = F.coalesce(F.datediff("dt", F.lag("dt").over(in_order)) > gap_days, F.lit(True))
    return (
        days.withColumn("starts", starts.cast("int"))
        .withColumn("run", F.sum("starts").over(in_order))
        .groupBy(*job, "run")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("vacancy_ids"),
        )
        .withColumn("postings", F.size("vacancy_ids").cast("bigint"))
        .where(F.col("postings") >= 2)
        .select(*job, "first_dt", "last_dt", "postings", "vacancy_ids")
    )


def scrape_gaps(vacancies: DataFrame, profession: DataFrame, city_id: int = SCRAPED_CITY) -> DataFrame:
    """Unbroken runs of days without a vacancy of a profession in the scraped city.

    The span checked is that of all publication days in `vacancies`. A gap lies between
    two neighbouring days with a vacancy; the days just outside the span count as such,
    so that a profession never found has one gap over the whole span.
    """
    first, last = vacancies.agg(F.min("dt"), F.max("dt")).first()
    edges = profession.select("profession_id").withColumn(
        "dt", F.explode(F.array(F.date_sub(F.lit(first).cast("date"), 1), F.date_add(F.lit(last).cast("date"), 1)))
    )
    listed = vacancies.where(F.col("city_id") == city_id).select("profession", "dt").distinct()
    found = classify(listed, profession).select("profession_id", "dt").union(edges).where(F.col("dt").isNotNull()).distinct()
    following = F.lead("dt").over(Window.partitionBy("profession_id").orderBy("dt"))
    return (
        found.withColumn("days", F.datediff(following, "dt") - 1)
        .where(F.col("days") > 0)
        .select("profession_id", F.date_add("dt", 1).alias("first_day"), F.date_add("dt", F.col("days")).alias("last_day"), "days")
    )


def open_vacancies(vacancies: DataFrame, profession: DataFrame) -> DataFrame:
    """Open, newly opened and closing vacancies per profession and day.

    A vacancy is open from its first publication day to the day of its last scrape. Only
    the days on which something opens or closes are counted and summed up; the number
    after such a day holds until the next one.
    """
    rows = vacancies.where(F.col("vacancy_id").isNotNull()).select("vacancy_id", "profession", "dt", "loaded_at")
    spans = (
        classify(rows, profession)
        .groupBy("vacancy_id", "profession_id")
        .agg(F.min("dt").alias("first"), F.greatest(F.min("dt"), F.to_date(F.max("loaded_at"))).alias("last"))
    )
    ends = F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("last").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    changes = (
        spans.select("profession_id", F.inline(ends))
        .groupBy("profession_id", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    in_order = Window.partitionBy("profession_id").orderBy("day")
    left = F.sum(F.col("opened") - F.col("closed")).over(in_order)
    quiet = F.datediff(F.lead("day").over(in_order), "day") - 1
    rest = F.when((F.col("left") > 0) & (F.col("quiet") > 0), F.sequence(F.lit(1), F.col("quiet")))
    days = changes.withColumn("left", left).withColumn("quiet", quiet).withColumn(
        "later", F.explode(F.concat(F.array(F.lit(0)), F.coalesce(rest, F.array().cast("array<int>"))))
    )
    changed = F.col("later") == 0
    return days.select(
        "profession_id",
        F.date_add("day", F.col("later")).alias("day"),
        F.when(changed, F.col("left") + F.col("closed")).otherwise(F.col("left")).alias("open"),
        F.when(changed, F.col("opened")).otherwise(F.lit(0)).cast("bigint").alias("opened"),
        F.when(changed, F.col("closed")).otherwise(F.lit(0)).cast("bigint").alias("closed"),
    )
