"""Further reports over classified vacancies: series, rollups, skills, salaries, quality."""

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobpulse.functions.dates import as_date, next_monday, week_start
from jobpulse.functions.salary import home_salary, is_home_currency, midpoint, round2
from jobpulse.functions.skills import canonical_skill
from jobpulse.operators import breakdowns, currency, latest, periods, quality, quantiles
from jobpulse.operators import skills as skill_ops
from jobpulse.operators.classify import classify, unmatched, with_lower_name
from jobpulse.operators.joins import bounded_broadcast
from jobpulse.operators.periods import DEFAULT_AS_OF, SERIES_FIRST_MONDAY, SERIES_LAST_MONDAY
from jobpulse.schemas import EXPERIENCE_LEVELS
from jobpulse.sources.tables import inputs


def _classified(spark: SparkSession, root: str) -> DataFrame:
    t = inputs(spark, root)
    return classify(t.vacancies, t.profession)


# --- metrics over other periods ------------------------------------------------------


def weekly_series_report(
    vacancies: DataFrame, profession: DataFrame, first=SERIES_FIRST_MONDAY, last=SERIES_LAST_MONDAY
) -> DataFrame:
    return breakdowns.metrics(classify(periods.series_period(vacancies, first, last), profession))


def weekly_series(spark: SparkSession, root: str, first=SERIES_FIRST_MONDAY, last=SERIES_LAST_MONDAY) -> DataFrame:
    """The weekly metrics report for every Monday from `first` to `last`, in one job."""
    t = inputs(spark, root)
    return weekly_series_report(t.vacancies, t.profession, first, last)


def weekly_metrics_as_loaded(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The weekly metrics as a run at 00:00 of as_of saw them: only rows already written."""
    t = inputs(spark, root)
    v = periods.loaded_before(t.vacancies, as_of)
    return breakdowns.metrics(classify(periods.weekly_period(v, as_of), t.profession))


def monthly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metrics report per calendar month of publication."""
    t = inputs(spark, root)
    return breakdowns.metrics(classify(periods.monthly_period(t.vacancies), t.profession))


def metrics_week_over_week(
    spark: SparkSession, root: str, first=SERIES_FIRST_MONDAY, last=SERIES_LAST_MONDAY
) -> DataFrame:
    """Change of vacancy count and average salary against the same city and
    profession one week earlier, for every row of the weekly series."""
    s = weekly_series(spark, root, first, last).select("city_id", "profession_id", "dt", "cnt", "avg_salary")
    w = Window.partitionBy("city_id", "profession_id").orderBy("dt")
    prev_is_last_week = F.lag("dt").over(w) == F.date_sub("dt", 7)
    s = s.withColumn("prev_cnt", F.when(prev_is_last_week, F.lag("cnt").over(w))).withColumn(
        "prev_avg_salary", F.when(prev_is_last_week, F.lag("avg_salary").over(w))
    )
    pct = F.when(
        F.col("prev_avg_salary") != 0,
        round2((F.col("avg_salary") - F.col("prev_avg_salary")) / F.col("prev_avg_salary") * 100),
    )
    return s.select(
        "city_id",
        "profession_id",
        "dt",
        "cnt",
        "prev_cnt",
        (F.col("cnt") - F.col("prev_cnt")).alias("cnt_change"),
        "avg_salary",
        "prev_avg_salary",
        pct.alias("avg_salary_change_pct"),
    )


def rolling_4week_metrics(
    spark: SparkSession, root: str, first=SERIES_FIRST_MONDAY, last=SERIES_LAST_MONDAY, weeks: int = 4
) -> DataFrame:
    """Rolling count and rouble salary over the `weeks` weeks before every Monday.

    Rows are first reduced to one partial aggregate per (city, profession, week);
    each weekly aggregate is then added to the `weeks` Mondays whose window holds it,
    so raw rows are shuffled once and never copied.
    """
    a, b = as_date(first), as_date(last)
    t = inputs(spark, root)
    v = t.vacancies.where(
        F.col("city_id").isNotNull()
        & F.col("dt").between(F.lit(a - _dt.timedelta(days=7 * weeks)), F.lit(b - _dt.timedelta(days=1)))
    )
    c = classify(v, t.profession).withColumn("_monday", next_monday(F.col("dt")))
    weekly = c.groupBy("city_id", "profession_id", "_monday").agg(
        F.count("vacancy_id").alias("_cnt"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(home_salary()).alias("_sum"),
        F.count(home_salary()).alias("_n"),
    )
    spread = weekly.withColumn(
        "dt", F.explode(F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda i: F.date_add("_monday", i * 7)))
    ).where(F.col("dt").between(F.lit(a), F.lit(b)))
    return spread.groupBy("city_id", "profession_id", "dt").agg(
        F.sum("_cnt").alias("cnt"),
        F.sum("_rows").alias("rows"),
        round2(F.sum("_sum") / F.sum("_n")).alias("avg_rur_salary"),
    )


def profession_ranking(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dense rank of professions by weekly vacancy count within each city."""
    t = inputs(spark, root)
    c = classify(periods.trailing_week(t.vacancies, as_of).where(F.col("city_id").isNotNull()), t.profession)
    counts = c.groupBy("city_id", "profession_id").agg(F.count("vacancy_id").alias("cnt"))
    w = Window.partitionBy("city_id").orderBy(F.col("cnt").desc())
    return counts.select(
        "city_id",
        "profession_id",
        F.lit(as_date(as_of)).alias("dt"),
        "cnt",
        F.dense_rank().over(w).alias("rank"),
    )


def experience_mix_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of each experience level among a profession's matched rows."""
    c = _classified(spark, root).withColumn("week_start", week_start(F.col("dt")))
    shares = [
        (F.count(F.when(F.col("experience") == F.lit(level), 1)) / F.count(F.lit(1))).alias(f"{name}_share")
        for level, name in EXPERIENCE_LEVELS
    ]
    return c.groupBy("profession_id", "week_start").agg(F.count(F.lit(1)).alias("rows"), *shares)


def region_metrics_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Counts and rouble salary per profession at region, country and total level."""
    t = inputs(spark, root)
    areas = bounded_broadcast(t.areas.select("city_id", "country", "region_id"))
    c = classify(t.vacancies.where(F.col("city_id").isNotNull()), t.profession).join(areas, "city_id")
    g = c.groupingSets(
        [["country", "region_id", "profession_id"], ["country", "profession_id"], ["profession_id"]],
        "country",
        "region_id",
        "profession_id",
    ).agg(
        F.grouping("country").alias("_g_country"),
        F.grouping("region_id").alias("_g_region"),
        F.count("vacancy_id").alias("cnt"),
        F.count(F.lit(1)).alias("rows"),
        round2(F.avg(home_salary())).alias("avg_rur_salary"),
    )
    level = (
        F.when(F.col("_g_region") == 0, "region").when(F.col("_g_country") == 0, "country").otherwise("all")
    )
    return g.select(level.alias("level"), "country", "region_id", "profession_id", "cnt", "rows", "avg_rur_salary")


def profession_cube(spark: SparkSession, root: str) -> DataFrame:
    """Row counts for every combination of profession, experience and schedule."""
    c = _classified(spark, root)
    return c.cube("profession_id", "experience", "schedule").agg(
        F.grouping_id().cast("int").alias("gid"), F.count(F.lit(1)).alias("rows")
    ).select("gid", "profession_id", "experience", "schedule", "rows")


# --- titles ----------------------------------------------------------------------------


def unmatched_titles(spark: SparkSession, root: str) -> DataFrame:
    """Normalised titles that match no profession, with row and id counts."""
    t = inputs(spark, root)
    rows = unmatched(t.vacancies.where(F.col("profession").isNotNull()), t.profession)
    return rows.groupBy("lower_name").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("vacancy_id").alias("ids")
    )


def ambiguous_titles(spark: SparkSession, root: str) -> DataFrame:
    """Normalised titles that match two or more professions."""
    t = inputs(spark, root)
    # far fewer titles than rows: count them first, then match each once
    titles = with_lower_name(t.vacancies.select("profession")).groupBy("lower_name").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return (
        classify(titles.select(F.col("lower_name").alias("profession"), "rows"), t.profession)
        .groupBy("lower_name")
        .agg(F.sort_array(F.collect_set("profession_id")).alias("professions"), F.max("rows").alias("rows"))
        .where(F.size("professions") >= 2)
        .select("lower_name", "professions", "rows")
    )


# --- skills ----------------------------------------------------------------------------


def _with_total(names: Column) -> Column:
    """The names and one NULL, which stands for the row itself: counting the exploded
    elements then gives the rows of each skill and of all in one aggregation."""
    none = F.array().cast("array<string>")
    return F.concat(F.coalesce(F.filter(names, lambda x: x.isNotNull()), none), F.array(F.lit(None).cast("string")))


def _total(count: str, *keys: str) -> Column:
    """The count of the NULL name among the rows that share the keys."""
    return F.max(F.when(F.col("name").isNull(), F.col(count))).over(Window.partitionBy(*keys))


def skill_trends_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mentions per profession and skill, their share of the week's matched
    rows and the previous week's mentions."""
    c = _classified(spark, root).select(
        "profession_id", week_start(F.col("dt")).alias("week_start"), F.explode(_with_total(F.col("skills"))).alias("name")
    )
    m = (
        c.where(F.col("profession_id").isNotNull() & F.col("week_start").isNotNull())
        .groupBy("profession_id", "week_start", "name")
        .agg(F.count(F.lit(1)).alias("mentions"))
        .withColumn("vacancies", _total("mentions", "profession_id", "week_start"))
        .where(F.col("name").isNotNull())
    )
    w = Window.partitionBy("profession_id", "name").orderBy("week_start")
    prev = F.when(F.lag("week_start").over(w) == F.date_sub("week_start", 7), F.lag("mentions").over(w))
    return (
        m.withColumn("prev_mentions", prev)
        .select(
            "profession_id",
            "week_start",
            "name",
            "mentions",
            "vacancies",
            (F.col("mentions") / F.col("vacancies")).alias("share"),
            "prev_mentions",
        )
    )


def salary_by_skill(spark: SparkSession, root: str) -> DataFrame:
    """Average rouble salary of matched vacancies asking for each skill, per profession."""
    c = _classified(spark, root).where(
        is_home_currency() & F.col("salary_from").isNotNull() & F.col("salary_to").isNotNull()
    )
    names = F.array_distinct(F.filter("skills", lambda x: x.isNotNull()))
    e = c.select("profession_id", midpoint().alias("salary"), F.explode(names).alias("name"))
    return e.groupBy("profession_id", "name").agg(
        F.count(F.lit(1)).alias("vacancies"), round2(F.avg("salary")).alias("avg_salary")
    )


def top_skills_per_city(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most mentioned skills for each city and profession, ties at the cut kept."""
    t = inputs(spark, root)
    c = classify(t.vacancies.where(F.col("city_id").isNotNull()), t.profession)
    counts = (
        skill_ops.mentions(c, ["city_id", "profession_id"])
        .where(F.col("name").isNotNull())
        .groupBy("city_id", "profession_id", "name")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    w = Window.partitionBy("city_id", "profession_id").orderBy(F.col("mentions").desc())
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k).select(
        "city_id", "profession_id", "name", "mentions", F.col("rank").cast("int").alias("rank")
    )


def skill_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each profession's matched rows that list a skill at least once."""
    names = _with_total(F.array_distinct("skills"))
    with_skill = (
        _classified(spark, root)
        .select("profession_id", F.explode(names).alias("name"))
        .where(F.col("profession_id").isNotNull())
        .groupBy("profession_id", "name")
        .agg(F.count(F.lit(1)).alias("with_skill"))
        .withColumn("vacancies", _total("with_skill", "profession_id"))
    )
    return with_skill.where(F.col("name").isNotNull()).select(
        "profession_id",
        "name",
        "with_skill",
        "vacancies",
        (F.col("with_skill") / F.col("vacancies")).alias("share"),
    )


def skill_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Canonical skill names with mention counts and their raw spellings."""
    v = inputs(spark, root).vacancies
    e = v.select(F.explode("skills").alias("raw")).withColumn("canonical", canonical_skill(F.col("raw")))
    return (
        e.where(F.col("canonical").isNotNull())
        .groupBy("canonical")
        .agg(F.count(F.lit(1)).alias("mentions"), F.sort_array(F.collect_set("raw")).alias("variants"))
        .select("canonical", "mentions", "variants", F.size("variants").alias("variant_count"))
    )


def profession_similarity(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each profession, the k professions with the most similar skill sets (Jaccard)."""
    c = _classified(spark, root)
    sets = (
        c.select("profession_id", F.explode("skills").alias("raw"))
        .select("profession_id", canonical_skill(F.col("raw")).alias("skill"))
        .where(F.col("skill").isNotNull())
        .distinct()
    )
    sizes = sets.groupBy("profession_id").agg(F.count(F.lit(1)).alias("_size"))
    a = sets.select(F.col("profession_id").alias("a"), "skill")
    b = sets.select(F.col("profession_id").alias("b"), "skill")
    # pairs per skill are bounded by the square of the profession dictionary's size
    common = a.join(b, "skill").where(F.col("a") != F.col("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("common")
    )
    sa = sizes.select(F.col("profession_id").alias("a"), F.col("_size").alias("_sa"))
    sb = sizes.select(F.col("profession_id").alias("b"), F.col("_size").alias("_sb"))
    scored = common.join(sa, "a").join(sb, "b").withColumn(
        "jaccard", F.col("common") / (F.col("_sa") + F.col("_sb") - F.col("common"))
    )
    w = Window.partitionBy("a").orderBy(F.col("jaccard").desc(), F.col("b").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        F.col("a").alias("profession_id"),
        F.col("b").alias("other_profession_id"),
        "common",
        "jaccard",
        F.col("rank").cast("int").alias("rank"),
    )


def approx_top_skills(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Skills holding at least `support` of a profession's mentions, with their counts.

    Counts come from a partially aggregated group-by, so they are exact, which meets
    any error bound; memory per task is bounded by the distinct (profession, skill)
    pairs it sees.
    """
    c = _classified(spark, root)
    counts = (
        skill_ops.mentions(c, ["profession_id"])
        .where(F.col("name").isNotNull())
        .groupBy("profession_id", "name")
        .agg(F.count(F.lit(1)).alias("approx_mentions"))
    )
    totals = counts.groupBy("profession_id").agg(F.sum("approx_mentions").alias("_total"))
    return (
        counts.join(totals, "profession_id")
        .where(F.col("approx_mentions") >= F.col("_total") * F.lit(support))
        .select("profession_id", "name", "approx_mentions")
    )


# --- salaries --------------------------------------------------------------------------


def salary_in_rur(spark: SparkSession, root: str) -> DataFrame:
    """Each vacancy row's salary midpoint in roubles at the rate of its publication day."""
    t = inputs(spark, root)
    return currency.salary_in_rur(t.vacancies, t.currency_rates).select(
        "vacancy_id", "dt", "salary_currency", "salary", "rate_to_rur", "salary_rur"
    )


def converted_salary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Weekly rouble salary statistics per city and profession, all currencies converted."""
    t = inputs(spark, root)
    v = currency.salary_in_rur(t.vacancies.where(F.col("city_id").isNotNull()), t.currency_rates).where(
        F.col("salary_rur").isNotNull()
    )
    c = classify(v, t.profession).withColumn("week_start", week_start(F.col("dt")))
    return c.groupBy("city_id", "profession_id", "week_start").agg(
        F.count(F.lit(1)).alias("rows"),
        round2(F.avg("salary_rur")).alias("avg_salary_rur"),
        F.min("salary_rur").alias("min_salary_rur"),
        F.max("salary_rur").alias("max_salary_rur"),
    )


def salary_quantiles_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank p10, p50, p90 rouble salary per profession."""
    return quantiles.exact_quantiles(quantiles.home_salaries(_classified(spark, root)))


def approx_salary_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p10, p50, p90 rouble salary per profession, rank error under 0.01%."""
    return quantiles.approx_quantiles(quantiles.home_salaries(_classified(spark, root)))


def salary_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Rouble salaries over ten times above or below their profession's median."""
    return quantiles.outliers(quantiles.home_salaries(_classified(spark, root)))


def salary_band_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Counts of rouble salary midpoints per profession in bands of 50,000."""
    return quantiles.salary_bands(quantiles.home_salaries(_classified(spark, root)))


# --- vacancy feed ----------------------------------------------------------------------


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per publication day: late rows, rows a Monday run would miss, longest delay."""
    return quality.late_arrivals(inputs(spark, root).vacancies)


def distinct_vacancies_per_week(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct vacancy ids and rows per city and publication week."""
    v = inputs(spark, root).vacancies.withColumn("week_start", week_start(F.col("dt")))
    return v.groupBy("city_id", "week_start").agg(
        F.countDistinct("vacancy_id").alias("ids"), F.count(F.lit(1)).alias("rows")
    )


def approx_distinct_vacancies(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vacancy ids per city and week from HyperLogLog++ sketches."""
    v = inputs(spark, root).vacancies.withColumn("week_start", week_start(F.col("dt")))
    return v.groupBy("city_id", "week_start").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("vacancy_id", rsd).alias("approx_ids")
    )


def current_vacancies(spark: SparkSession, root: str) -> DataFrame:
    """Latest row of each vacancy id."""
    return latest.current_vacancies(inputs(spark, root).vacancies)


def quarantine_vacancies(spark: SparkSession, root: str) -> DataFrame:
    """Vacancy rows that fail validation, with the reason."""
    return quality.bad_rows(inputs(spark, root).vacancies)


def profession_check(spark: SparkSession, root: str) -> DataFrame:
    """Problems in the profession dictionary."""
    return quality.profession_problems(inputs(spark, root).profession)


def unknown_cities(spark: SparkSession, root: str) -> DataFrame:
    """City ids used by vacancies but missing from the city dictionary."""
    t = inputs(spark, root)
    return quality.unknown_cities(t.vacancies, t.areas)


def vacancy_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily data-quality counts: rows, NULL ids, exact copies, repeated ids."""
    return quality.duplicates_report(inputs(spark, root).vacancies)


def stream_late_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per publication week: rows, and the rows the streaming weekly report drops as
    written too late."""
    from jobpulse.streaming.weekly import late_row_audit

    return late_row_audit(inputs(spark, root).vacancies)


# --- skill graph -----------------------------------------------------------------------


def skill_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Skills grouped into connected communities of the co-occurrence graph."""
    from jobpulse.operators import graph

    return graph.connected_components(graph.skill_edges(inputs(spark, root).vacancies))


def skill_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank centrality of skills in the weighted co-occurrence graph."""
    from jobpulse.operators import graph

    return graph.pagerank(graph.skill_edges(inputs(spark, root).vacancies))


# --- models ----------------------------------------------------------------------------


def salary_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted rouble salary of every held-out vacancy (ids divisible by ten) from a
    model trained on the others."""
    from jobpulse.operators import salary_model as model

    t = inputs(spark, root)
    return model.train_and_predict(t.vacancies, t.profession)


def title_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Professions assigned to titles that match no alias, by a classifier trained on
    the titles that do match: (lower_name, profession_id, probability, rows)."""
    from jobpulse.operators import title_model

    t = inputs(spark, root)
    return title_model.classify_unmatched(t.vacancies, t.profession)


def skill_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """For every current vacancy, up to three skills it probably lacks, from skill
    association rules learned within its profession."""
    from jobpulse.operators import recommend

    t = inputs(spark, root)
    return recommend.skill_recommendations(t.vacancies, t.profession)


def title_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Titles that match no profession, clustered by their words, with each cluster's
    label word and total rows: candidates for new dictionary entries."""
    from jobpulse.operators import title_clusters as clusters

    t = inputs(spark, root)
    return clusters.title_clusters(t.vacancies, t.profession)


def vacancy_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """How long vacancies stay listed: per profession and city of each vacancy's
    latest scrape, the vacancies, how many were scraped on more than one day, and
    the mean and longest number of days from the first to the last scrape."""
    t = inputs(spark, root)
    per_id = latest.current_with_history(t.vacancies).select(
        "vacancy_id",
        "city_id",
        "profession",
        F.datediff(F.to_date("loaded_at"), F.to_date("first_loaded_at")).alias("days"),
    )
    c = classify(per_id, t.profession)
    return c.groupBy("profession_id", "city_id").agg(
        F.count(F.lit(1)).alias("vacancies"),
        F.count(F.when(F.col("days") > 0, 1)).alias("rescraped"),
        round2(F.avg("days")).alias("avg_days"),
        F.max("days").alias("max_days"),
    )


def salary_by_region_rur(spark: SparkSession, root: str) -> DataFrame:
    """Rouble salaries per region and profession with every currency converted at the
    rate of the publication day: rows, mean (half-up to 2 places) and exact median."""
    t = inputs(spark, root)
    areas = bounded_broadcast(t.areas.select("city_id", "country", "region_id"))
    v = currency.salary_in_rur(t.vacancies.where(F.col("city_id").isNotNull()), t.currency_rates).where(
        F.col("salary_rur").isNotNull()
    )
    keys = "country", "region_id", "profession_id"
    paid = classify(v.join(areas, "city_id"), t.profession).select(*keys, F.col("salary_rur").alias("salary"))
    return quantiles.exact_medians(paid, *keys).select(
        *keys, "rows", round2(F.col("mean")).alias("avg_salary_rur"), F.col("median").alias("median_salary_rur")
    )
