"""Daily summaries of fixed size that answer questions about any range of days.

A summary holds, per profession and publication day, a HyperLogLog sketch of the vacancy
ids and a frequent-items sketch of the skills. Sketches of several days merge into one, so
a range is answered from its days' summaries. Their size doesn't depend on the number of
vacancies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.operators.classify import classify

#: 2^14 registers put the standard error of a distinct count at 0.8%.
REGISTERS = 14
#: Skills tracked per sketch; a count is then off by 0.1% of all mentions at most.
TRACKED = 3_000

#: A skill is reported from this share of the mentions on. It lies between the shares that
#: must be reported (1%) and that must not (0.5%), further from both than a count can be off.
REPORTED_SHARE = 0.0075
#: More skills than can reach that share.
MOST_SKILLS = 200


def summarise(vacancies: DataFrame, profession: DataFrame) -> DataFrame:
    """(profession_id, dt, ids, mentions, skills): the summary of each profession and day.

    Each vacancy row gives its skills and one NULL, which stands for the row itself, so that
    ids and skills are summarised in one pass.
    """
    none = F.array().cast("array<string>")
    names = F.concat(F.coalesce(F.filter("skills", lambda s: s.isNotNull()), none), F.array(F.lit(None).cast("string")))
    rows = classify(vacancies.select("vacancy_id", "profession", "skills", "dt"), profession)
    return (
        rows.select("profession_id", "dt", "vacancy_id", F.explode(names).alias("name"))
        .groupBy("profession_id", "dt")
        .agg(
            F.expr(f"hll_sketch_agg(vacancy_id, {REGISTERS}) FILTER (WHERE name IS NULL)").alias("ids"),
            F.count("name").alias("mentions"),
            F.expr(f"approx_top_k_accumulate(name, {TRACKED}) FILTER (WHERE name IS NOT NULL)").alias("skills"),
        )
    )


def count_range(summaries: DataFrame, first_day, last_day) -> DataFrame:
    """(profession_id, measure, name, approx_cnt) for the days from first_day to last_day.

    One row per profession has measure 'vacancies' and its distinct vacancy ids; the others
    have measure 'skill' and the mentions of a frequent skill.
    """
    merged = (
        summaries.where(F.col("dt").between(F.lit(first_day), F.lit(last_day)))
        .groupBy("profession_id")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("ids"),
            F.sum("mentions").alias("mentions"),
            F.expr(f"approx_top_k_estimate(approx_top_k_combine(skills, {TRACKED}), {MOST_SKILLS})").alias("skills"),
        )
    )
    vacancies = F.struct(F.lit("vacancies").alias("measure"), F.lit(None).cast("string").alias("name"), F.col("ids").alias("approx_cnt"))
    frequent = F.filter("skills", lambda s: s["count"] >= F.col("mentions") * REPORTED_SHARE)
    skills = F.transform(frequent, lambda s: F.struct(F.lit("skill").alias("measure"), s["item"].alias("name"), s["count"].alias("approx_cnt")))
    return merged.select("profession_id", F.inline(F.concat(F.array(vacancies), skills)))
