"""Skill recommendations: skills a vacancy probably lacks, from association rules
learned per profession.

Transactions are the latest scrape of each vacancy, with its set of canonical skill
names, under every profession it matches. For a profession p, the rule a -> b has
support = the number of p's vacancies listing both a and b, and confidence =
support / the number of p's vacancies listing a. Rules below MIN_SUPPORT or
MIN_CONFIDENCE are not rules. A vacancy's candidate b (not already listed) scores
the best confidence of a rule a -> b with a listed; each vacancy gets its TOP_K
best candidates, ties broken by name.

Pairs are formed inside each vacancy's own set (bounded by its size squared) and
counted by partially aggregated group-bys; the scoring join fans out only along
rules that passed the thresholds, and adaptive execution splits a hot (profession,
skill) key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.skills import canonical_skill
from jobpulse.operators import latest
from jobpulse.operators.classify import classify
from jobpulse.operators.joins import bounded_broadcast
from jobpulse.session import stored

MIN_SUPPORT = 5
MIN_CONFIDENCE = 0.2
TOP_K = 3


def transactions(vacancies: DataFrame, profession: DataFrame) -> DataFrame:
    """(vacancy_id, profession_id, skills_set) for the latest scrape of each vacancy."""
    current = latest.current_vacancies(vacancies)
    names = F.array_sort(
        F.array_distinct(F.filter(F.transform("skills", lambda s: canonical_skill(s)), lambda s: s.isNotNull()))
    )
    return classify(current, profession).select("vacancy_id", "profession_id", names.alias("skill_set")).where(
        F.size("skill_set") > 0
    )


def rules(baskets: DataFrame, min_support: int = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(profession_id, a, b, support, confidence) for every rule a -> b that passes."""
    items = baskets.select("profession_id", F.explode("skill_set").alias("a"))
    item_support = items.groupBy("profession_id", "a").agg(F.count(F.lit(1)).alias("_sa"))
    # each pair is counted in one order and then taken in both
    firsts = baskets.select("profession_id", "skill_set", F.posexplode("skill_set").alias("at", "a"))
    pairs = firsts.select("profession_id", "a", F.explode(F.slice("skill_set", F.col("at") + 2, F.size("skill_set"))).alias("b"))
    pair_support = pairs.groupBy("profession_id", "a", "b").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= min_support)
    order = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")
    return (
        pair_support.select("profession_id", "support", order)
        .select("profession_id", "p.a", "p.b", "support")
        .join(item_support, ["profession_id", "a"])
        .withColumn("confidence", F.col("support") / F.col("_sa"))
        .where(F.col("confidence") >= min_confidence)
        .select("profession_id", "a", "b", "support", "confidence")
    )


def recommend(baskets: DataFrame, learned: DataFrame, k: int = TOP_K) -> DataFrame:
    """(vacancy_id, profession_id, skill, score, rank): each vacancy's k best missing skills."""
    # dealt out once by vacancy: the candidates are then compared where they arise
    whole = baskets.repartition("vacancy_id", "profession_id")
    listed = whole.select("vacancy_id", "profession_id", "skill_set", F.explode("skill_set").alias("a"))
    missing = (
        listed.join(bounded_broadcast(learned), ["profession_id", "a"])
        .where(~F.array_contains("skill_set", F.col("b")))
        .groupBy("vacancy_id", "profession_id", "b")
        .agg(F.max("confidence").alias("score"))
    )
    w = Window.partitionBy("vacancy_id", "profession_id").orderBy(F.col("score").desc(), F.col("b").asc())
    return (
        missing.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("vacancy_id", "profession_id", F.col("b").alias("skill"), "score", F.col("rank").cast("int").alias("rank"))
    )


def skill_recommendations(vacancies: DataFrame, profession: DataFrame, k: int = TOP_K) -> DataFrame:
    baskets = stored(transactions(vacancies, profession), "skill-baskets")
    return recommend(baskets, stored(rules(baskets), "skill-rules"), k)
