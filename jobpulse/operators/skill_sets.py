"""Sets of skills that vacancies of a profession often ask for together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.skills import canonical_skill
from jobpulse.operators import repeats
from jobpulse.operators.classify import classify
from jobpulse.operators.joins import bounded_broadcast
from jobpulse.session import stored

#: A set must be asked for by this many vacancies, and by this share of the profession's.
LEAST, LEAST_SHARE = 10, 1 / 200


def skill_sets(vacancies: DataFrame, profession: DataFrame, least: int = LEAST, share: float = LEAST_SHARE) -> DataFrame:
    """(profession_id, skills, vacancies, lift) for every frequent set of two or more skills.

    A vacancy's skills are those of all its rows. lift compares how often the set occurs
    with how often it would if its skills were asked for independently.

    A vacancy's skills are brought together once, as a sorted list. Sets then grow by one
    skill at a time, taken from the list after the set's last skill. A set can only be
    frequent if all its parts are, so rare ones are dropped before they grow. Each round
    reads the lists again and joins them with the frequent sets alone, so what is
    stored and shuffled doesn't grow with the number of sets that a vacancy has.
    """
    key = ["profession_id", "vacancy_id"]
    rows = classify(vacancies.where(F.col("vacancy_id").isNotNull()).select("vacancy_id", "profession", "skills"), profession)
    names = F.array_distinct(F.filter(F.transform("skills", canonical_skill), lambda s: s.isNotNull()))
    listed = rows.select(*key, names.alias("names")).where(F.size("names") > 0)
    alone, several = repeats.apart(listed, repeats.repeated(listed, *key))
    together = several.groupBy(*key).agg(F.array_distinct(F.flatten(F.collect_set("names"))).alias("names"))
    lists = stored(alone.unionByName(together).select("profession_id", F.array_sort("names").alias("rest")), "skill-lists")
    # a row per profession
    total = lists.groupBy("profession_id").agg(F.count(F.lit(1)).alias("total"))
    enough = F.col("vacancies") >= F.greatest(F.lit(least), F.col("total") * F.lit(share))
    singles = stored(
        lists.select("profession_id", F.explode("rest").alias("next"))
        .groupBy("profession_id", "next")
        .agg(F.count(F.lit(1)).alias("vacancies"))
        .join(F.broadcast(total), "profession_id")
        .where(enough)
        .select("profession_id", "next", (F.col("vacancies") / F.col("total")).alias("share"), "total"),
        "frequent-skills",
    )
    known = bounded_broadcast(singles.select("profession_id", "next"))

    def grown(found: DataFrame) -> DataFrame:
        """Each vacancy's sets with one more frequent skill, and the skills after that one."""
        more = found.select("*", F.posexplode("rest").alias("_at", "next"))
        after = F.slice("rest", F.col("_at") + 2, F.size("rest"))
        return more.join(known, ["profession_id", "next"]).select("profession_id", "set", "next", after.alias("rest"))

    # chance is the product of the shares of a set's skills
    frequent = singles.select("profession_id", F.lit(0).cast("long").alias("set"), "next", F.array("next").alias("skills"), F.col("share").alias("chance"))
    larger, results = grown(lists.withColumn("set", F.lit(0).cast("long"))), None
    while True:
        # sets are numbered, so that lists carry a number instead of the skills
        numbered = stored(frequent.withColumn("number", F.monotonically_increasing_id()), "frequent-sets")
        of = ["profession_id", "set", "next"]
        found = larger.join(bounded_broadcast(numbered.select(*of, "number")), of).select("profession_id", F.col("number").alias("set"), "rest")
        larger = grown(found.where(F.size("rest") > 0))
        parts = numbered.select("profession_id", F.col("number").alias("set"), "skills", "chance")
        counted = larger.groupBy(*of).agg(F.count(F.lit(1)).alias("vacancies"))
        sets = stored(
            counted.join(singles, ["profession_id", "next"])
            .where(enough)
            .join(parts, ["profession_id", "set"])
            .select(*of, F.array_append("skills", F.col("next")).alias("skills"), "vacancies", "total", (F.col("chance") * F.col("share")).alias("chance")),
            "skill-sets",
        )
        lift = F.col("vacancies") / F.col("total") / F.col("chance")
        result = sets.select("profession_id", "skills", "vacancies", lift.alias("lift"))
        results = result if results is None else results.unionByName(result)
        if sets.isEmpty():
            return results
        frequent = sets.select(*of, "skills", "chance")
