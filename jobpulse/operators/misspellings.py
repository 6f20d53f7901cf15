"""Titles that miss a profession by a single typing error.

A typing error leaves out, adds or replaces one character or swaps two neighbouring ones.
It leaves one half of the alias intact, unless it swaps the two characters at the middle.
So a title can only be near an alias if it holds one of its halves, or the alias with that
one swap. Such titles are found with the classifier itself, as if the halves were aliases,
and only they are searched with a regular expression for every possible error.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.operators.classify import classify, with_lower_name


def swapped(alias: Column, i: Column) -> Column:
    """The alias with its characters i and i + 1 (from 1) swapped."""
    return F.concat(
        F.substring(alias, F.lit(1), i - 1),
        F.substring(alias, i + 1, F.lit(1)),
        F.substring(alias, i, F.lit(1)),
        F.substring(alias, i + 2, F.length(alias)),
    )


@F.udf
def one_error_pattern(alias):
    """A regular expression that finds the alias with one typing error, or without any.

    It runs once per alias of the dictionary; the titles are searched in the JVM.
    """
    text = [re.escape(c) for c in alias]
    errors = []
    for i, letter in enumerate(text):
        before, after = "".join(text[:i]), "".join(text[i + 1 :])
        errors += [f"{before}.?{after}", f"{before}.{letter}{after}"]
        if i + 1 < len(text):
            errors.append(before + text[i + 1] + letter + "".join(text[i + 2 :]))
    return "(?s)" + "|".join(errors)


def misspelt_titles(vacancies: DataFrame, profession: DataFrame) -> DataFrame:
    """(lower_name, profession_id, rows, other_match) for titles one typing error from a profession.

    Titles that match the profession as they are have no row for it. rows counts the
    vacancies with the title, copies included; other_match says whether the title matches
    another profession, so that its vacancies are in some report at least.
    """
    named = with_lower_name(vacancies.select("profession")).where(F.col("lower_name").isNotNull())
    # far fewer titles than rows
    titles = named.groupBy("lower_name").agg(F.count(F.lit(1)).alias("rows")).select(F.col("lower_name").alias("profession"), "rows")
    written = profession.select("profession_id", F.explode(F.array("name", "en_name")).alias("alias"))
    written = written.where(F.length("alias") > 0).withColumn("pattern", one_error_pattern(F.col("alias")))
    # what the classifier finds is an alias of a profession
    aliases = written.select(F.struct("profession_id", "alias", "pattern").alias("profession_id"))
    alias = F.col("profession_id.alias")
    middle = F.floor(F.length(alias) / 2).cast("int")
    halves = aliases.select(
        "profession_id", F.substring(alias, F.lit(1), middle).alias("name"), F.substring(alias, middle + 1, F.length(alias)).alias("en_name")
    )
    across = aliases.where(F.length(alias) > 1).select("profession_id", swapped(alias, middle).alias("name"), F.lit(None).cast("string").alias("en_name"))
    # stored, or the costly search would move into the join and run for every title and alias
    candidates = classify(titles, halves.union(across)).select("lower_name", "rows", "profession_id.*").distinct().checkpoint()
    near = candidates.where(F.rlike("lower_name", F.col("pattern"))).select("lower_name", "rows", "profession_id").distinct()
    # at most as many professions per title as there are
    matched = classify(titles, profession).groupBy("lower_name").agg(F.collect_set("profession_id").alias("matched"))
    return (
        near.join(matched, "lower_name", "left")
        .where(~F.coalesce(F.array_contains("matched", F.col("profession_id")), F.lit(False)))
        .select("lower_name", "profession_id", "rows", F.col("matched").isNotNull().alias("other_match"))
    )
