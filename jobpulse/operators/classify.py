"""Keyword classification of vacancy rows into professions.

A row matches a profession when its normalised title contains the profession's
Russian or English alias as a plain substring. A row gets one output row per
profession it matches (once even when both aliases match) and none when it
matches nothing; repeated input rows stay repeated.

Substring matching cannot be an equi-join, so for a dictionary of bounded size the
aliases are broadcast and every row is tested against all of them (a broadcast
nested-loop join: no shuffle, the fact table is streamed once). The dictionary's
row count is checked first. Beyond the bound the match runs as an exact gram-index
join instead: every distinct title emits its short substrings, every alias is keyed
by its first characters, the two are equi-joined and each candidate pair is checked
with a substring test; the matches are joined back to the rows by title.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.titles import alias_match, normalize_title

# Largest profession dictionary that is broadcast to every task. Each row is
# tested against every alias, so this also bounds the per-row matching work.
MAX_BROADCAST_PROFESSIONS = 5_000

# Length of the substrings that index aliases in the gram-index join.
GRAM = 3

_RU, _EN = "_alias_name", "_alias_en_name"


def _dictionary(profession: DataFrame) -> DataFrame:
    return profession.select(
        F.col("profession_id"), F.col("name").alias(_RU), F.col("en_name").alias(_EN)
    )


def with_lower_name(vacancies: DataFrame) -> DataFrame:
    """Add lower_name, the normalised title, computed once per row."""
    return vacancies.withColumn("lower_name", normalize_title(F.col("profession")))


def classify(
    vacancies: DataFrame,
    profession: DataFrame,
    max_broadcast: int = MAX_BROADCAST_PROFESSIONS,
) -> DataFrame:
    """Tag vacancy rows with every profession whose alias their title contains.

    Returns the vacancy columns plus lower_name and profession_id, one row per
    (input row, matching profession).
    """
    rows = with_lower_name(vacancies)
    dictionary = _dictionary(profession)
    if dictionary.count() <= max_broadcast:
        matched = rows.join(
            F.broadcast(dictionary),
            alias_match(F.col("lower_name"), F.col(_RU), F.col(_EN)),
            "inner",
        ).drop(_RU, _EN)
    else:
        matched = rows.join(title_matches(rows, dictionary), "lower_name", "inner")
    return matched


def title_matches(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(lower_name, profession_id) for every distinct title and matching profession.

    Exact for dictionaries of any size: an alias of length L is keyed by its first
    min(L, GRAM) characters, and every title emits each of its substrings of length
    0 to GRAM, so a title containing the alias always meets it in the equi-join.
    """
    aliases = (
        dictionary.groupBy("profession_id", _RU, _EN)
        .agg(F.count(F.lit(1)).cast("int").alias("_copies"))
        .select(
            "profession_id", _RU, _EN, "_copies", F.explode(F.array(F.col(_RU), F.col(_EN))).alias("alias")
        )
        .where(F.col("alias").isNotNull())
        .distinct()
        .withColumn("gram", F.substring(F.col("alias"), 1, GRAM))
    )
    titles = rows.select("lower_name").where(F.col("lower_name").isNotNull()).distinct()
    substrings = F.expr(
        f"""array_distinct(concat(array(''), flatten(transform(
              sequence(1, greatest(length(lower_name), 1)),
              i -> transform(sequence(1, {GRAM}), n -> substring(lower_name, i, n))))))"""
    )
    grams = titles.select("lower_name", F.explode(substrings).alias("gram"))
    return (
        grams.join(aliases, "gram")
        .where(F.col("lower_name").contains(F.col("alias")))
        .select("lower_name", "profession_id", _RU, _EN, "_copies")
        .distinct()
        # a repeated dictionary row counts as often as when it is broadcast
        .select("lower_name", "profession_id", F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
        .drop("_copy")
    )


def unmatched(
    vacancies: DataFrame,
    profession: DataFrame,
    max_broadcast: int = MAX_BROADCAST_PROFESSIONS,
) -> DataFrame:
    """Vacancy rows (with lower_name) whose title matches no profession.

    With a bounded dictionary this is a broadcast nested-loop anti-join, one pass
    over the rows; otherwise the distinct matching titles are anti-joined by title.
    """
    rows = with_lower_name(vacancies)
    dictionary = _dictionary(profession)
    if dictionary.count() <= max_broadcast:
        return rows.join(
            F.broadcast(dictionary),
            alias_match(F.col("lower_name"), F.col(_RU), F.col(_EN)),
            "left_anti",
        )
    titles = title_matches(rows, dictionary).select("lower_name").distinct()
    return rows.join(titles, "lower_name", "left_anti")
