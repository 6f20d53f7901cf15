"""Title clusters: titles built around the same occupation word land together."""

import itertools

from pyspark.sql import functions as F

from jobpulse.operators.title_clusters import cluster_titles, title_words
from jobpulse.plans import analytics


def test_clusters_follow_the_occupation_word(spark):
    # made-up titles: ten occupations, each rarer than the modifiers shared by all
    occupations = ["водитель", "повар", "логист", "бариста", "электрик", "сварщик", "кассир", "курьер", "юрист", "маляр"]
    modifiers = ["старший", "младший", "remote", "вахта", "гибрид", "в офис", "ночные смены", "срочно"]
    rows = []
    for occ, (m1, m2) in itertools.product(occupations, itertools.combinations(modifiers, 2)):
        rows.append((f"{m1} {occ} {m2}", 1 + len(m1) % 3))
    titles = spark.createDataFrame(rows, "lower_name string, rows long")
    out = cluster_titles(titles, k=len(occupations)).collect()
    assert len(out) == len(rows)
    by_cluster = {}
    for r in out:
        occ = next(o for o in occupations if o in r.lower_name)
        by_cluster.setdefault(r.cluster, []).append(occ)
    purity = sum(max(v.count(o) for o in occupations) for v in by_cluster.values()) / len(rows)
    assert purity >= 0.9, purity
    labels = {r.cluster: r.label for r in out}
    assert len(set(labels.values()) & set(occupations)) >= 8, labels


def test_every_unmatched_title_is_clustered(spark, odd):
    from jobpulse.operators.title_model import unmatched_titles
    from jobpulse.sources.tables import inputs

    t = inputs(spark, odd)
    out = analytics.title_clusters(spark, odd)
    titles = unmatched_titles(t.vacancies, t.profession)
    assert not titles.where(F.size(title_words(F.col("lower_name"))) == 0).isEmpty()
    assert out.count() == titles.count()
