"""Title classifier: held-out accuracy on keyword-matched titles."""

import os

from pyspark.sql import functions as F

from jobpulse.operators import title_model
from jobpulse.plans import analytics
from jobpulse.sources.tables import inputs


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = inputs(spark, root)
    titles = title_model.labelled_titles(t.vacancies, t.profession).checkpoint()
    held_out = F.pmod(F.xxhash64("lower_name"), F.lit(5)) == 0
    model = title_model.fit(titles.where(~held_out))
    test = titles.where(held_out)
    scored = title_model.assign(model, test).join(test.select("lower_name", "label"), "lower_name")
    accuracy = scored.agg(F.avg((F.col("profession_id") == F.col("label").cast("int")).cast("double"))).first()[0]
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > 0.9, accuracy
    assert accuracy > majority


def test_assigns_every_unmatched_title(spark, odd):
    out = analytics.title_classifier(spark, odd)
    t = inputs(spark, odd)
    assert out.count() == title_model.unmatched_titles(t.vacancies, t.profession).count()
    assert out.where(F.col("probability").isNull() | (F.col("probability") > 1.0000001)).count() == 0
