"""The salary model beats the median of its (profession, experience) group on
held-out vacancies."""

import os

from pyspark.sql import functions as F

from jobpulse.operators import salary_model as model
from jobpulse.session import shared_dir
from jobpulse.sources.tables import inputs


def test_model_beats_group_median(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = inputs(spark, root)
    rows = model.labelled_rows(t.vacancies, t.profession).checkpoint()
    train, test = rows.where(~model.is_test_row()), rows.where(model.is_test_row())
    pred = model.predict(model.fit(train), test)
    medians = train.groupBy("profession_id", "experience").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY label)").alias("base")
    )
    scored = test.join(pred, "vacancy_id").join(medians, ["profession_id", "experience"], "left")
    err = scored.select(
        (F.abs(F.col("predicted_salary") - F.col("label")) / F.col("label")).alias("e"),
        (F.abs(F.col("base") - F.col("label")) / F.col("label")).alias("b"),
    )
    model_err, base_err = err.agg(F.median("e"), F.median("b")).first()
    assert pred.count() == test.count()
    assert model_err < base_err, (model_err, base_err)


def test_rows_are_stored_once_as_a_compressed_table(spark):
    t = inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    model.train_and_predict(t.vacancies, t.profession).count()
    stored = [name for name in os.listdir(shared_dir(spark).removeprefix("file:") + "/jobpulse") if name.startswith("salary-rows-")]
    assert len(stored) == 1
