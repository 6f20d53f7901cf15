"""Medians of large groups against the middle of their sorted values."""

import random
from statistics import median_low

from jobpulse.operators import quantiles


def test_exact_medians_equal_the_middle_value(spark):
    draw = random.Random(3)
    groups = {
        1: [draw.uniform(0, 300_000) for _ in range(501)],
        2: [draw.choice([-5.0, 999.5, 1000.0, 1000.0, 1e9]) for _ in range(400)],  # ties, and values at a range's edge
        3: [70_000.0],
        4: [10.0, 20_000.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [(1, None), (5, None)]
    table = spark.createDataFrame(rows, "city int, salary double")
    got = {r.city: r for r in quantiles.exact_medians(table, "city").collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        assert (got[key].rows, got[key].median) == (len(values), median_low(values))
        assert abs(got[key].mean - sum(values) / len(values)) <= 1e-9 * max(map(abs, values))
