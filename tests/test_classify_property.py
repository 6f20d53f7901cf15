"""Keyword classification against a plain-Python substring check on random titles
and aliases (capitals, hyphens, Cyrillic, spaces, empty and NULL values)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from jobpulse.operators.classify import classify
from tests.helpers import assert_same_rows

ALPHABET = "ab-A B" + "дД"
text = st.text(alphabet=ALPHABET, max_size=8)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    titles=st.lists(st.one_of(st.none(), text), min_size=1, max_size=40),
    aliases=st.lists(st.tuples(st.one_of(st.none(), text), st.one_of(st.none(), text)), min_size=1, max_size=6),
)
def test_classify_matches_brute_force(spark, titles, aliases):
    v = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "vacancy_id long, profession string")
    p = spark.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(aliases)], "profession_id int, name string, en_name string"
    )
    want = []
    for i, t in enumerate(titles):
        if t is None:
            continue
        lower = t.lower().replace("-", " ")
        for pid, (a, b) in enumerate(aliases):
            if (a is not None and a in lower) or (b is not None and b in lower):
                want.append((i, pid))
    for bound in (1000, 0):
        got = [(r.vacancy_id, r.profession_id) for r in classify(v, p, max_broadcast=bound).collect()]
        assert_same_rows(got, want)
