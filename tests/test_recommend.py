"""Skill recommendations against a brute-force computation in plain Python."""

from collections import Counter, defaultdict

from jobpulse.operators import recommend
from jobpulse.sources.tables import inputs


def test_recommendations_match_brute_force(spark, odd):
    t = inputs(spark, odd)
    v = t.vacancies.where("dt < date'2024-04-01'")
    baskets = recommend.transactions(v, t.profession).checkpoint()
    got = {(r.vacancy_id, r.profession_id, r.rank): (r.skill, round(r.score, 12)) for r in recommend.recommend(baskets, recommend.rules(baskets)).collect()}

    rows = [(r.vacancy_id, r.profession_id, list(r.skill_set)) for r in baskets.collect()]
    single, pair = Counter(), Counter()
    for _, p, s in rows:
        for a in s:
            single[(p, a)] += 1
            for b in s:
                if a != b:
                    pair[(p, a, b)] += 1
    conf = defaultdict(dict)
    for (p, a, b), n in pair.items():
        c = n / single[(p, a)]
        if n >= recommend.MIN_SUPPORT and c >= recommend.MIN_CONFIDENCE:
            conf[(p, a)][b] = c
    want = {}
    for vid, p, s in rows:
        scores = {}
        for a in s:
            for b, c in conf[(p, a)].items():
                if b not in s:
                    scores[b] = max(scores.get(b, 0.0), c)
        for rank, (b, c) in enumerate(sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[: recommend.TOP_K], 1):
            want[(vid, p, rank)] = (b, round(c, 12))
    assert got == want
    assert len(want) > 0
