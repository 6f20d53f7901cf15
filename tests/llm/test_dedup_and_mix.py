"""De-duplication and mixing against brute force on small rows that the tests build."""

import re
from collections import Counter

import duckdb

from jobpulse.llm.exact_dedup import REFERENCE_SQL, exact_duplicates
from jobpulse.llm.mixing import mix
from jobpulse.llm.near_dedup import near_duplicates, still_apart

SCHEMA = "doc_id long, text string, source string, kept string, component string"


def frame(spark, rows):
    """Documents with extra columns named like those of the results."""
    return spark.createDataFrame([(i, text, source, "x", "y") for i, text, source in rows], SCHEMA)


def varied(words, *changed):
    return " ".join(f"other{w}" if w in changed else f"word{w}" for w in range(words))


def test_exact_copies_match_the_reference(spark):
    texts = ["a", "b", None, "", "a", "a ", "A", "long " * 50_000, "a", "long " * 50_000]
    rows = [(i, text, None) for i, text in enumerate(texts)] + [(100 + i, "hot", "s") for i in range(300)]
    got = exact_duplicates(frame(spark, rows), frequent=3)
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [row[:2] for row in rows])
    assert sorted(map(tuple, got.collect())) == sorted(con.execute(REFERENCE_SQL).fetchall())


def test_exact_copies_of_no_rows(spark):
    assert exact_duplicates(frame(spark, [])).count() == 0


def components(texts, size, percent):
    sets, parent = {}, {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
        parent[i] = i

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_near_copies_match_brute_force(spark):
    texts = {1: None, 2: "", 3: " \n ", 4: "one two", 5: "ONE  two", 6: "one two three"}
    texts |= {10 + i: varied(120, i) for i in range(12)}  # all close to one another
    texts |= {30 + i: varied(200, *range(300), *range(0, 4 * i, 4)) for i in range(3)}
    # a chain: neighbours are linked, its ends are not
    texts |= {50 + i: " ".join(f"c{w}" for w in range(10 * i, 10 * i + 150)) for i in range(8)}
    got = near_duplicates(frame(spark, [(i, t, None) for i, t in texts.items()]), words=4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()}
    assert found == components(texts, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.collect())


def test_texts_around_a_common_passage_are_compared_only_if_similar(spark):
    passage = [f"p{w}" for w in range(100)]
    texts = {i: " ".join([*passage, *(f"own{i}x{w}" for w in range(15 + i % 9))]) for i in range(60)}
    texts |= {100 + i: " ".join([*passage, *(f"near{w}" for w in range(20)), f"end{i}"]) for i in range(4)}
    rows = [(i, i, text) for i, text in texts.items()]
    found = still_apart(spark.createDataFrame(rows, "id long, component long, text string"), 4, 80).collect()
    assert {(100 + a, 100 + b) for b in range(4) for a in range(b)} == {(r.a, r.b) for r in found}


def test_near_copies_of_no_rows(spark):
    assert near_duplicates(frame(spark, [])).count() == 0


def test_mix_keeps_near_its_targets_and_bounds(spark):
    sizes = [1 + (7 * i) % 40 for i in range(900)]
    rows = [(i, "w " * n, ("a", "b", None)[min(2, i % 7)]) for i, n in enumerate(sizes)] + [(5000, None, "empty")]
    got = mix(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    total = sum(sizes)
    taken, target, size = Counter(), {}, {}
    for r in got:
        assert r.taken == r.copies * r.size <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    assert abs(sum(target.values()) - total) < 1e-6 * total
    for source in target:
        assert target[source] <= 3 * size[source] and abs(taken[source] - target[source]) <= 80
    want, open_ = {}, {"a": 5, "b": 2, "empty": 1, None: 5}
    while open_:  # stop the sources that are full, and share the rest out again
        left = total - sum(want.values())
        full = [s for s in open_ if left * open_[s] / sum(open_.values()) > 3 * size[s]]
        want |= {s: 3 * size[s] for s in full} or {s: left * w / sum(open_.values()) for s, w in open_.items()}
        open_ = {s: w for s, w in open_.items() if s not in want}
    assert all(abs(target[s] - want[s]) < 1e-6 * total for s in want)
    again = mix(frame(spark, rows[::-1]).repartition(5)).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in got}


def test_mix_of_no_rows(spark):
    assert mix(frame(spark, [])).count() == 0


def test_long_words_differ_however_they_are_put_together(spark):
    texts = ["a" * 4096 + "b" * 4096, "b" * 4096 + "a" * 4096, "a" * 9000, "a" * 9000]
    got = near_duplicates(frame(spark, [(i, text, None) for i, text in enumerate(texts)])).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 1, 2: 2, 3: 2}


def test_near_copies_among_rows_that_share_an_id(spark):
    rows = [(1, varied(100), None), (1, varied(100, 0), None), (1, "unlike the others in any way", None)]
    rows += [(2, varied(100, 99), None), (3, varied(100, *range(100)), None), (None, varied(100, *range(99)), None), (None, None, None)]
    got = near_duplicates(frame(spark, rows)).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [
        ("1", "1", True), ("1", "1", True), ("1", "1", True), ("2", "1", False),
        ("3", "3", True), ("None", "3", False), ("None", "None", True),
    ]
