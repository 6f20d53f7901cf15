"""Fill-in-the-middle and conversation repair against brute force, on small rows made up for the test."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from jobpulse.llm import conversations, fill_in_middle

TEXTS = [
    None, "", "\n", "one line", "é\nßa\n\n漢字 and 😀\nend", "\n\n\n", "ends with a feed\n", "has <S> in it\nreally",
    "a<\nS>b\n<\n", "\r\n\x0b  no line ends here\n", "😀" * 3000 + "\n" + "x" * 5000, "ä\n" * 2000,
]


def by_hand(doc_id, text, unit):
    """The same rearrangement, on characters."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+" if unit == "line" else r"(?s).", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < 50
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, "spm" if spm else "psm", len(prefix), len(middle), output


@pytest.mark.parametrize("unit", ["line", "character"])
def test_rearranged_texts_like_brute_force_and_back(spark, unit):
    rows = [(i, text, "extra") for i, text in enumerate(TEXTS * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    cut = fill_in_middle.rearrange(docs, unit=unit)
    got = cut.withColumn("restored", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for row in got:
        text = rows[row.doc_id][1]
        assert tuple(row)[1:6] == by_hand(row.doc_id, text, unit)
        assert row.restored == (text or "")
    assert {row.form for row in got} == {"plain", "psm", "spm"}


def test_rearrangement_keeps_a_share_plain(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'a\nb\nc' AS text")
    forms = [row.form for row in fill_in_middle.rearrange(docs, percent=30, suffix_first=0).collect()]
    assert 0.25 < forms.count("psm") / len(forms) < 0.35 and "spm" not in forms
    assert fill_in_middle.rearrange(docs.limit(0)).count() == 0


def cost_of(audit, turns):
    """What these edits cost, or None if they don't make a whole conversation."""
    cost, out, rest = 0, "", list(turns)
    for edit in audit:
        due = "a" if out[-1:] == "u" else "u"
        if edit == "I":
            cost, out = cost + 2, out + due
            continue
        if not rest:
            return None
        role, wrong = rest.pop(0)
        if edit == "D":
            cost += 3
            continue
        if wrong == "blank":
            return None
        cost += (edit == "R") * 2 + (wrong == "truncated")
        out += role if edit == "K" else due
    return cost if not rest and re.fullmatch("(s?(ua)+)?", out) else None


@pytest.mark.parametrize("block", [1, 2, 32])
def test_edits_like_brute_force(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    audits = ["".join(edits) for n in range(8) for edits in itertools.product("DIKR", repeat=n)]
    kinds = [(role, wrong) for role in "suax" for wrong in (None, "blank", "truncated")]
    draw = random.Random(0)
    for turns in [[kind] for kind in kinds] + [draw.choices(kinds, k=draw.choice([2, 3])) for _ in range(40)]:
        best = min((cost, audit) for audit in audits if (cost := cost_of(audit, turns)) is not None)
        assert conversations.edits([(conversations.INITIALS.get(role), wrong) for role, wrong in turns]) == best, turns


def test_long_conversations_take_the_same_edits_in_any_blocks(monkeypatch):
    draw = random.Random(1)
    turns = [(draw.choice([1, 2, 3, 3, 2, None]), draw.choice([None, None, "blank", "truncated"])) for _ in range(300)]
    found = []
    for block in (7, 32, 100):
        monkeypatch.setattr(conversations, "BLOCK", block)
        found.append(conversations.edits(turns))
    assert found[0] == found[1] == found[2]


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.\n"),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "assistant", "Because"),
        (3, None, None, None), (3, None, "user", "Null turns come first."),
        (4, 5, "assistant", "\t \x1f!"), (4, 7, "tool", "Done."),
        (None, 1, "user", "x."),
    ]
    docs = spark.createDataFrame([(*row, 9) for row in rows], "conv_id long, turn long, role string, text string, cost int")
    got = {row.conv_id: row for row in conversations.repair(docs).collect()}
    numbers = {conv: tuple(row)[1:8] for conv, row in got.items()}
    assert numbers == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 1, 4, "KDK"),
        3: (0, 1, 0, 0, 1, 5, "DKI"),
        4: (1, 0, 0, 0, 1, 4, "RR"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    assert [tuple(turn) for turn in got[2].repaired] == [("user", "Why?"), ("assistant", "Because")]
    assert [tuple(turn) for turn in got[None].repaired] == [("user", "x."), ("assistant", "")]
    assert conversations.repair(docs.limit(0)).count() == 0
