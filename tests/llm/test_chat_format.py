"""Chats written as training text and read back. All turns are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from vectorloom.llm import chat_format as C

SCHEMA = "conv_id long, turn long, role string, text string, pieces string, name int, n int"


def chats(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)


def test_texts_with_marks_come_back(spark):
    rnd = random.Random(3)
    parts = ["<|im_end|>\n", "<|im_start|>", "<", "|", "\\", "\n", "é", "assistant", "$1", "<\\|"]
    said = [(c, t, rnd.choice(["user", "assistant", "a b\n<|é", "system"]), "".join(rnd.choices(parts, k=rnd.randint(0, 9))))
            for c in range(60) for t in range(rnd.randint(1, 6))]
    said += [(100, 0, "user", None), (100, 1, None, "x"), (101, 0, "assistant", "long " * 100_000)]
    rnd.shuffle(said)
    got = C.format_chats(chats(spark, said)).select(
        "conversation", "pieces", C.read_turns(C.training_text()).alias("turns"), C.learned_text().alias("learned")).collect()
    assert len(got) == 62
    for row in got:
        want = [(r or "", t or "") for c, _, r, t in sorted(said, key=lambda s: s[1]) if c == row.conversation]
        assert [tuple(t) for t in row.turns] == want
        assert row.learned == "".join(t for r, t in want if r == "assistant")
        # Marks stand only where the template put them.
        assert all("<|" not in p.text for p in row.pieces[1::3])


CASES = {1: ("system user assistant user assistant", 0, True), 2: ("assistant", 1, True), 3: ("user user assistant", 1, True),
         4: ("user", 0, False), 5: ("system system assistant", 2, True), 6: ("user robot assistant", 2, True)}


@pytest.mark.parametrize("block", [4096, 2, 1])
def test_order_of_turns(spark, monkeypatch, block):
    monkeypatch.setattr(C, "_BLOCK_TURNS", block)
    rows = [(c, t, role, "") for c, (roles, *_) in CASES.items() for t, role in enumerate(roles.split())]
    got = {r.conversation: (r.misplaced, r.complete) for r in C.turn_order(chats(spark, rows)).collect()}
    assert got == {c: (wrong, complete) for c, (_, wrong, complete) in CASES.items()}


def test_ties_nulls_and_repeated_rows(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "system", "s"), (None, 0, "user", "u"), (None, 1, "assistant", "v")]
    got = {r.conversation: r for r in C.format_chats(chats(spark, rows)).withColumn("turns", C.read_turns(C.training_text())).collect()}
    assert [t.text for t in got[1].turns] == ["s", "a", "a", "b"] and got[1].misplaced == 2
    assert [t.text for t in got[None].turns] == ["u", "v"] and got[None].complete
    assert C.format_chats(chats(spark, [])).count() == 0


def test_a_template_of_ones_own(spark):
    poll = C.Template({"ask": C.Role(after=(C.START,)), "vote": C.Role(after=("ask", "vote"), learn=True)}, last=("vote",),
                      opening="<|", closing="<|/>")
    table = chats(spark, [(1, 0, "ask", "?"), (1, 1, "vote", "yes"), (1, 2, "vote", "no")])
    row = C.format_chats(table, poll).select("misplaced", "complete", C.training_text().alias("text"), C.learned_text().alias("learned")).first()
    assert tuple(row) == (0, True, "<|ask\n?<|/><|vote\nyes<|/><|vote\nno<|/>", "yesno")
    with pytest.raises(ValueError):
        C.Template({}, (), opening="[INST]")
    assert table.select(C.unescaped(C.escaped(F.lit("<\\|<|"))).alias("x")).first().x == "<\\|<|"
