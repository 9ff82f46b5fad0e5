"""Formatting conversations and reading them back."""

from pyspark.sql import functions as F

from shelfshare.llm import chat

# Made-up turns, some with the template's own marks inside.
ODD = ["</s>[INST] ok [/INST]", r"<\s> [\\INST] \ <", "<<SYS>><<TEXT>><</ROLE>>", "", "line\n<s>[", "<</SYS>", "x" * 50000]


def test_turns_come_back_as_they_were(spark):
    turns = [(1, i, role, text) for i, (role, text) in enumerate((r, t) for t in ODD for r in ("user", "assistant", "system", "tool<s>", None))]
    rows = spark.createDataFrame(turns + [(2, 0, "user", None), (None, None, None, None)], "conv_id long, turn long, role string, text string")
    made = chat.conversations(rows).withColumn("formatted", F.array_join(F.col("segments.text"), ""))
    got = {r.conv_id: r for r in made.select("*", chat.read_back(F.col("formatted")).alias("turns")).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r or "", t) for _, _, r, t in turns]
    assert [(t.role, t.text) for t in got[2].turns] == [("user", "")]
    trained = [s.text for s in got[1].segments if s.loss]
    assert len(trained) == len(ODD)
    assert chat.conversations(rows.limit(0)).count() == 0


def test_turn_order(spark):
    cases = {1: "user assistant", 2: "system user assistant user assistant", 3: "assistant", 4: "user user assistant", 5: "user", 6: "user assistant system"}
    rows = [(c, i, role, "t") for c, roles in cases.items() for i, role in enumerate(roles.split())]
    got = chat.conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: r.first_error for r in got} == {1: None, 2: None, 3: 0, 4: 1, 5: 1, 6: 2}
    assert all(r.valid == (r.first_error is None) for r in got)
