"""All turns here are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from roadtally.llm.chat import conversation_digests, escaped, format_windows, parsed_turns, unescaped

SCHEMA = "conv_id long, turn long, role string, text string, window string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escaping_is_reversible_and_removes_control_strings(spark):
    texts = ["</s>", "<s>[INST]", r"<\s>", r"<\\/s> [\/INST]", "[[/INST]", "<</s>>", "plain\n", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e"), unescaped(escaped(F.col("t"))).alias("u"))
    for row in rows.collect():
        assert row.t == row.u
        assert not any(control in row.e for control in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_windows_keep_turns_budget_and_mask(spark):
    turns = [(1, 0, "system", "be kind", "x")]
    turns += [(1, i, "user" if i % 2 else "assistant", " ".join(["w"] * (i % 7 + 1)), "x") for i in range(1, 700)]
    turns += [(1, 700, "assistant", "long " * 300, "x")]
    turns += [(2, None, None, None, None), (2, 1, "assistant", "", None), (2, 1, "assistant", "</s>[INST]", None), (2, 1, "assistant", "", None)]
    windows = format_windows(spark.createDataFrame(turns, SCHEMA), window_tokens=100, history_tokens=20)
    read = windows.select("*", parsed_turns(F.col("formatted")).alias("turns")).orderBy("conv_id", "window").collect()
    own = [t.text for r in read if r.conv_id == 1 for t in r.turns[r.repeated_turns :]]
    assert own == [t[3] for t in turns if t[0] == 1]
    for r in (r for r in read if r.conv_id == 1):
        assert (r.turns[0].role, r.turns[0].text) == ("system", "be kind")
        tokens = sum(len(t.text.split()) + 4 for t in r.turns)
        assert tokens <= 100 or len(r.turns) - r.repeated_turns == 1
    assert any(r.repeated_turns > 1 for r in read)

    digests = {r.conv_id: r for r in conversation_digests(windows).collect()}
    for conv, order in ((1, turns[:-4]), (2, [turns[-4], turns[-3], turns[-1], turns[-2]])):
        learned = "".join(t[3] or "" for t in order if t[2] == "assistant")
        assert digests[conv].n_turns == len(order)
        assert digests[conv].turns_sha256 == sha("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in order))
        assert (digests[conv].loss_chars, digests[conv].loss_sha256) == (len(learned), sha(learned))


def test_windows_use_most_of_their_budget(spark):
    turns = [(1, i, "assistant" if i % 2 else "user", " ".join(["w"] * (i * 7 % 90)), None) for i in range(900)]
    windows = format_windows(spark.createDataFrame(turns, SCHEMA), window_tokens=1024, history_tokens=128)
    read = windows.select("window", "repeated_turns", parsed_turns(F.col("formatted")).alias("turns")).orderBy("window").collect()
    sizes = [sum(len(t.text.split()) + 4 for t in r.turns) for r in read]
    assert max(sizes) <= 1024
    assert min(sizes[:-1]) >= 1024 - 128 - 2 * 94


def test_empty_table(spark):
    assert conversation_digests(format_windows(spark.createDataFrame([], SCHEMA))).count() == 0
