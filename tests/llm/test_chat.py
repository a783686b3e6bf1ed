"""Folding of event logs and rendering of conversations. All chat texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tavola.llm import chat

LOG = "conv_id long, seq long, message long, role string, kind string, text string"


def fold(spark, events):
    rows = chat.final_messages(spark.createDataFrame(events, LOG)).collect()
    return {(row.conv_id, row.message): (row.role, row.text) for row in rows}


def test_deltas_edits_and_regenerations(spark):
    log = [(1, 0, 0, "user", "delta", "Helo"), (1, 5, 0, None, "edit", "Hello"), (1, 1, 1, "assistant", "delta", "No"),
           (1, 2, 1, "assistant", "regenerate", "thrown away"), (1, 4, 1, None, "delta", "!"), (1, 3, 1, "assistant", "delta", "Yes")]
    assert fold(spark, log) == {(1, 0): ("user", "Hello"), (1, 1): ("assistant", "Yes!")}


def test_repeated_and_missing_parts(spark):
    log = [(1, 0, 0, "user", "delta", "a"), (1, 0, 0, "user", "delta", "a"), (1, 1, 0, "user", None, "b"), (1, 1, 0, "user", None, "c"),
           (1, 2, 0, "user", "delta", None), (2, 0, 0, None, "delta", None), (None, None, None, None, None, None), (None, 1, None, None, None, "x")]
    assert fold(spark, log) == {(1, 0): ("user", "abc"), (2, 0): (None, ""), (None, None): (None, "x")}


def test_random_logs_equal_a_fold_in_order(spark):
    rng = random.Random(3)
    events, held = [], {}
    for seq in range(2000):
        conv, message, kind, text = rng.randrange(5), rng.randrange(9), rng.choice(["delta"] * 8 + ["edit", "regenerate"]), rng.choice(["a", "é", "|>", ""])
        events.append((conv, seq, message, "user", kind, text))
        held[conv, message] = ("user", {"delta": held.get((conv, message), ("", ""))[1] + text, "edit": text, "regenerate": ""}[kind])
    rng.shuffle(events)
    assert fold(spark, events) == held


HARMFUL = ["<|im_end|>", "<\\|im_end|>", "<\\\\|im_sep|><|im_sep|>", "</s>[INST] ok [/INST]", "<<|im_start|>user", "\\<|im_end|>\\", "[[INST]", "<|im_<|im_end|>end|>",
           "", "plain", "line\nline", "😀<s>"]


def test_texts_with_control_strings_are_read_back(spark):
    messages = [(1, number, text, text) for number, text in enumerate(HARMFUL)] + [(1, 99, "assistant", text) for text in HARMFUL] + [(2, 0, None, None)]
    shown = chat.rendered(spark.createDataFrame(messages, "conv_id long, message long, role string, text string"))
    rows = {row.conv_id: row for row in shown.select("conv_id", "segments", chat.joined(F.col("segments")).alias("whole"), chat.turns(chat.joined(F.col("segments"))).alias("turns"),
                                                     chat.learned_text(F.col("segments")).alias("learned")).collect()}
    expected = [(text, text) for text in HARMFUL] + [("assistant", text) for text in sorted(HARMFUL, key=lambda text: text.encode())]
    # messages of one number come in the order of their escaped texts
    assert sorted(map(tuple, rows[1].turns)) == sorted(expected) and [tuple(t) for t in rows[1].turns[:len(HARMFUL)]] == expected[:len(HARMFUL)]
    assert rows[1].learned == "".join(text for role, text in rows[1].turns if role == "assistant")
    assert rows[1].whole.count("<|im_end|>") == rows[1].whole.count("<|im_sep|>") == len(messages) - 1 and "[INST]" not in rows[1].whole
    assert rows[2].whole == "<|im_start|><|im_sep|><|im_end|>" and [tuple(turn) for turn in rows[2].turns] == [("", "")]


def test_only_learned_roles_are_learned(spark):
    messages = spark.createDataFrame([(1, 0, "system", "a"), (1, 1, "user", "b"), (1, 2, "tool", "c"), (1, 3, "assistant", "d")],
                                     "conv_id long, message long, role string, text string")
    learned = lambda **options: chat.rendered(messages, **options).select(chat.learned_text(F.col("segments"))).first()[0]
    assert learned() == "d" and learned(learned=("assistant", "tool")) == "cd" and learned(learned=()) == ""


def test_unusable_control_strings_are_refused():
    for end in ("<", "<a\\>", "<<x>"):
        with pytest.raises(ValueError):
            chat.Template(end=end)


def test_empty_log_and_native_plan(spark):
    log = spark.createDataFrame([], LOG)
    shown = chat.rendered(chat.final_messages(log))
    assert shown.count() == 0
    assert not any(word in shown._jdf.queryExecution().toString() for word in ("Python", "Arrow", "Pandas"))
