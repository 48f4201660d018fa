"""Every speaker's view of a dialogue. The turns are made up for the test."""

from __future__ import annotations

from bytovka.llm.dialogues import PART_TURNS, rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, mask string"


def rotate(spark, rows):
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    return rotate_perspectives(turns).orderBy("conv_id", "perspective", "block", "part").collect()


def trained(r):
    return [r.text[s.start : s.end] for s in r["mask"]]


def test_each_speaker_becomes_the_assistant_once(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello 🙂"), (1, 3, "ann", "Bye")]
    ann, bob = rotate(spark, rows)
    assert (ann.perspective, trained(ann)) == ("ann", ["Hi<|im_end|>", "Bye<|im_end|>"])
    assert (bob.perspective, trained(bob)) == ("bob", ["Hello 🙂<|im_end|>"])
    assert bob.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHello 🙂<|im_end|>\n<|im_start|>user name=ann\nBye<|im_end|>\n"
    )


def test_long_dialogues_continue_in_parts(spark):
    n = 3 * PART_TURNS + 5
    rows = [(1, i, "ab"[i % 2], f"line {i}") for i in range(n)] + [(2, 0, "ab"[i % 2], f"tie {i:04}") for i in range(n)]
    parts = rotate(spark, rows)
    for conv, word in ((1, "line"), (2, "tie")):
        whole = "".join(r.text for r in parts if (r.conv_id, r.perspective) == (conv, "a"))
        assert whole.count(word) == n
        assert sum(len(trained(r)) for r in parts if (r.conv_id, r.perspective) == (conv, "a")) == (n + 1) // 2
    assert all(r.n_turns <= PART_TURNS for r in parts)


def test_turns_without_a_dialogue_id_form_one_dialogue(spark):
    found = rotate(spark, [(None, 0, "ann", "Hi"), (None, 1, "bob", "Hello"), (1, 0, "ann", "Bye")])
    assert [(r.conv_id, r.perspective, r.n_turns) for r in found] == [(None, "ann", 2), (None, "bob", 2), (1, "ann", 1)]


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 1, "a", "x"), (1, 1, "a", "x"), (2, 0, "system", "alone"), (3, 0, "a", "")]
    found = {(r.conv_id, r.perspective): r.n_turns for r in rotate(spark, rows)}
    # The turn without a number opens the dialogue, in a block of its own.
    assert found == {(1, "a"): 1, (1, "unnamed"): 1, (3, "a"): 1}
    assert rotate(spark, []) == []
