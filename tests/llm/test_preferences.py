"""Preference pairs: shared prompt, completions, masks and odd rows.  All turns are made up."""

from assayflow.llm.preferences import format_preferences


def pairs(spark, turns):
    table = spark.createDataFrame([(*t, "x") for t in turns], "pair_id long, side string, turn int, role string, text string, prompt string")
    return {r.pair_id: r for r in format_preferences(table).collect()}


def test_longest_common_prefix_is_rendered_once(spark):
    start = [(0, "system", "Be brief."), (1, "user", "Grüße?"), (2, "assistant", "Hi"), (3, "user", "And?")]
    turns = [(1, side, *t) for side in ("chosen", "rejected") for t in start]
    turns += [(1, "chosen", 4, "assistant", "Good 👍"), (1, "rejected", 4, "assistant", "Bad"), (1, "rejected", 5, "user", "Hm"),
              (1, "rejected", 6, "assistant", ""), (1, "chosen", 0, "system", "Be brief.")]
    row = pairs(spark, turns)[1]
    assert row.prompt_turns == 4
    assert row.prompt == "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for _, r, t in start)
    trained = lambda text, mask: [text[m.start : m.end] for m in mask]
    assert trained(row.chosen, row.chosen_mask) == ["Good 👍<|im_end|>"]
    assert trained(row.rejected, row.rejected_mask) == ["Bad<|im_end|>", "<|im_end|>"]


def test_odd_rows(spark):
    got = pairs(spark, [
        (1, "chosen", 0, "user", "same"), (1, "rejected", 0, "user", "same"),
        (2, "chosen", 0, "user", None), (2, "chosen", 1, "assistant", "only"),
        (3, "chosen", 0, None, None), (3, "rejected", 0, None, ""), (3, "rejected", 1, "assistant", "y" * 100_000),
        (None, "chosen", 0, "user", "no pair"), (4, "chosen", None, "user", "no turn"),
    ])
    assert sorted(got) == [1, 2, 3]
    assert (got[1].prompt_turns, got[1].chosen, got[1].rejected, got[1].chosen_mask) == (1, "", "", [])
    assert (got[2].prompt, got[2].rejected) == ("", "") and "only" in got[2].chosen
    assert got[3].prompt_turns == 1 and got[3].chosen == "" and len(got[3].rejected) > 100_000
    assert pairs(spark, []) == {}
