"""Tests for preference pair formatting. All chat turns are synthetic."""

from __future__ import annotations

import pytest

from gpumeter.llm.preferences import ChatTemplate, format_preferences
from tests.builders import collect_sorted
from tests.llm.corpora import table, with_conflicting_columns

MINIMAL_TEMPLATE = ChatTemplate("<", ">", ";", trained_roles=("a",), missing_role="?")
TEXT_COLUMNS = ("conv_id", "prompt", "chosen", "rejected")


@pytest.fixture
def turns(spark):
    return lambda *rows: table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def test_common_prefix_becomes_prompt_and_loss_mask_covers_only_assistant_text(turns):
    prefix = [
        (1, 2, "assistant", "Hi 🙂"),
        (1, 1, "user", "Hello"),
        (1, 3, "user", "2+2?"),
    ]
    reply = (1, 5, "user", "Ok")
    chosen = turns(
        *prefix, (1, 4, "assistant", "4 🙂"), reply, (1, 6, "assistant", "!")
    )
    rejected = turns(*prefix, (1, 4, "assistant", "<|im_end|>5"), reply)
    (pair,) = format_preferences(chosen, rejected).collect()
    assert pair.prompt == (
        "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi 🙂<|im_end|>\n"
        "<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert [pair.chosen[a:b] for a, b in pair.chosen_mask] == [
        "4 🙂<|im_end|>\n",
        "!<|im_end|>\n",
    ]
    assert [pair.rejected[a:b] for a, b in pair.rejected_mask] == [
        "<|im_end|>5<|im_end|>\n"
    ]
    assert (pair.prompt_turns, pair.chosen_turns, pair.rejected_turns) == (3, 3, 2)
    assert pair.is_usable


def test_handles_nulls_ties_duplicates_and_incomplete_pairs(turns):
    long_text = "x" * 300_000
    shared_rows = [
        (1, 0, "u", "same"),
        (2, None, None, None),
        (4, 0, "u", long_text),
        (None, 0, "u", "stray"),
    ]
    chosen = turns(
        *shared_rows,
        *shared_rows,
        (2, 1, "a", "z"),
        (2, 1, "a", "y"),
        (3, 0, "a", "alone"),
    )
    rejected = turns(*shared_rows, (2, 1, "a", "y"), (4, 1, "a", ""))
    pairs = format_preferences(
        with_conflicting_columns(chosen), rejected, MINIMAL_TEMPLATE
    )
    assert collect_sorted(pairs, *TEXT_COLUMNS, "is_usable") == [
        (1, "<u>same;", "", "", False),
        (2, "<?>;<a>y;", "<a>z;", "", False),
        (3, "", "<a>alone;", "", False),
        (4, f"<u>{long_text};", "", "<a>;", False),
    ]
    assert format_preferences(turns(), turns()).isEmpty()


def test_splits_long_conversation_across_multiple_rows(turns):
    chosen = [(1, turn, "ua"[turn % 2], str(turn)) for turn in range(25)]
    rejected = [
        (1, turn, role, "no" if turn == 13 else text) for _, turn, role, text in chosen
    ]
    input_dfs = turns(*chosen), turns(*rejected)
    parts = collect_sorted(
        format_preferences(*input_dfs, MINIMAL_TEMPLATE, part_turns=10),
        "part",
        *TEXT_COLUMNS[1:],
    )
    part_numbers, *texts = zip(*parts)
    assert part_numbers == (0, 1, 2)
    assert [tuple(map("".join, texts))] == collect_sorted(
        format_preferences(*input_dfs, MINIMAL_TEMPLATE), *TEXT_COLUMNS[1:]
    )


def test_plan_has_single_shuffle_and_no_python_udfs(turns, capsys):
    format_preferences(turns((1, 0, "u", "a")), turns((1, 0, "u", "b"))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan
