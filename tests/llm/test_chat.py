"""Tests for chat formatting. All turns are synthetic, and many mimic the template's delimiters."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from millrace.llm.chat import ChatTemplate, format_conversations, extract_masked_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_normalized_rows,
    make_dataframe,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def make_adversarial_turns(template):
    rng = random.Random(0)
    delimiters = [template.start, template.end]
    fragments = [
        *delimiters,
        *(d[0] for d in delimiters),
        *(d[1:] for d in delimiters),
        "\\",
        "\n",
        "é😀",
        "$1",
    ]
    roles = ["user", "assistant"] * 3 + [None, "", "a\nb", "a+b", "100%", template.end]
    rows = [
        (
            n % 40,
            n // 3,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(9))),
        )
        for n in range(600)
    ]
    rows += [
        (None, n // 2 or None, "assistant", text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    long_texts = [generate_text(0, 100_000), template.start[0] * 50_000 + template.end]
    return [*rows, rows[0], *((-5, 0, "assistant", text) for text in long_texts)]


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("[TURN]", "{end}")])
def test_turns_and_loss_mask_texts_round_trip(spark, template):
    rows = make_adversarial_turns(template)
    sorted_rows = sorted(
        (str(c), t is None, t, role or "", text or "", c) for c, t, role, text in rows
    )
    expected = []
    for conv_id, group in groupby(sorted_rows, lambda row: row[-1]):
        turns = tuple(row[3:5] for row in group)
        assistant_texts = tuple(text for role, text in turns if role == "assistant")
        expected.append((conv_id, turns, assistant_texts))

    turns = with_conflicting_columns(make_dataframe(spark, TURN_SCHEMA, rows))
    formatted_df = format_conversations(turns, template, segment_turns=None)
    text = F.col("formatted")
    masked_texts = extract_masked_texts(text, F.col("loss_mask"), template)
    assert_rows_equal(
        formatted_df.select("conv_id", template.parse(text), masked_texts), expected
    )
    assert "Python" not in get_physical_plan(formatted_df)


def test_escapes_only_text_that_conflicts_with_delimiters(spark):
    rows = [
        (1, 0, "user", r"a \ <|b|>"),
        (1, 1, "assistant", "é<|im_end|>"),
        (1, 2, "user", r"<\|im_end|>"),
    ]
    expected_text = (
        "<|im_start|>user\na \\ <|b|><|im_end|>\n"
        "<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
        "<|im_start|>user\n<\\\\|im_end|><|im_end|>\n"
    )
    formatted_df = format_conversations(make_dataframe(spark, TURN_SCHEMA, rows))
    assert_rows_equal(formatted_df, [(1, 0, expected_text, 2, ((59, 71, 59, 72),))])


def test_splits_long_conversation_into_segments_losslessly(spark):
    turns_df = make_dataframe(
        spark, TURN_SCHEMA, [(1, n, "user", str(n)) for n in range(3_000)]
    )
    segments = collect_normalized_rows(
        format_conversations(turns_df).orderBy("segment").select("formatted")
    )
    full_text = format_conversations(turns_df, segment_turns=None).first().formatted
    assert len(segments) == 3 and "".join(text for (text,) in segments) == full_text


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(make_dataframe(spark, TURN_SCHEMA, [])).isEmpty()


def test_rejects_delimiters_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate("###", "<end>")
