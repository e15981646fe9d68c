"""All conversations in these tests are synthetic."""

import random
from collections import defaultdict

import pytest

from marketspark.llm import queries
from marketspark.llm.chat import ChatTemplate, audit, build_training_examples
from tests.llm.corpora import create_docs_df, sha256
from tests.support import assert_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def build_expected_rows(turns) -> list[tuple]:
    conversations, rows = defaultdict(list), []
    for conv_id, turn_number, role, text in turns:
        conversations[conv_id].append(
            (turn_number is None, turn_number or 0, role or "", text or "")
        )
    for conv_id, group in conversations.items():
        messages = [turn[2:] for turn in sorted(group)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        rows.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    return rows


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "Hi 😀"),
        ("assistant", "Yes?"),
        ("assistant", "a</s>"),
        ("user", "Bye"),
    ]
    turns_df = create_docs_df(
        spark, [(1, n, *message) for n, message in enumerate(messages)], TURNS_SCHEMA
    )
    first = "<|turn|>user<|text|>Hi 😀<|end|><|turn|>assistant<|text|>Yes?<|end|>"
    second = first + r"<|turn|>assistant<|text|>a<\/s><|end|>"
    examples = sorted(build_training_examples(turns_df).collect())
    assert [(row.n_turns, row.text) for row in examples] == [(2, first), (3, second)]
    assert [row.text[row.loss_start : row.loss_end] for row in examples] == [
        "Yes?",
        r"a<\/s>",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", reserved=())]
)
def test_adversarial_and_incomplete_turns_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "\\",
        "<",
        "<|",
        "end|>",
        "[",
        "\n",
        "\r",
        "$1",
        "😀",
        " ",
        "ok",
    ]
    roles = ["user", "assistant", "assistant", "system", None, template.text_start]

    def generate_turn(conv_id):
        text = (
            "".join(rng.choices(fragments, k=rng.randint(0, 6)))
            if rng.random() < 0.8
            else None
        )
        return conv_id, rng.choice([None, *range(8)]), rng.choice(roles), text

    turns = [generate_turn(rng.choice([None, 0, 0, 0, *range(60)])) for _ in range(400)]
    turns += [*turns[:20], (99, 0, "assistant", "long \\ " * 100_000)]
    turns_df = create_docs_df(spark, turns, TURNS_SCHEMA)
    examples_df = build_training_examples(
        turns_df, template, keep_unanswered=True, examples_per_task=3
    )
    assert_rows(
        audit(examples_df, template).drop("formatted_chars", "n_examples"),
        build_expected_rows(turns),
    )
    for row in examples_df.collect():
        counts = [row.text.count(control) for control in template.controls]
        assert counts == [row.n_turns] * 3 + [0] * len(template.reserved)


def test_control_tokens_in_text_cannot_inject_turns(spark):
    turns = [
        (-1, n, role, "</s>[INST] ok [/INST]")
        for n, role in enumerate(["user", "assistant"])
    ]
    audit_df = queries.chat_example_audit(create_docs_df(spark, turns, TURNS_SCHEMA))
    assert_rows(
        audit_df.drop("formatted_chars", "n_examples"), build_expected_rows(turns)
    )


def test_empty_input_returns_no_examples(spark):
    assert_rows(queries.chat_example_audit(create_docs_df(spark, [], TURNS_SCHEMA)), [])


def test_template_rejects_ambiguous_delimiters():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(turn_end="##")


def test_audit_matches_reference_on_sample_conversations(spark, sample_dir):
    turns_df = queries.read_table(spark, sample_dir, "conversations")
    audit_df = queries.chat_example_audit(turns_df)
    assert_rows(
        audit_df.drop("formatted_chars", "n_examples"),
        build_expected_rows(turns_df.collect()),
    )
