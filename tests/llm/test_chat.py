"""Tests for building training examples from conversations. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from orderloom.errors import InvalidArgument
from orderloom.llm.chat import ChatTemplate, expand_replies
from orderloom.llm.chat_audit import compute_conversation_digests
from tests.llm.corpora import row_multiset, with_conflicting_columns
from tests.support import make_df

CHATML = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")


def make_turns_df(spark, rows):
    schema = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
    return with_conflicting_columns(make_df(spark, rows, **schema))


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    expected = Counter()
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        expected[conv_id, len(turns), digests[0], len(loss_text), digests[1]] += 1
    return expected


def test_each_reply_becomes_an_example_with_loss_on_that_reply_only(spark):
    reply = "é\N{GRINNING FACE}"
    messages = [
        ("user", "a"),
        ("assistant", reply),
        ("user", "c"),
        ("assistant", "</s>"),
    ]
    rows = [
        (1, turn, *message) for turn, message in enumerate([*messages, ("user", "bye")])
    ]
    actual = (
        expand_replies(make_turns_df(spark, reversed(rows)))
        .orderBy("example")
        .collect()
    )
    first = "<|user|>\na</s>\n<|assistant|>\né\N{GRINNING FACE}</s>\n"
    second = f"{first}<|user|>\nc</s>\n<|assistant|>\n<\\/s></s>\n"
    assert [row.text for row in actual] == [
        first,
        second,
        f"{second}<|user|>\nbye</s>\n",
    ]
    assert [row.text[row.loss_start : row.loss_end] for row in actual[:2]] == [
        messages[1][1],
        "<\\/s>",
    ]
    assert (actual[2].loss_start, actual[2].loss_end, actual[2].is_last) == (
        None,
        None,
        True,
    )


@pytest.mark.parametrize(
    ("template", "turns_per_part"), [(ChatTemplate(), 1024), (CHATML, 3)]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template, turns_per_part):
    rng = random.Random(2)
    fragments = [*template.controls, *"\\<|>/s$1\n\r é", "\\\\"]
    rows = [
        (
            rng.choice([None, *range(25)]),
            rng.choice([None, -4, *range(12)]),
            rng.choice(
                [None, "", "user", "assistant", "assistant", "system", "|>\n<", ">|"]
            ),
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randrange(9)))] * 5]
            ),
        )
        for _ in range(250)
    ]
    rows += [
        *rows[:20],
        (30, 0, "user", "alone"),
        (31, 0, "assistant", "long </s>" * 100_000),
    ]
    examples_df = expand_replies(make_turns_df(spark, rows), template, turns_per_part)
    digests_df = compute_conversation_digests(examples_df, template).drop(
        "formatted_chars", "n_examples"
    )
    assert row_multiset(digests_df) == expected_digests(rows)
    assert row_multiset(
        compute_conversation_digests(examples_df.repartition(7), template),
        *digests_df.columns,
    ) == row_multiset(digests_df)
    final_text = "".join(row.text for row in examples_df.filter("is_last").collect())
    assert final_text.count(template.turn_end) == len(rows)
    assert not any(token in final_text for token in template.reserved)


@pytest.mark.parametrize("numbers", [40, 3])
def test_long_conversation_parts_concatenate_to_unsplit_examples(spark, numbers):
    rows = [
        (1, n % numbers, "assistant" if n % 7 in (2, 3) else "user", str(n))
        for n in range(40)
    ]
    turns_df = make_turns_df(spark, rows)

    def reassemble_examples(turns_per_part):
        texts, loss_starts = defaultdict(str), {}
        for row in (
            expand_replies(turns_df, turns_per_part=turns_per_part)
            .orderBy("part")
            .collect()
        ):
            assert row.text.count("</s>") <= turns_per_part
            if row.loss_start is not None:
                loss_starts[row.example] = len(texts[row.example]) + row.loss_start
            texts[row.example] += row.text
        return texts, loss_starts

    assert reassemble_examples(4) == reassemble_examples(100)


@pytest.mark.parametrize("turn_end", ["#", "###", "a\\b"])
def test_rejects_ambiguous_turn_end_marker(turn_end):
    with pytest.raises(InvalidArgument):
        ChatTemplate(turn_end=turn_end)


def test_empty_input_returns_no_rows(spark):
    assert not compute_conversation_digests(
        expand_replies(make_turns_df(spark, []))
    ).collect()
