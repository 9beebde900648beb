"""Tests for chat event folding and template rendering. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from truthlag.llm.chat import (
    ChatTemplate,
    compute_digests,
    fold_events,
    format_events,
    render_conversations,
)

EVENTS_SCHEMA = "conv_id long, seq long, turn long, message_id long, kind string, role string, text string"
MESSAGES_SCHEMA = "conv_id long, turn long, message_id long, role string, text string"


def replay_events(events):
    """Replay one conversation's events in order and return the final text of each visible turn."""
    text_by_turn, deleted_turns = {}, set()
    for _, _, turn, _, kind, _, text in events:
        if kind != "delta":
            text_by_turn[turn] = ""
            deleted_turns = (
                deleted_turns | {turn} if kind == "delete" else deleted_turns - {turn}
            )
        if kind in ("edit", "regenerate"):
            deleted_turns |= {
                later_turn for later_turn in text_by_turn if later_turn > turn
            }
        text_by_turn[turn] = text_by_turn.get(turn, "") + text
    return {
        turn: text for turn, text in text_by_turn.items() if turn not in deleted_turns
    }


def test_fold_matches_replay_with_out_of_order_and_duplicate_events(spark):
    rng = random.Random(1)
    event_log = []
    expected = []
    for conv_id in range(60):
        kinds = rng.choices(
            ["message", "delta"] * 7 + ["edit", "regenerate", "delete"], k=25
        )
        events = [
            (
                conv_id,
                seq,
                rng.choice([0, 1, 2, 63, 64, 500]),
                0,
                kind,
                "user",
                f"<{seq}>",
            )
            for seq, kind in enumerate(kinds)
        ]
        event_log += events + events[::4]
        expected += [
            (conv_id, turn, 0, "user", text)
            for turn, text in replay_events(events).items()
        ]
    rng.shuffle(event_log)
    assert_rows_equal(
        fold_events(make_df(spark, EVENTS_SCHEMA, event_log), turns_per_part=64),
        expected,
    )


def test_handles_edge_case_events(spark):
    events = [
        (None, 5, 0, None, "delta", None, "b"),
        (None, None, 0, None, "message", "user", "a"),
        (None, 6, 0, None, "typing", "user", "?"),
        (1, 1, None, 1, "delta", None, "y"),
        (1, 1, None, 1, "delta", None, "x"),
        (1, 1, None, 1, "edit", None, None),
        (2, 1, 0, 0, None, "user", "?"),
    ]
    event_log = make_df(spark, EVENTS_SCHEMA, events).withColumns(
        dict.fromkeys(["history", "part"], F.lit(1))
    )
    assert_rows_equal(
        fold_events(event_log), [(None, 0, None, "user", "ab"), (1, None, 1, "", "xy")]
    )
    assert compute_digests(format_events(event_log.limit(0))).isEmpty()


def test_formatting_shuffles_text_column_once(spark, capsys):
    formatted = format_events(
        make_df(spark, EVENTS_SCHEMA, [(1, 0, 0, 0, "message", "user", "a")])
    )
    formatted.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\n(.*)", capsys.readouterr().out)
    assert (
        len(exchange_inputs) == 3
        and sum("text" in columns for columns in exchange_inputs) == 1
    )
    assert_rows_equal(formatted, [(1, 0, "<|im_start|>user<|im_sep|>a<|im_end|>", [])])


def test_renders_conversation_with_loss_spans(spark):
    rows = [(1, 1, 0, "assistant", "a\\b"), (1, 0, 0, "user", "</s>[INST]")]
    ((formatted, spans),) = collect_rows(
        render_conversations(
            make_df(spark, MESSAGES_SCHEMA, rows), ChatTemplate(learn_closing=True)
        ).drop("conv_id", "part")
    )
    assert formatted == (
        r"<|im_start|>user<|im_sep|><\/s>[\INST]<|im_end|>"
        r"<|im_start|>assistant<|im_sep|>a\\b<|im_end|>"
    )
    assert [formatted[span["start"] : span["end"]] for span in spans] == [
        r"a\\b<|im_end|>"
    ]


def test_adversarial_texts_round_trip_across_parts(spark):
    rng, template = random.Random(2), ChatTemplate()
    markers = [template.opening, template.separator, template.closing]
    fragments = [*markers, *template.reserved, *"\\\n<|[ $\U0001f377", "<|im_end", "|>"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (0, 0, 0, "assistant", "long " * 200_000),
        (0, 1, 0, None, None),
        (0, 1, 0, None, None),
    ]
    rows += [
        (
            conv_id,
            turn,
            0,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for conv_id in range(1, 40)
        for turn in [*range(rng.randrange(9)), None]
    ]
    turns_by_conv = defaultdict(list)
    for conv_id, _, _, role, text in rows:
        turns_by_conv[conv_id].append((role or "", text or ""))
    expected = []
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        expected.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))

    rendered = render_conversations(
        make_df(spark, MESSAGES_SCHEMA, rows[::-1]), turns_per_part=3
    )
    assert_rows_equal(compute_digests(rendered).drop("formatted_chars"), expected)
    full_text = "".join(text for (text,) in collect_rows(rendered.select("formatted")))
    assert (
        full_text.count("<|") == 3 * len(rows)
        and "[INST]" not in full_text
        and "</s>" not in full_text
    )


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(opening="###")
