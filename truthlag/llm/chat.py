"""Reconstruct conversations from a chat service's event log and render them for training.

Each event has a ``conv_id``, a sequence number ``seq`` within the conversation, the ``turn`` and
``message_id`` of its message, a ``role``, a ``text`` and one of these values of ``kind``:

    message      starts a message with the text
    delta        appends streamed text
    edit         replaces the text and discards any later turns written so far
    regenerate   same as edit, for a response that is then streamed again
    delete       deletes the message
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from truthlag.functions.constants import let
from truthlag.llm import text as T

_REWRITE_EVENTS = ("edit", "regenerate")
_RESET_EVENTS = ("message", "delete", *_REWRITE_EVENTS)

# Conversations are split into parts of this many turn numbers, so that each part fits in a task.
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Template for a turn: ``opening``, role, ``separator``, text, ``closing``.

    These markers and the ``reserved`` tokens of other tokenizers are escaped in roles and texts:
    a backslash is inserted after their first character, and existing backslashes are doubled.
    The loss covers the texts of ``learned_roles``, plus the closing marker if ``learn_closing``.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_closing: bool = False

    def __post_init__(self) -> None:
        markers = self._controls[:3]
        if any(len(token) < 2 or "\\" in token for token in self._controls):
            raise ValueError(
                "a control string needs two characters and may hold no backslash"
            )
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError(
                "the first character of a marker must not recur inside the markers"
            )
        if sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers):
            raise ValueError("no marker may begin with another")

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self._controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a rendered conversation into an array of (``role``, ``text``) structs."""

        def parse_turn(segment: Column) -> Column:
            content = F.substr(segment, F.lit(len(self.opening) + 1))
            role = self.unescape(F.substring_index(content, self.separator, 1))
            text = self.unescape(F.substring_index(content, self.separator, -1))
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.closing)), ""), parse_turn
        )


def format_events(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Combine ``fold_events`` and ``render_conversations``, shuffling the texts only once."""
    return _render_parts(_fold_parts(events, turns_per_part), template)


def fold_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay the log and return the final messages: conv_id, turn, message_id, role and text.

    Each message takes its last non-null role. Events are folded per part, so even a heavily
    skewed conversation is distributed across many tasks.

    Redelivered events are deduplicated; other ties in ``seq`` sort resets before deltas, then by
    kind and text. A null ``seq`` sorts first and a null ``turn`` last. Null texts and roles become
    empty strings, null ids are valid keys, and deltas with no start event form their own message.
    Unknown kinds and extra columns are ignored. Empty input produces empty output.
    """
    return _fold_parts(events, turns_per_part).drop("part")


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return the ``formatted`` text and its ``loss_spans`` for each ``conv_id`` and ``part``.

    Concatenating the parts in order gives the full conversation. Messages are sorted by ``turn``
    (nulls last), then by ``message_id``, role and text. Null roles and texts become empty strings,
    and duplicate rows are preserved.
    """
    return _render_parts(
        messages.withColumn("part", _partition_key(turns_per_part)), template
    )


def compute_digests(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered conversations and compute counts and hashes of their turns and loss text.

    The digests can be reconciled with the source data. Hashing needs the full text, so unlike
    rendering this collects all parts of a conversation into a single row.
    """
    formatted = F.col("formatted")

    def extract_loss_text(span: Column) -> Column:
        return template.unescape(
            F.substr(formatted, span.start + 1, span.end - span.start)
        )

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed_part = F.struct(
        "part",
        F.transform(template.parse(formatted), serialize_turn).alias("turns"),
        F.concat_ws("", F.transform("loss_spans", extract_loss_text)).alias("loss"),
    )
    conversations = rendered.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_part)).alias("parts"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
    )
    turns = F.flatten("parts.turns")
    loss_text = F.concat_ws("", "parts.loss")
    return conversations.select(
        "conv_id",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.concat_ws("", turns), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _turn_sort_key() -> Column:
    return F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1))


def _partition_key(turns_per_part: int) -> Column:
    part_index = F.call_function("div", _turn_sort_key(), F.lit(turns_per_part))
    return F.struct("conv_id", part_index.alias("part"))


def _fold_parts(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the final messages, partitioned by ``part``. Only rewrites affect later parts."""
    message_keys = ["part", "conv_id", "turn", "message_id"]
    kind = F.col("kind")
    event_log = events.filter(kind.isin("delta", *_RESET_EVENTS)).select(
        _partition_key(turns_per_part).alias("part"),
        *message_keys[1:],
        F.coalesce(F.col("seq").cast("bigint"), F.lit(-(2**63))).alias("seq"),
        (kind == "delta").alias("appends"),
        "kind",
        T.coalesce_text("text").alias("text"),
        "role",
    )
    history = F.sort_array(
        F.collect_set(F.struct("seq", "appends", "kind", "text", "role"))
    )
    histories = (
        event_log.repartition("part")
        .groupBy(*message_keys)
        .agg(history.alias("history"))
    )
    states = histories.select(
        *message_keys, F.inline(F.array(_fold_message_events(F.col("history"))))
    )

    preceding_frame = Window.unboundedPreceding, -1
    earlier_parts = (
        Window.partitionBy("part.conv_id").orderBy("part").rowsBetween(*preceding_frame)
    )
    earlier_turns = (
        Window.partitionBy("part")
        .orderBy(_turn_sort_key())
        .rangeBetween(*preceding_frame)
    )
    rewrites = event_log.groupBy("part").agg(
        F.max(F.when(kind.isin(*_REWRITE_EVENTS), event_log.seq)).alias("seq")
    )
    prior_rewrites = rewrites.select(
        "part", F.max("seq").over(earlier_parts).alias("carried")
    ).dropna()
    return (
        states.join(prior_rewrites, "part", "left")
        .withColumn(
            "cut", F.greatest("carried", F.max("rewritten").over(earlier_turns))
        )
        .filter("not deleted and (cut is null or started >= cut)")
        .select(*message_keys, "role", "text")
    )


def _render_parts(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    role = T.coalesce_text("role")
    text = T.coalesce_text("text")
    header = F.concat(
        F.lit(template.opening), template.escape(role), F.lit(template.separator)
    )
    turn_struct = F.struct(
        _turn_sort_key().alias("place"),
        "message_id",
        header.alias("head"),
        F.concat(template.escape(text), F.lit(template.closing)).alias("body"),
        role.isin(*template.learned_roles).alias("learned"),
    )
    parts = messages.groupBy("part").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )

    turns = F.col("turns")
    masked_suffix_len = 0 if template.learn_closing else len(template.closing)

    def build_loss_span(end: Column, i: Column) -> Column:
        start = end - F.length(turns[i]["body"])
        return F.when(turns[i]["learned"], T.span(start, end - masked_suffix_len))

    rendered_turns = F.transform(
        turns, lambda turn: F.concat(turn["head"], turn["body"])
    )
    end_offsets = T.prefix_sums(
        F.transform(rendered_turns, lambda turn: F.length(turn))
    )
    return parts.select(
        "part.*",
        F.concat_ws("", rendered_turns).alias("formatted"),
        F.array_compact(F.transform(end_offsets, build_loss_span)).alias("loss_spans"),
    )


def _fold_message_events(history: Column) -> Column:
    """Fold a message's sorted events into its final state: the last reset plus later deltas."""
    reset_indices = F.transform(history, lambda event, i: F.when(~event["appends"], i))
    rewrites = F.filter(history, lambda event: event["kind"].isin(*_REWRITE_EVENTS))
    role = F.try_element_at(F.array_compact(history["role"]), F.lit(-1))

    def build_state(reset_index: Column) -> Column:
        return F.struct(
            T.coalesce_text(role).alias("role"),
            F.concat_ws(
                "", F.slice(history["text"], reset_index + 1, F.size(history))
            ).alias("text"),
            history[reset_index]["seq"].alias("started"),
            (history[reset_index]["kind"] == "delete").alias("deleted"),
            F.array_max(rewrites["seq"]).alias("rewritten"),
        )

    return let(F.zeroifnull(F.array_max(reset_indices)), build_state)
