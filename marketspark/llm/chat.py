"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a separate training example: all earlier turns are its context, and
the loss mask covers only that reply. This module uses only built-in Spark functions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    inline,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from marketspark.functions.values import alias_columns
from marketspark.operators.joins import union_by_name
from marketspark.session import get_shuffle_partitions


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start``, its role, ``text_start``, its text and ``turn_end``.

    Markers, ``reserved`` control strings and backslashes inside a role or text are escaped by
    inserting a backslash after their first character. This prevents a message from injecting a
    turn, and is always reversible.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        markers = self.controls[:3]
        suffixes = [
            marker[start:] for marker in markers for start in range(1, len(marker))
        ]
        has_nested = sum(
            inner in outer for inner in markers for outer in markers
        ) > len(markers)
        if has_nested or any(
            marker.startswith(suffix) for marker in markers for suffix in suffixes
        ):
            raise ValueError(
                "the markers must not overlap, or turns could not be told apart"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(map(re.escape, (*self.controls, "\\")))
        return regexp_replace(text, f"(?s)(?={control_pattern})(.)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def heading(self, role: Column) -> Column:
        return concat(lit(self.turn_start), self.escape(role), lit(self.text_start))

    def render(self, turn: Column) -> Column:
        return concat(
            self.heading(turn["role"]), self.escape(turn["text"]), lit(self.turn_end)
        )

    def parse(self, formatted: Column) -> Column:
        """Extract the ``role`` and ``text`` of every turn from formatted text."""

        def extract_between(opening: str, closing: str) -> Column:
            pattern = lit(f"(?s){re.escape(opening)}(.*?){re.escape(closing)}")
            return transform(regexp_extract_all(formatted, pattern), self.unescape)

        roles = extract_between(self.turn_start, self.text_start)
        texts = extract_between(self.text_start, self.turn_end)
        return zip_with(
            roles,
            texts,
            lambda role, text: struct(*alias_columns(role=role, text=text)),
        )


def build_training_examples(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), **options: object
) -> DataFrame:
    """Build one training example per reply.

    Returns ``conv_id``, ``n_turns``, ``text``, ``loss_start``, ``loss_end`` and ``is_last``. The
    text holds the first ``n_turns`` turns, ending with the reply. The loss mask is the zero-based
    code point range ``[loss_start, loss_end)``. ``is_last`` marks the longest example of each
    conversation. See ``build_examples_by_length`` for the options.

    Turns are read from ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    A null role or text is treated as empty, and null ids form one conversation. Null turn numbers
    sort last, ties are broken by role and then text, and duplicate rows count as separate turns.
    """
    return union_by_name(build_examples_by_length(turns, template, **options))


def build_examples_by_length(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_task: int = 32,
) -> list[DataFrame]:
    """Build training examples as two DataFrames, for short and long conversations respectively.

    Each conversation is collected into one row, since its last example must fit in one anyway.
    Short conversations are expanded within their partition, so regrouping their examples needs no
    shuffle. Expanding a long one is quadratic in its length, so it is distributed across tasks. With
    ``keep_unanswered``, a conversation that does not end with a reply also yields one example with
    an empty mask. See ``build_training_examples`` for the output columns.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    turn = struct(
        *alias_columns(unnumbered=isnull("turn"), turn="turn", role=role, text=text)
    )
    sorted_turns_df = turns.groupBy("conv_id").agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def build_target(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == target_role
        is_last_turn = index + 1 == size("turns")
        target = struct(*alias_columns(n_turns=index + 1, is_reply=is_reply))
        return when(is_reply | (is_last_turn & lit(keep_unanswered)), target)

    targets = array_compact(transform("turns", build_target))
    rendered = transform("turns", template.render)
    conversations_df = sorted_turns_df.select(
        "conv_id", *alias_columns(rendered=rendered, targets=targets)
    )
    conversations_df = conversations_df.withColumn(
        "most_turns", array_max("targets.n_turns")
    )
    is_long = size("targets") > examples_per_task
    subsets = conversations_df.filter(~is_long), _split_conversations(
        conversations_df.filter(is_long), examples_per_task
    )
    return [
        _explode_examples(subset_df, template, target_role) for subset_df in subsets
    ]


def audit(examples: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Compute per-conversation counts and checksums from the examples' texts and loss masks.

    ``n_turns`` and ``turns_sha256`` describe the longest example, as lines of role and text.
    ``loss_chars`` and ``loss_sha256`` describe all text under the loss mask, unescaped and in order.
    ``formatted_chars`` is the total length of all ``n_examples`` examples.
    """
    start = col("loss_start")
    end = col("loss_end")
    masked_text = template.unescape(substring("text", start + 1, end - start))
    turns = when(col("is_last"), template.parse(col("text")))
    parsed_df = examples.select(
        "conv_id", *alias_columns(chars=length("text"), masked=masked_text, turns=turns)
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    loss_text = array_join(
        sort_array(collect_list(struct("chars", "masked")))["masked"], ""
    )
    digests = alias_columns(
        n_turns=array_size("turns"), digest=sha2(array_join(lines, ""), 256)
    )
    return (
        parsed_df.select("*", *digests)
        .groupBy("conv_id")
        .agg(
            F.max("n_turns").cast("long").alias("n_turns"),
            F.max("digest").alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            F.sum("chars").alias("formatted_chars"),
            count("*").alias("n_examples"),
        )
    )


def _split_conversations(conversations: DataFrame, chunk_size: int) -> DataFrame:
    """Split conversations into rows of up to ``chunk_size`` targets and the turns they need."""
    chunk_starts = explode(sequence(lit(1), size("targets"), lit(chunk_size)))
    return (
        conversations.withColumn("first", chunk_starts)
        .withColumn("targets", F.slice("targets", col("first"), chunk_size))
        .withColumn("rendered", F.slice("rendered", 1, array_max("targets.n_turns")))
        .repartition(
            get_shuffle_partitions(conversations.sparkSession), "conv_id", "first"
        )
    )


def _explode_examples(
    conversations: DataFrame, template: ChatTemplate, target_role: str
) -> DataFrame:
    n_turns = col("n_turns")
    loss_end = length("text") - len(template.turn_end)
    markup_length = length(template.heading(lit(target_role))) + len(template.turn_end)
    reply_length = when(
        col("is_reply"), length(element_at("rendered", n_turns)) - markup_length
    )
    mask_columns = alias_columns(
        loss_start=loss_end - zeroifnull(reply_length), loss_end=loss_end
    )
    is_last = (n_turns == col("most_turns")).alias("is_last")
    return (
        conversations.select("*", inline("targets"))
        .withColumn("text", array_join(F.slice("rendered", 1, n_turns), ""))
        .select("conv_id", "n_turns", "text", *mask_columns, is_last)
    )
