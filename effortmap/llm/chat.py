"""Chat formatting by prefix-target expansion, using only column expressions.

Each assistant turn becomes a separate example: the preceding turns are the context, and the loss
covers only that reply.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Within roles and texts, ``escape`` is inserted after the first character of each marker and
    ``reserved`` string, and ``escape`` itself is doubled. This stops content from injecting a turn.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        controls = self.controls
        if len(self.escape) != 1 or any(self.escape in control for control in controls):
            raise ValueError(
                "escape must be one character that no control string holds"
            )
        if min(map(len, controls)) < 2 or len(set(controls)) < len(controls):
            raise ValueError(
                "control strings must differ and have two characters or more"
            )
        if any(
            a[0] in b[1:] or (a != b and a.startswith(b))
            for a in controls
            for b in controls
        ):
            raise ValueError("control strings must not be able to overlap")

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never appear in escaped text."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escaped(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        text = F.replace(text, F.lit(self.escape), F.lit(2 * self.escape))
        for control in self.controls:
            text = F.replace(
                text, F.lit(control), F.lit(control[0] + self.escape + control[1:])
            )
        return text

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by :meth:`escaped`."""
        return F.regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")

    def turns_of(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (``role``, ``text``) structs."""

        def parse(turn: Column) -> Column:
            body = F.substr(turn, F.lit(len(self.turn_start) + 1))
            role, text = (
                F.split_part(body, F.lit(self.text_start), F.lit(n)) for n in (1, 2)
            )
            return F.struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse
        )


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    train_turn_end: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per reply from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``n_turns``, the formatted ``text``, and the loss span
    ``[loss_start, loss_stop)`` in zero-based code points. The span covers the reply, plus its end
    marker if ``train_turn_end`` is set. ``is_whole`` flags examples that contain the full
    conversation. With ``keep_unanswered``, a conversation that does not end in a reply produces an
    extra example with all its turns and an empty loss span.

    Null roles and texts are treated as empty. Rows are ordered by turn (nulls last), then role and
    text; duplicate rows are kept as separate turns. Rows with a null id form one conversation.
    Empty input produces no examples, and extra columns are ignored.

    Turns are shuffled once, before expansion. A task holds one conversation in memory at a time,
    which is no larger than that conversation's last example.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    header = F.concat(F.lit(template.turn_start), template.escaped(F.col("role")))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turns_with_offsets = (
        turns.select("conv_id", "turn", role, text)
        .repartition("conv_id")
        .withColumn(
            "body", F.concat(template.escaped(F.col("text")), F.lit(template.turn_end))
        )
        .withColumn("written", F.concat(header, F.lit(template.text_start), "body"))
        .select(
            "conv_id",
            "written",
            F.count("*").over(running_window).alias("n_turns"),
            F.sum(F.length("written")).over(running_window).alias("stop"),
            F.length("body").alias("body_chars"),
            (F.col("role") == trained_role).alias("is_reply"),
        )
    )
    formatted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "written")))[
        "written"
    ]
    conversations = turns_with_offsets.groupBy("conv_id").agg(
        F.array_join(formatted_turns, "").alias("transcript"),
        F.count("*").alias("all_turns"),
        F.collect_list(F.struct("n_turns", "stop", "body_chars", "is_reply")).alias(
            "cuts"
        ),
    )

    stop, is_reply = F.col("stop"), F.col("is_reply")
    is_whole = F.col("n_turns") == F.col("all_turns")
    excluded_chars = 0 if train_turn_end else len(template.turn_end)
    return (
        conversations.select("conv_id", "transcript", "all_turns", F.inline("cuts"))
        .filter(is_reply | (is_whole & F.lit(keep_unanswered)))
        .select(
            "conv_id",
            "n_turns",
            F.left("transcript", stop.cast("int")).alias("text"),
            F.when(is_reply, stop - F.col("body_chars"))
            .otherwise(stop)
            .alias("loss_start"),
            F.when(is_reply, stop - excluded_chars).otherwise(stop).alias("loss_stop"),
            is_whole.alias("is_whole"),
        )
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text in an example's loss span."""
    loss_text = F.expr("substr(text, int(loss_start) + 1, int(loss_stop - loss_start))")
    return template.unescaped(loss_text)
