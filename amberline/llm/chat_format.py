"""Convert conversations into training examples by prefix-target expansion.

Each assistant turn produces an example containing all turns up to and including it, with the loss computed only on
that reply. Each conversation is rendered once, in a single shuffle, and its examples are prefixes of that transcript.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lead,
    length,
    lit,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from amberline.llm.documents import index_range, null_to_empty

# Output size is quadratic in conversation length, so long conversations are split into chunks of this many examples.
EXAMPLES_PER_TASK = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Within a role or text, these markers and the ``reserved`` strings of other templates are escaped by inserting a
    backslash after their first character. Already escaped occurrences get one more backslash, so escaping is reversible.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            is_prefix = sum(other.startswith(control) for other in self.controls) > 1
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"{control!r} could overlap another control string or its own escape"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._openers(r"\\*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._openers(r"\\+") + r"\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of structs with unescaped ``role`` and ``text``."""
        raw_turns = split(formatted, re.escape(self.turn_end))

        def parse_turn(raw_turn: Column) -> Column:
            parts = split(
                substr(raw_turn, lit(len(self.turn_start) + 1)),
                re.escape(self.text_start),
            )
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return transform(
            F.filter(raw_turns, lambda raw_turn: raw_turn != ""), parse_turn
        )

    def _openers(self, backslash_pattern: str) -> str:
        """Build a regex that captures a control string's first character when ``backslash_pattern`` follows it."""
        return "({})".format(
            "|".join(
                f"{re.escape(c[0])}(?={backslash_pattern}{re.escape(c[1:])})"
                for c in self.controls
            )
        )


def build_training_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per ``trained_role`` turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``n_turns``, the formatted ``text``, the loss mask as zero-based code point offsets
    ``loss_start`` and ``loss_end`` (exclusive), and ``is_whole``, which is true if it covers the entire conversation.
    Turns after the last reply are dropped; ``keep_unanswered`` adds an example for them with an empty loss mask.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows count as separate turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Nothing is truncated, so
    each conversation, like its last example, must fit in a single string. Other columns are ignored.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty().alias("text"),
    )
    is_reply = col("role") == trained_role
    conversations = _build_transcripts(turns, template, is_reply, keep_unanswered)
    if (
        not turns.filter(is_reply)
        .groupBy("conv_id")
        .count()
        .filter(col("count") > EXAMPLES_PER_TASK)
        .isEmpty()
    ):
        conversations = _repartition_long_conversations(conversations)
    examples = conversations.select("conv_id", "transcript", inline("cuts"))
    text = substring("transcript", 1, col("end").cast("int")).alias("text")
    return examples.select(
        "conv_id", "n_turns", text, "loss_start", "loss_end", "is_whole"
    )


def extract_trained_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    return template.unescape(substring("text", start + 1, end - start))


def _build_transcripts(
    turns: DataFrame, template: ChatTemplate, is_reply: Column, keep_unanswered: bool
) -> DataFrame:
    """Return each conversation's full ``transcript`` and the offsets of its examples in ``cuts``."""
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.text_start)
    )
    # Repartition before rendering to avoid shuffling both the raw and the rendered text.
    rendered = turns.repartition("conv_id").withColumn(
        "body", template.escape(col("text"))
    )
    rendered = rendered.withColumn(
        "rendered", concat(header, "body", lit(template.turn_end))
    )
    turns_with_offsets = rendered.withColumns(
        {
            "n_turns": row_number().over(turn_window).cast("long"),
            "end": F.sum(length("rendered")).over(
                turn_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "is_whole": lead("role").over(turn_window).isNull(),
        }
    )
    loss_end = col("end") - len(template.turn_end)
    loss_start = loss_end - when(is_reply, length("body")).otherwise(0)
    example_bounds = struct(
        "n_turns",
        "end",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_whole",
    )
    return turns_with_offsets.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "rendered")))["rendered"], ""
        ).alias("transcript"),
        sort_array(
            collect_list(
                when(is_reply | (col("is_whole") & keep_unanswered), example_bounds)
            )
        ).alias("cuts"),
    )


def _repartition_long_conversations(conversations: DataFrame) -> DataFrame:
    is_long = size("cuts") > EXAMPLES_PER_TASK
    chunk_index = explode(
        index_range(ceil(size("cuts") / EXAMPLES_PER_TASK).cast("int"))
    )
    chunk_bounds = F.slice(
        "cuts", col("share") * EXAMPLES_PER_TASK + 1, EXAMPLES_PER_TASK
    )
    chunks = (
        conversations.filter(is_long)
        .withColumn("share", chunk_index)
        .withColumn("cuts", chunk_bounds)
    )
    # An explicit partition count prevents AQE from coalescing these small partitions.
    n_partitions = int(
        conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return conversations.filter(~is_long).unionByName(
        chunks.repartition(n_partitions, "conv_id", "share").drop("share")
    )
