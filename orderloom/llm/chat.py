"""Convert conversations into training examples, one per assistant reply.

An example contains every turn up to its reply, and only that reply is trainable. No task collects
a whole conversation: turns are bucketed by turn number, and an example that spans several buckets
is emitted as one row per bucket.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from orderloom.errors import InvalidArgument
from orderloom.llm.rows import text_or_empty
from orderloom.operators.skew import lookup_join
from orderloom.sources.files import create_scratch_folder
from orderloom.sources.parquet import write_table

TURNS_PER_PART = 1024

_MAX_LONG = 2**63 - 1
_PREFIX_CHARS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``role_end``, newline, text, ``turn_end``, newline.

    Inside roles and texts, these markers and the ``reserved`` strings are escaped with a backslash
    after their first character, and backslashes are doubled. This prevents a text from terminating
    its turn or injecting another.
    """

    turn_start: str = "<|"
    role_end: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trainable_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise InvalidArgument(
                "a control string has two characters or more, and no backslash"
            )
        for marker in (self.role_end, self.turn_end):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise InvalidArgument(
                    f"{marker!r} ends as it starts, so a text could run into it"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings that must be escaped inside a role or text."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in ``text``."""
        patterns = [f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls]
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Remove the escaping added by ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        """Build the role header that precedes a turn's text."""
        return concat(
            lit(self.turn_start), self.escape(role), lit(f"{self.role_end}\n")
        )

    def render(self, role: Column, text: Column) -> Column:
        """Format a single turn."""
        return concat(self.header(role), self.escape(text), lit(f"{self.turn_end}\n"))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array with the ``role`` and ``text`` of each turn."""
        start, separator, end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end)
        )
        turn_pattern = lit(f"(?s){start}(.*?){separator}\n(.*?){end}\n")
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


def expand_replies(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build one example per reply in ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``example`` (0-based), ``is_last``, ``part`` (0-based), the conversation's
    number of ``parts``, ``text``, and the trainable span of that text as 0-based code point offsets
    ``loss_start`` and ``loss_end`` (exclusive). An example is the concatenation of its parts. It
    has a single part unless its turn numbers cross a multiple of ``turns_per_part`` or a bucket
    exceeds that many rows. Context-only parts have null offsets. Turns after the last reply are
    kept in an extra example with no trainable text.

    Every row is a turn, including duplicates. Turns are ordered by number (nulls last), then by
    role and text. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored.
    """
    if turns_per_part < 1:
        raise InvalidArgument("a part holds at least one turn")
    bucketed_df = _assign_turn_buckets(turns_df, turns_per_part)
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    reply_positions = transform(
        "turns",
        lambda turn, index: when(turn["role"] == template.trainable_role, index + 1),
    )
    rendered_df = (
        bucketed_df.groupBy("cell")
        .agg(sorted_turns.alias("turns"))
        .select(
            "cell",
            transform("turns", lambda t: template.render(t["role"], t["text"])).alias(
                "rendered"
            ),
            array_compact(reply_positions).alias("turns_up_to_reply"),
        )
    )
    # A bucket is truncated at the reply in its own examples, and included in full in later ones.
    parts_df = rendered_df.join(
        _number_parts(bucketed_df, template), "cell"
    ).withColumn("example", explode(sequence("first_example", "last_example")))
    reply_position = get("turns_up_to_reply", expr("int(example - first_example)"))
    text = array_join(
        F.slice("rendered", 1, coalesce(reply_position, F.size("rendered"))), ""
    )
    reply_chars = length(get("rendered", reply_position - 1))
    header_chars = length(template.header(lit(template.trainable_role)))
    text_chars = when(isnotnull("reply_chars"), length("text").cast("long"))
    return parts_df.withColumns({"text": text, "reply_chars": reply_chars}).select(
        "cell.conv_id",
        "example",
        expr("example = last_example AS is_last"),
        "part",
        "parts",
        "text",
        (text_chars - col("reply_chars") + header_chars).alias("loss_start"),
        (text_chars - len(template.turn_end) - 1).alias("loss_end"),
    )


def _assign_turn_buckets(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a bucket key, ``cell``, that preserves turn order within a conversation.

    Buckets that are oversized due to duplicate turn numbers are split by turn, role and text prefix.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(_MAX_LONG))
    bucket = call_function("div", turn_number, lit(turns_per_part)).alias("stretch")
    bucketed_df = turns_df.select(
        struct(col("conv_id").cast("long").alias("conv_id"), bucket).alias("cell"),
        turn_number.alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    sizes_df = bucketed_df.groupBy("cell").count().filter(col("count") > turns_per_part)
    oversized = write_table(
        sizes_df, create_scratch_folder(turns_df.sparkSession, "crowded-stretches")
    )
    if not oversized.count:
        return bucketed_df
    subkey = struct(
        "turn", "role", substring("text", 1, _PREFIX_CHARS).alias("opening")
    )
    split_key = col("cell").withField("place", when(isnotnull("count"), subkey))
    joined_df = lookup_join(
        bucketed_df, oversized.rows, ["cell"], "left", ["turn", "text"]
    )
    return joined_df.withColumn("cell", split_key).drop("count")


def _number_parts(bucketed_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each bucket's ``part`` number and the range of examples that include it."""
    is_reply = col("role") == template.trainable_role
    counts_df = bucketed_df.groupBy("cell").agg(
        count_if(is_reply).alias("replies"),
        F.max(struct("turn", "role")).alias("final"),
    )
    running_window = Window.partitionBy("cell.conv_id").orderBy("cell")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ends_with_reply = (
        F.max("final").over(full_window)["role"] == template.trainable_role
    )
    return counts_df.select(
        "cell",
        (row_number().over(running_window) - 1).alias("part"),
        count("*").over(full_window).alias("parts"),
        (F.sum("replies").over(running_window) - col("replies")).alias("first_example"),
        (F.sum("replies").over(full_window) - ends_with_reply.cast("long")).alias(
            "last_example"
        ),
    )
