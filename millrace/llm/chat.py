"""Format conversations for training while preventing message text from injecting extra turns.

Each turn is rendered, parsed back and compared with its source. A mismatch means the content
conflicts with the template grammar, so the escape level is raised until the turn round-trips.
Content with no conflict is left unchanged. Everything runs as native Spark expressions.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.documents import let, null_to_empty

# Escaping inserts a backslash after a marker's first character. Level 0 escapes nothing, level 1
# escapes markers in the text, and level 2 also escapes text that looks like an escaped marker.
_ESCAPE_LEVELS = range(3)
_TURNS_PER_SEGMENT = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(start role "\\n" text end "\\n")*``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def __post_init__(self):
        suffixes = self.start[1:], self.end[1:]
        reserved = {self.start[0], self.end[0], "\\", "\n"}
        if (
            not all(suffixes)
            or reserved & set("".join(suffixes))
            or self.start == self.end
        ):
            raise ValueError(
                "markers must differ, and have first characters that do not recur"
            )

    def render(self, role: Column, text: Column, level: int) -> Column:
        """Render a turn as a ``(head, body, level)`` struct, without the end marker and newline."""
        if level:
            existing_escapes = r"\\*+" if level > 1 else ""
            text = F.regexp_replace(
                text, self._inside_marker("", existing_escapes), r"\\"
            )
            role = F.url_encode(role)
        head = F.concat(F.lit(self.start), role, F.lit("\n"))
        return F.struct(
            head.alias("head"), text.alias("body"), F.lit(level).alias("level")
        )

    def as_text(self, rendered: Column) -> Column:
        return F.concat(rendered["head"], rendered["body"], F.lit(f"{self.end}\n"))

    def parse(self, formatted: Column) -> Column:
        """Parse ``(role, text)`` turns left to right, stopping at the first grammar violation."""
        start = re.escape(self.start)
        end = re.escape(self.end)
        safe_chars = f"[^{re.escape(self.start[0])}{re.escape(self.end[0])}]++"
        turn_pattern = (
            rf"(?s)\G{start}([^\n]*+\n(?:{safe_chars}|(?!{start}|{end}).)*+){end}\n"
        )

        def parse_turn(content: Column) -> Column:
            role = F.substring_index(content, "\n", 1)
            text = self.unescape(F.substr(content, F.length(role) + 2))
            return F.struct(F.try_url_decode(role).alias("role"), text.alias("text"))

        return F.transform(
            F.regexp_extract_all(formatted, F.lit(turn_pattern), 1), parse_turn
        )

    def unescape(self, body: Column) -> Column:
        unescaped = F.regexp_replace(body, self._inside_marker(r"\\", r"\\*+"), "")
        return F.when(body.contains("\\"), unescaped).otherwise(body)

    def _inside_marker(self, match_pattern: str, skip_pattern: str) -> str:
        return "|".join(
            f"(?<={re.escape(marker[0])}){match_pattern}(?={skip_pattern}{re.escape(marker[1:])})"
            for marker in (self.start, self.end)
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    segment_turns: int | None = _TURNS_PER_SEGMENT,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as conversations, in turn order.

    Returns ``conv_id``, ``segment``, the ``formatted`` text, the escaped turn count ``n_escaped``,
    and a ``loss_mask`` with the ``start`` and ``end`` offsets of each ``trained_role`` message, in
    both characters and UTF-8 bytes. To bound task memory, each range of ``segment_turns`` turn
    numbers becomes one row; concatenating the segments in order gives the full conversation. Pass
    None to get one row per conversation.

    A null role or text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Rows with a
    null id form one conversation. Turns with a null number come last, in a null segment. Ties are
    broken by rendered role and text, and duplicate rows produce duplicate turns. Other columns are
    ignored, and empty input produces an empty result.
    """
    source = F.struct(
        *(
            F.make_valid_utf8(null_to_empty(name)).alias(name)
            for name in ("role", "text")
        )
    )
    rendered = turns.select("conv_id", "turn", source.alias("source")).select(
        "conv_id",
        get_turn_segment(segment_turns).alias("segment"),
        "turn",
        _escape_for_round_trip(F.col("source"), template).alias("rendered"),
        (F.col("source.role") == trained_role).alias("is_trained"),
        F.xxhash64("source").alias("source_hash"),
    )

    segment_window = Window.partitionBy("conv_id", "segment")
    ordered_window = segment_window.orderBy(F.asc_nulls_last("turn"), "rendered")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_text = template.as_text(F.col("rendered"))

    def get_body_span(
        length: Callable[[Column | str], Column], prefix: str
    ) -> list[Column]:
        start = (
            F.sum(length(turn_text)).over(running_window)
            - length(turn_text)
            + length("rendered.head")
        )
        end = start + length("rendered.body")
        return [start.alias(f"{prefix}start"), end.alias(f"{prefix}end")]

    span = F.struct(
        *get_body_span(F.length, ""), *get_body_span(F.octet_length, "byte_")
    )
    turn_struct = F.struct(
        F.row_number().over(ordered_window).alias("place"),
        turn_text.alias("text"),
        F.when(F.col("is_trained"), span).alias("span"),
        "source_hash",
    )
    segments = (
        rendered.select(
            "conv_id", "segment", "rendered.level", turn_struct.alias("turn")
        )
        .groupBy("conv_id", "segment")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.count_if(F.col("level") > 0).alias("n_escaped"),
        )
    )

    def validate_round_trip(formatted: Column) -> Column:
        parsed_hashes = F.transform(
            template.parse(formatted), lambda turn: F.xxhash64(turn)
        )
        error = F.raise_error("a conversation does not parse back into its turns")
        return F.when(parsed_hashes == F.col("turns.source_hash"), formatted).otherwise(
            error
        )

    return segments.select(
        "conv_id",
        "segment",
        let(F.array_join("turns.text", ""), validate_round_trip).alias("formatted"),
        "n_escaped",
        F.array_compact("turns.span").alias("loss_mask"),
    )


def get_turn_segment(segment_turns: int | None = _TURNS_PER_SEGMENT) -> Column:
    """Return the segment number for a row's ``turn``."""
    return (
        F.floor(F.col("turn") / segment_turns)
        if segment_turns
        else F.lit(0).cast("long")
    )


def extract_masked_texts(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the text of each span in a loss mask."""

    def extract_span(content: Column, span: Column) -> Column:
        span_bytes = F.substring(
            content, span["byte_start"] + 1, span["byte_end"] - span["byte_start"]
        )
        return template.unescape(span_bytes.cast("string"))

    return let(
        formatted.cast("binary"),
        lambda content: F.transform(
            loss_mask, lambda span: extract_span(content, span)
        ),
    )


def _escape_for_round_trip(source: Column, template: ChatTemplate) -> Column:
    def keep_if_round_trips(rendered: Column) -> Column:
        return F.when(
            template.parse(template.as_text(rendered)) == F.array(source), rendered
        )

    candidates = (
        template.render(source["role"], source["text"], level)
        for level in _ESCAPE_LEVELS
    )
    error = F.raise_error("no escaping lets a turn parse back under this template")
    return F.coalesce(
        *(let(candidate, keep_if_round_trips) for candidate in candidates), error
    )
