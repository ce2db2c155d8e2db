"""Format chats with a loss mask and parse them back losslessly, using only Spark expressions.

    <s>[INST]user[/INST]Hello<sep>Anyone there?</s>[INST]assistant[/INST]Yes.</s>

Consecutive turns with the same role are merged into one message, delimited by a separator. A
control string inside a text is escaped by inserting a backslash after its first character, in
addition to any backslashes already there. All other text is unchanged.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    inline,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from reeltally.llm.frames import with_position
from reeltally.plans.workspace import materialize

_TURN_ORDER = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings used to format a chat.

    To keep escaping reversible, none may be a prefix of another or contain a backslash, and their
    first characters may not appear at any later position in a control string.
    """

    begin: str = "<s>"
    role_open: str = "[INST]"
    role_close: str = "[/INST]"
    separator: str = "<sep>"
    end: str = "</s>"

    def __post_init__(self) -> None:
        controls = astuple(self)
        reserved = {control[:1] for control in controls}
        if any(
            len(c) < 2 or "\\" in c or reserved & set(c[1:]) for c in controls
        ) or any(
            control.startswith(other) for control, other in permutations(controls, 2)
        ):
            raise ValueError("these control strings cannot be escaped reversibly")

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._openers(backslashes=0), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._openers(backslashes=1) + r"\\", "$1")

    def _openers(self, backslashes: int) -> str:
        """Build a regex that captures the first character of a control string.

        `backslashes` is the minimum number of backslashes between that character and the rest.
        """
        escapes = rf"\\{{{backslashes},}}+"
        patterns = (
            f"{re.escape(c[0])}(?={escapes}{re.escape(c[1:])})" for c in astuple(self)
        )
        return f"({'|'.join(patterns)})"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 4096,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `segment`, `text`, `loss`.

    `loss` lists the zero-based `start` and `length`, in UTF-8 bytes, of each text whose role is in
    `loss_roles`. A conversation of up to `segment_turns` turns produces a single row, segment 0.
    Longer ones are split every `segment_turns` turns and distributed across tasks. Concatenating
    their segments, numbered from 0, reproduces the unsplit text exactly.

    Turns are sorted by `turn`, nulls last, with ties broken by role and text; only their relative
    order matters. A null role or text is treated as empty, duplicate rows are kept as separate
    turns, and rows with a null `conv_id` form one conversation. Texts are never truncated. Other
    columns are ignored, and empty input produces empty output.
    """
    short_df, long_df = _format_short_and_long_chats(
        turns, template, loss_roles, segment_turns
    )
    return short_df if long_df is None else short_df.unionByName(long_df)


def format_whole_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 4096,
) -> DataFrame:
    """Format like `format_chats`, with one row of `conv_id`, `text` and `loss` per conversation.

    A long conversation's segments are concatenated in one task, so it must fit in a Spark string.
    """
    short_df, long_df = _format_short_and_long_chats(
        turns, template, loss_roles, segment_turns
    )
    short_df = short_df.drop("segment")
    return (
        short_df if long_df is None else short_df.unionByName(_join_segments(long_df))
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into its original turns, as an array of `role` and `text` structs."""

    def parse_message(message: Column) -> Column:
        header = substring_index(message, template.role_close, 1)
        role = template.unescape(substring_index(header, template.role_open, -1))
        body = substring_index(message, template.role_close, -1)
        return _evaluate_once(
            role,
            lambda role: transform(
                split(body, re.escape(template.separator)),
                lambda part: struct(
                    role.alias("role"), template.unescape(part).alias("text")
                ),
            ),
        )

    messages = array_remove(split(text, re.escape(template.end)), "")
    return flatten(transform(messages, parse_message))


def extract_loss_texts(
    text: Column, loss: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the text of each loss span in a formatted chat."""

    def extract_spans(text_bytes: Column) -> Column:
        parts = transform(
            loss, lambda span: substring(text_bytes, span["start"] + 1, span["length"])
        )
        return transform(parts, lambda part: template.unescape(part.cast("string")))

    return _evaluate_once(text.cast("binary"), extract_spans)


def _format_short_and_long_chats(
    turns: DataFrame,
    template: ChatTemplate,
    loss_roles: Sequence[str],
    segment_turns: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the formatted short conversations and the segments of long ones (None if absent)."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    normalized_df = turns.select("conv_id", isnull("turn"), "turn", role, text).toDF(
        "conv_id", *_TURN_ORDER
    )
    turn_counts_df = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_ids_df = materialize(
        turn_counts_df.filter(col("count") > segment_turns), "long-chats"
    )
    if long_ids_df.isEmpty():
        return (
            _render_segments(
                _group_as_single_segment(normalized_df), template, loss_roles
            ),
            None,
        )
    short_df, long_df = (
        normalized_df.join(long_ids_df, expr("conv_id <=> long_id"), how)
        for how in ("anti", "semi")
    )
    segments_df = _split_into_segments(long_df, segment_turns)
    return _render_segments(
        _group_as_single_segment(short_df), template, loss_roles
    ), _render_segments(segments_df, template, loss_roles)


def _group_as_single_segment(turns: DataFrame) -> DataFrame:
    return turns.groupBy("conv_id").agg(
        lit(0).cast("long").alias("segment"),
        sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns"),
        lit(None).cast("string").alias("open_role"),
        lit(True).alias("is_last"),
    )


def _split_into_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split chats into segments with `turns`, `open_role` (the previous turn's role) and `is_last`.

    Boundary turns are replicated to adjacent segments to compute `open_role` and `is_last`.
    """
    indexed_df = with_position(
        turns.orderBy("conv_id", *_TURN_ORDER), "place", "turns", ["conv_id"]
    )
    prev_turn_segment, turn_segment, next_turn_segment = (
        floor((col("place") + offset) / segment_turns) for offset in (-1, 0, 1)
    )
    segment = col("segment")
    turns_in_segment = collect_list(when(turn_segment == segment, struct(*_TURN_ORDER)))
    return (
        indexed_df.withColumn(
            "segment", explode(sequence(prev_turn_segment, next_turn_segment))
        )
        .groupBy("conv_id", "segment")
        .agg(
            sort_array(turns_in_segment).alias("turns"),
            F.max(when(turn_segment < segment, col("role"))).alias("open_role"),
            bool_and(turn_segment <= segment).alias("is_last"),
        )
        .filter(size("turns") > 0)
    )


def _render_segments(
    segments: DataFrame, template: ChatTemplate, loss_roles: Sequence[str]
) -> DataFrame:
    def turn_to_message(turn: Column) -> Column:
        return array(_make_message(turn["role"], array(template.escape(turn["text"]))))

    def render_message(message: Column, index: Column) -> Column:
        """Render a message, deferring its end marker so it can continue into the next segment."""
        role = message["role"]
        open_role = col("open_role")
        delimiter = when((index == 0) & open_role.isNull(), template.begin).otherwise(
            template.end
        )
        header = [
            delimiter,
            template.role_open,
            template.escape(role),
            template.role_close,
        ]
        continuation = when((index == 0) & (open_role == role), template.separator)
        prefix = continuation.otherwise(concat(*map(lit, header)))

        def add_markup(text: Column, turn_index: Column) -> Column:
            markup = when(turn_index == 0, prefix).otherwise(template.separator)
            return array(
                _make_piece(markup, lit(False)),
                _make_piece(text, role.isin(list(loss_roles))),
            )

        return flatten(transform(message["texts"], add_markup))

    messages = _reduce_in_two_levels(
        transform("turns", turn_to_message), _merge_messages
    )
    end_piece = _make_piece(
        when(col("is_last"), template.end).otherwise(""), lit(False)
    )
    pieces = array_append(flatten(transform(messages, render_message)), end_piece)
    return segments.select(
        "conv_id", "segment", inline(array(_evaluate_once(pieces, _concat_pieces)))
    )


def _join_segments(segments: DataFrame) -> DataFrame:
    def shift_span(span: Column) -> Column:
        return span.withField("start", (span["start"] + col("offset")).cast("int"))

    length = octet_length("text")
    offset = (
        F.sum(length).over(Window.partitionBy("conv_id").orderBy("segment")) - length
    )
    segment = struct("segment", "text", transform("loss", shift_span).alias("loss"))
    return (
        segments.withColumn("offset", offset)
        .groupBy("conv_id")
        .agg(sort_array(collect_list(segment)).alias("segments"))
        .selectExpr(
            "conv_id",
            "array_join(segments.text, '') AS text",
            "flatten(segments.loss) AS loss",
        )
    )


def _make_message(role: Column, texts: Column) -> Column:
    return struct(role.alias("role"), texts.alias("texts"))


def _merge_messages(earlier: Column, later: Column) -> Column:
    """Concatenate two message arrays, merging the boundary messages if they share a role."""
    last, first = element_at(earlier, -1), later[0]
    merged = concat(
        F.slice(earlier, 1, size(earlier) - 1),
        array(_make_message(last["role"], concat(last["texts"], first["texts"]))),
        F.slice(later, 2, size(later)),
    )
    return when(last["role"] == first["role"], merged).otherwise(concat(earlier, later))


def _make_piece(text: Column, in_loss_mask: Column) -> Column:
    return struct(text.alias("text"), in_loss_mask.alias("learned"))


def _concat_pieces(pieces: Column) -> Column:
    """Concatenate pieces into `text`, with the byte spans of those flagged `learned` as `loss`."""

    def merge_offsets(earlier: Column, later: Column) -> Column:
        return concat(
            earlier, transform(later, lambda end: end + element_at(earlier, -1))
        )

    def build_loss_span(piece: Column, end: Column) -> Column:
        length = octet_length(piece["text"])
        span = struct((end - length).alias("start"), length.alias("length"))
        return when(piece["learned"], span)

    lengths = transform(pieces, lambda piece: array(octet_length(piece["text"])))
    spans = array_compact(
        zip_with(pieces, _reduce_in_two_levels(lengths, merge_offsets), build_loss_span)
    )
    return struct(array_join(pieces["text"], "").alias("text"), spans.alias("loss"))


def _reduce_in_two_levels(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce a non-empty array of arrays with an associative function.

    Each step copies the accumulator, so two levels of sqrt(n) steps are used to limit copying.
    """

    def reduce_array(values: Column) -> Column:
        return aggregate(F.slice(values, 2, size(values)), values[0], combine)

    def reduce_blocks(values: Column) -> Column:
        block_size = ceil(sqrt(size(values))).cast("int")
        starts = sequence(lit(1), size(values), block_size)
        return transform(
            transform(starts, lambda start: F.slice(values, start, block_size)),
            reduce_array,
        )

    return _evaluate_once(_evaluate_once(items, reduce_blocks), reduce_array)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and apply `func`; Spark would recompute it per element in a lambda."""
    return transform(array(value), func)[0]
