"""Render canonical turns as templated training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightpaths.functions.expressions import exprs, literal, is_in
from freightpaths.llm.support.tables import with_running_total
from freightpaths.runtime.stage import store
from freightpaths.runtime.workspace import workspace

_TURN_ORDER = ["unplaced", "position", "index", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, ``separator``, text, ``end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each
    control string. This prevents turn injection. Unescaping drops the leading backslash of each escape sequence.
    """

    start: str = "<|turn|>"
    separator: str = "<|text|>"
    end: str = "</s>"
    #: Control strings to escape in addition to the three markers.
    reserved: Sequence[str] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    loss_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        markers = self.start, self.separator, self.end
        if any(
            len(control) < 2 or "\\" in control
            for control in (*markers, *self.reserved)
        ):
            raise ValueError(
                "control strings have at least two characters and no backslash"
            )
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError(
                "the first character of a marker may not occur later in any marker"
            )
        if sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers):
            raise ValueError("no marker may begin with another")

    def escape(self, text_expr: str) -> str:
        """Return a SQL expression that escapes backslashes and control strings in ``text_expr``."""
        controls = self.start, self.separator, self.end, *self.reserved
        pattern = "|".join(
            [
                r"\\",
                *(
                    f"{_escape_regex(control[0])}(?={_escape_regex(control[1:])})"
                    for control in controls
                ),
            ]
        )
        return f"regexp_replace({text_expr}, {literal(pattern)}, {literal(r'$0\\')})"

    def unescape(self, text_expr: str) -> str:
        """Return a SQL expression that reverses :meth:`escape`."""
        return f"regexp_replace({text_expr}, {literal(r'(?s)\\(.)')}, {literal('$1')})"


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), max_turns: int = 1024
) -> DataFrame:
    """Render canonical turns as rows of ``conv_id``, ``part``, ``n_parts``, ``n_turns``, ``formatted`` and ``loss_spans``.

    Loss spans mark the text to train on, with ``start`` and ``stop`` as zero-based code point offsets.
    Each conversation produces one row (part 0) unless it exceeds ``max_turns``, in which case it is
    split into parts built by separate tasks. Turns of unsplit conversations are shuffled only once.

    Turns are ordered by ``position`` (nulls last), then ``index``, role and text; duplicates are kept.
    Null roles and texts become empty strings, and rows with a null ``conv_id`` form one conversation.
    Long texts are never split or truncated. Other columns are ignored, and empty input returns no rows.
    """
    turns = turns.selectExpr(
        "conv_id",
        "position IS NULL AS unplaced",
        "position",
        "index",
        *(f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")),
    )
    window_spec = f"PARTITION BY conv_id, part ORDER BY {', '.join(_TURN_ORDER)} ROWS UNBOUNDED PRECEDING"
    span_expr = f"named_struct('start', stop - {len(template.end)} - length(body), 'stop', stop - {len(template.end)})"
    return (
        _partition_turns(turns, max_turns)
        .selectExpr(
            "*",
            f"concat({literal(template.start)}, {template.escape('role')}, {literal(template.separator)}) AS head",
            f"{template.escape('text')} AS body",
        )
        .selectExpr(
            "*",
            f"sum(length(head) + length(body) + {len(template.end)}) OVER ({window_spec}) AS stop",
        )
        .selectExpr("*", f"concat(head, body, {literal(template.end)}) AS written")
        .groupBy("conv_id", "part", "n_parts")
        .agg(
            *exprs(
                "count(*) AS n_turns",
                "array_join(sort_array(collect_list(struct(stop, written))).written, '') AS formatted",
                f"sort_array(collect_list(IF({is_in('role', template.loss_roles)}, {span_expr}, NULL))) AS loss_spans",
            )
        )
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse ``formatted`` to add ``turns`` and ``loss_text``, the concatenated, unescaped text of the loss spans."""
    raw_turns_expr = f"filter(split(formatted, {literal(_escape_regex(template.start))}), (piece, index) -> index > 0)"
    fields_expr = f"split(piece, {literal(f'{_escape_regex(template.separator)}|{_escape_regex(template.end)}')})"
    turn_expr = f"named_struct('role', {template.unescape('field[0]')}, 'text', {template.unescape('field[1]')})"
    span_text_expr = template.unescape(
        "substr(formatted, int(span.start) + 1, int(span.stop - span.start))"
    )
    return formatted.withColumns(
        {
            "turns": F.expr(
                f"transform(transform({raw_turns_expr}, piece -> {fields_expr}), field -> {turn_expr})"
            ),
            "loss_text": F.expr(
                f"array_join(transform(loss_spans, span -> {span_text_expr}), '')"
            ),
        }
    )


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def _partition_turns(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` and ``n_parts``, and repartition by conversation part. Only long conversations need row numbers."""
    if max_turns < 1:
        raise ValueError("a part has at least one turn")
    keyed_turns = turns.selectExpr("*", "struct(conv_id) AS conversation")
    long_conversations = store(
        keyed_turns.groupBy("conversation").count().where(f"count > {max_turns}")
    )
    single_part_exprs = [*turns.columns, "0L AS part", "1L AS n_parts"]
    if not long_conversations.rows:
        # Omit the constant part key: Catalyst drops it from downstream keys, which would cause a second shuffle.
        return turns.repartition("conv_id").selectExpr(*single_part_exprs)
    with workspace(turns.sparkSession) as work:
        # The materialized row id lets even identical turns spread across range partitions.
        long_conversation_turns = work.step(
            keyed_turns.join(
                long_conversations.lookup(), "conversation", "left_semi"
            ).selectExpr("*", "1L AS one", "monotonically_increasing_id() AS serial")
        )
        conversation_offsets = work.step(
            with_running_total(
                work, long_conversations.frame, ["conversation"], "count"
            )
        )
        multipart_turns = work.keep(
            with_running_total(
                work,
                long_conversation_turns.frame,
                ["conversation", *_TURN_ORDER, "serial"],
                "one",
            )
            .join(
                conversation_offsets.lookup("conversation", "before AS first", "count"),
                "conversation",
            )
            .selectExpr(
                *turns.columns,
                f"(before - first) DIV {max_turns} AS part",
                f"ceil(count / {max_turns}) AS n_parts",
            )
        )
    single_part_turns = keyed_turns.join(
        long_conversations.lookup(), "conversation", "left_anti"
    ).selectExpr(*single_part_exprs)
    return single_part_turns.unionByName(multipart_turns.frame).repartition(
        "conv_id", "part"
    )
