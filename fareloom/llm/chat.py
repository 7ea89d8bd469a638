"""Format conversations for training using the finite-state machine of a ``ChatTemplate``.

The state is just the previous turn's role, so all turns can be processed in parallel. Long
conversations are distributed across tasks and output in parts of bounded length.
"""

import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.columns import exprs
from fareloom.llm.chat_template import ChatTemplate, TurnMarkers
from fareloom.operators.running import before, latest, add_running_aggregates, total

_TURNS_PER_SLICE = 256
_FIRST_FAULT_EXPR = "min_by(fault, turn_no) FILTER (WHERE fault IS NOT NULL)"
_LAST_ROLE_EXPR = "max_by(role, turn_no)"


def format_turns(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    """Apply the chat template to every row of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns each turn's ``conv_id``, zero-based ``turn_no``, ``role``, ``segments`` of ``text`` and
    ``loss``, and ``fault``: null, ``unknown_role`` or ``out_of_order``. An invalid turn is still
    formatted, and its role becomes the next state.

    Turns are ordered by ``turn``, nulls last, then by role and text; duplicate rows are separate
    turns. A null role or text is treated as empty. Rows with a null ``conv_id`` form one
    conversation. Text is never truncated, other columns are ignored, and empty input produces
    an empty result.
    """
    turns = add_running_aggregates(
        conversations.selectExpr(
            "conv_id", "turn", "nvl(role, '') role", "nvl(text, '') text"
        ),
        ["conv_id"],
        ["turn", "role", "text"],
        f"turn DIV {_TURNS_PER_SLICE}",
        state=before(latest("role")),
        count=total("1"),
    )
    state, role = F.col("state"), F.col("role")
    transitions = template.transitions.items()
    is_allowed = reduce(
        operator.or_,
        (
            state.eqNullSafe(prev_role) & role.isin(*next_roles)
            for prev_role, next_roles in transitions
        ),
    )
    fault = F.when(~role.isin(*template.marks), "unknown_role").when(
        ~is_allowed, "out_of_order"
    )
    return turns.select(
        "conv_id",
        (F.col("count") - 1).alias("turn_no"),
        "role",
        _build_transition_segments(template, state, role, F.col("text")).alias(
            "segments"
        ),
        fault.alias("fault"),
    )


def _build_transition_segments(
    template: ChatTemplate, state: Column, role: Column, text: Column
) -> Column:
    """Build the segments emitted by the transition from ``state`` to ``role``."""
    prefix = F.when(state.isNull(), template.beginning).otherwise(template.separator)

    def build_segments(markers: TurnMarkers, opening: Column) -> Column:
        return F.array(
            _build_segment(F.concat(prefix, opening), False),
            _build_segment(escape_text(text, template), markers.loss),
            _build_segment(F.lit(markers.closing), markers.loss_on_closing),
        )

    role_prefix, _, role_suffix = template.other.opening.partition("{role}")
    fallback_opening = F.concat(
        F.lit(role_prefix), escape_text(role, template), F.lit(role_suffix)
    )
    known_role_cases = (
        F.when(role == name, build_segments(markers, F.lit(markers.opening)))
        for name, markers in template.marks.items()
    )
    return F.coalesce(
        *known_role_cases, build_segments(template.other, fallback_opening)
    )


def _build_segment(text: Column, loss: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def validate_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return ``n_turns`` and the first ``fault``, if any, per conversation from ``format_turns``.

    A conversation whose turns are all valid but which ends in a non-final state is ``unfinished``.
    """
    unfinished = F.when(~F.expr(_LAST_ROLE_EXPR).isin(*template.final), "unfinished")
    first_fault = F.expr(_FIRST_FAULT_EXPR)
    return turns.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.coalesce(first_fault, unfinished).alias("fault"),
    )


def render_conversations(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Render ``format_turns`` output as a ``text`` and loss mask per conversation ``part``.

    ``loss_spans`` are the spans included in the loss, as ``start`` and ``stop`` code point offsets.
    ``fault`` is the part's first validation error, and ``last_role`` is the state it ends in.
    """
    ordered_segments = "flatten(sort_array(collect_list((turn_no, segments))).segments)"
    next_offset = "element_at(ends, -1) + length(segment.text)"
    offsets = f"aggregate(segments, array(0), (ends, segment) -> array_append(ends, {next_offset}))"
    loss_span = "IF(segment.loss AND segment.text != '', (ends[n] AS start, ends[n + 1] AS stop), NULL)"
    return (
        turns.groupBy(*exprs("conv_id", f"turn_no DIV {turns_per_part} AS part"))
        .agg(
            *exprs(
                f"{ordered_segments} segments",
                f"{_FIRST_FAULT_EXPR} fault",
                f"{_LAST_ROLE_EXPR} last_role",
            )
        )
        .selectExpr("*", f"{offsets} AS ends")
        .selectExpr(
            "conv_id",
            "part",
            "array_join(segments.text, '') AS text",
            f"array_compact(transform(segments, (segment, n) -> {loss_span})) AS loss_spans",
            "fault",
            "last_role",
        )
    )


def parse_rendered(rendered: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse each part from ``render_conversations`` back into its original ``turns``.

    Also adds ``learned``, the unescaped text covered by the loss spans.
    """
    role_prefix, _, role_suffix = map(
        re.escape, template.other.opening.partition("{role}")
    )
    role_patterns = {
        role: f"{re.escape(markers.opening)}(.*?){re.escape(markers.closing)}"
        for role, markers in template.marks.items()
    }
    fallback_pattern = (
        f"{role_prefix}(.*?){role_suffix}(.*?){re.escape(template.other.closing)}"
    )

    def extract_group(rendered_turn: Column, pattern: str, group_index: int) -> Column:
        return unescape_text(
            F.regexp_extract(rendered_turn, f"(?s){pattern}", group_index), template
        )

    def parse_turn(rendered_turn: Column) -> Column:
        known_role_cases = (
            F.when(
                rendered_turn.startswith(template.marks[role].opening),
                F.struct(
                    F.lit(role).alias("role"),
                    extract_group(rendered_turn, pattern, 1).alias("text"),
                ),
            )
            for role, pattern in role_patterns.items()
        )
        role = extract_group(rendered_turn, fallback_pattern, 1)
        text = extract_group(rendered_turn, fallback_pattern, 2)
        return F.coalesce(
            *known_role_cases, F.struct(role.alias("role"), text.alias("text"))
        )

    def extract_span_text(span: Column) -> Column:
        return unescape_text(
            F.substring("text", span.start + 1, span.stop - span.start), template
        )

    turn_pattern = F.lit("(?s)" + "|".join([*role_patterns.values(), fallback_pattern]))
    return rendered.withColumns(
        {
            "turns": F.transform(
                F.regexp_extract_all("text", turn_pattern, 0), parse_turn
            ),
            "learned": F.array_join(F.transform("loss_spans", extract_span_text), ""),
        }
    )


def escape_text(text: Column, template: ChatTemplate) -> Column:
    """Escape the template's control strings in ``text``."""
    for raw, escaped in template.escapes.items():
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def unescape_text(text: Column, template: ChatTemplate) -> Column:
    for raw, escaped in reversed(template.escapes.items()):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text
