"""Format conversations for fine-tuning, using only built-in Spark functions.

A template defines a finite-state machine with one state per role. Each state emits the turn's
segments, and the transitions define the valid turn orders. The input has one row per turn:
`conv_id`, `turn`, `role` and `text`. Null roles and texts are treated as empty strings. Turns are
ordered by `turn`, nulls last, then by role and text. Rows with a null id form one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.skew import with_running_totals


@dataclass(frozen=True)
class RoleState:
    """Delimiters, loss flags and allowed transitions for one role."""

    opening: str
    closing: str
    next_roles: tuple[str, ...] = ()
    is_final: bool = False
    text_loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: the state for each role, and the roles that may start a conversation.

    A turn with an unknown role is invalid but is still rendered: `role_opening`, the role name,
    and then the text wrapped in the delimiters of the fallback state `other`.
    """

    states: Mapping[str, RoleState]
    first_roles: tuple[str, ...]
    other: RoleState = RoleState("[/ROLE]", "[/TURN]")
    role_opening: str = "[ROLE]"
    reserved: tuple[str, ...] = ()  # Additional control strings to escape

    def __post_init__(self) -> None:
        controls = self.controls()
        openings = [state.opening for state in self.states.values()]
        if len({*openings, self.role_opening}) <= len(openings):
            raise ValueError("Every role needs an opening of its own")
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "A control string has at least two characters and no backslash"
            )
        prefixes = {control[:i] for control in controls for i in range(1, len(control))}
        suffixes = {control[i:] for control in controls for i in range(len(control))}
        if prefixes & suffixes:
            raise ValueError(
                f"Control strings overlap in {sorted(prefixes & suffixes)}"
            )

    def controls(self) -> list[str]:
        """Return all control strings that must be escaped in turn text."""
        states = [*self.states.values(), self.other]
        delimiters = {
            delimiter
            for state in states
            for delimiter in (state.opening, state.closing)
        }
        return sorted({*delimiters, self.role_opening, *self.reserved})

    def of_role(self, role: Column, getter: Callable[[RoleState], object]) -> Column:
        """Return `getter(state)` for the state matching `role`, falling back to `other`."""
        cases = [
            F.when(role == name, getter(state)) for name, state in self.states.items()
        ]
        return F.coalesce(*cases, F.lit(getter(self.other)))


INSTRUCTION_TEMPLATE = ChatTemplate(
    states={
        "system": RoleState("[SYS]", "[/SYS]", next_roles=("user",)),
        "user": RoleState("[INST]", "[/INST]", next_roles=("assistant",)),
        "assistant": RoleState(
            "[REPLY]", "</s>", next_roles=("user",), is_final=True, text_loss=True
        ),
    },
    first_roles=("system", "user"),
    reserved=("<s>",),
)


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))


def escape(text: Column, template: ChatTemplate) -> Column:
    """Insert a backslash after every backslash and after the first character of a control string."""
    return F.regexp_replace(
        text, rf"(?s)(?=\\|{_regex_alternation(template.controls())})(.)", r"$1\\"
    )


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by `escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _null_to_empty(column: str) -> Column:
    return F.coalesce(column, F.lit(""))


def with_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Add each turn's `segments`: its opening, escaped text and closing, with their `loss` flags.

    Segments do not depend on earlier turns, so no shuffle is needed.
    """
    role = _null_to_empty("role")
    unknown_role_prefix = F.concat(F.lit(template.role_opening), escape(role, template))
    role_prefix = F.when(role.isin(*template.states), "").otherwise(unknown_role_prefix)
    texts = (
        F.concat(role_prefix, template.of_role(role, lambda state: state.opening)),
        escape(_null_to_empty("text"), template),
        template.of_role(role, lambda state: state.closing),
    )
    loss_flags = (
        F.lit(False),
        template.of_role(role, lambda state: state.text_loss),
        template.of_role(role, lambda state: state.closing_loss),
    )
    segments = [
        F.struct(text.alias("text"), flag.alias("loss"))
        for text, flag in zip(texts, loss_flags)
    ]
    return turns.withColumn("segments", F.array(*segments))


def validate_turn_order(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Validate each conversation and return its `n_turns`, `valid`, `error` and `error_turn`.

    `error` is the first failed check on the earliest invalid turn: `missing_turn_number`,
    `repeated_turn_number`, `unknown_role`, `unexpected_role` or `unfinished` (the last state is not
    final). Only ids and roles are shuffled. To limit skew, duplicates are pre-aggregated and long
    conversations are split into slices.
    """
    turn_counts = turns.groupBy(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        _null_to_empty("role").alias("role"),
    ).count()
    order_by = ["unnumbered", "turn", "role"]
    sequenced = with_running_totals(
        turn_counts,
        ["conversation"],
        order_by,
        weight="count",
        neighbour=["turn", "role"],
    )

    role, previous = F.col("role"), F.col("previous")
    is_valid_transition = template.of_role(
        previous["role"], lambda state: role.isin(*state.next_roles)
    )
    is_allowed = F.when(previous.isNull(), role.isin(*template.first_roles)).otherwise(
        is_valid_transition
    )
    is_final = template.of_role(role, lambda state: state.is_final)
    error = (
        F.when(F.col("unnumbered"), "missing_turn_number")
        .when(
            (F.col("count") > 1) | (previous["turn"] == F.col("turn")),
            "repeated_turn_number",
        )
        .when(~role.isin(*template.states), "unknown_role")
        .when(~is_allowed, "unexpected_role")
        .when(F.isnull("next") & ~is_final, "unfinished")
    )
    error_details = F.when(
        error.isNotNull(), F.struct("before", error.alias("error"), "turn")
    )
    summary = sequenced.groupBy(F.col("conversation.conv_id").alias("conv_id")).agg(
        F.sum("count").alias("n_turns"), F.min(error_details).alias("fault")
    )
    return summary.select(
        "conv_id",
        "n_turns",
        F.isnull("fault").alias("valid"),
        "fault.error",
        F.col("fault.turn").alias("error_turn"),
    )


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Add `segments` and the conversation's `validate_turn_order` result to every turn.

    Invalid conversations are flagged, never dropped, and duplicate rows are preserved. Turns are
    not collected per conversation, and Spark splits the skewed join for very long conversations.
    """
    validation = validate_turn_order(turns, template).alias("verdicts")
    validation_columns = validation.columns[1:]
    segmented = with_segments(turns.drop(*validation_columns), template).alias(
        "emitted"
    )
    join_condition = F.col("emitted.conv_id").eqNullSafe(F.col("verdicts.conv_id"))
    return segmented.join(validation, join_condition, "left").select(
        "emitted.*", *validation_columns
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Return one row per conversation: its validation result, ordered `segments` and full `text`.

    The texts are shuffled once. Each conversation must fit in a single row; use `format_turns` if
    one might not.
    """
    order_by = [F.isnull("turn"), "turn", _null_to_empty("role")]
    sortable_turn = F.struct(F.struct(*order_by).alias("place"), "segments")

    def with_text_tiebreaker(turn: Column) -> Column:
        raw_text = unescape(turn["segments"][1]["text"])
        return F.struct(turn["place"], raw_text, turn["segments"].alias("segments"))

    sorted_turns = F.sort_array(
        F.transform(F.collect_list(sortable_turn), with_text_tiebreaker)
    )
    conversation_key = F.struct("conv_id").alias("conversation")
    by_conversation = with_segments(turns, template).groupBy(conversation_key)
    conversations = by_conversation.agg(
        F.flatten(sorted_turns["segments"]).alias("segments")
    )
    validation = validate_turn_order(turns, template).select("*", conversation_key)
    joined = validation.join(conversations, "conversation").drop("conversation")
    return joined.withColumn("text", F.array_join("segments.text", ""))


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs, one per turn."""
    closings = [state.closing for state in (*template.states.values(), template.other)]
    chunks = F.split(formatted, _regex_alternation(closings))

    def build_turn(role: Column, text: Column) -> Column:
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def strip_prefix(chunk: Column, prefix: str) -> Column:
        return F.substr(chunk, F.lit(len(prefix) + 1))

    def parse_chunk(chunk: Column) -> Column:
        known_role_cases = [
            F.when(
                chunk.startswith(state.opening),
                build_turn(F.lit(role), strip_prefix(chunk, state.opening)),
            )
            for role, state in template.states.items()
        ]
        role_and_text = F.split(
            strip_prefix(chunk, template.role_opening),
            re.escape(template.other.opening),
            2,
        )
        return F.coalesce(
            *known_role_cases,
            build_turn(F.get(role_and_text, 0), F.get(role_and_text, 1)),
        )

    return F.transform(F.slice(chunks, 1, F.size(chunks) - 1), parse_chunk)


def extract_loss_text(segments: Column) -> Column:
    """Concatenate the unescaped text of segments with `loss` set, in order and with no separator."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return unescape(F.array_join(loss_segments["text"], ""))
