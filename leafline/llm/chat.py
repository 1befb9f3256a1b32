"""Format conversations as training text using a chat template, and validate role transitions."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The role state machine is in START before the first turn and END after the last. In between, the
# state is the role of the most recent turn, or OTHER if the template does not define that role.
START, END, OTHER = "^", "$", "?"
ESCAPE = "\\"


@dataclass(frozen=True)
class TurnFormat:
    """Opening and closing markers for a role's text, and its loss mask settings."""

    opening: str
    closing: str
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role turn formats and the allowed state transitions.

    Turns with an unknown role use the ``OTHER`` format, with the text prefixed by the role name
    and ``name_marker``.
    """

    formats: Mapping[str, TurnFormat]
    transitions: Mapping[str, tuple[str, ...]]
    begin_marker: str
    name_marker: str

    def __post_init__(self):
        if OTHER not in self.formats:
            raise ValueError("The template needs a format for unknown roles")
        if len({fmt.opening for fmt in self.formats.values()}) < len(self.formats):
            raise ValueError("Every role needs its own opening marker")
        if any(len(marker) < 2 or ESCAPE in marker for marker in self.markers):
            raise ValueError("Markers need two characters or more, and no backslash")
        if any(
            marker in other for marker, other in permutations(self.markers, 2)
        ) or any(
            other.startswith(marker[offset:])
            for marker, other in product(self.markers, repeat=2)
            for offset in range(1, len(marker))
        ):
            raise ValueError("No marker may contain or overlap another")

    @property
    def markers(self) -> list[str]:
        """All distinct markers in the template, sorted."""
        turn_markers = (
            marker
            for fmt in self.formats.values()
            for marker in (fmt.opening, fmt.closing)
        )
        return sorted({self.begin_marker, self.name_marker, *turn_markers})

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert a backslash after the first character of each marker."""
        patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        return F.regexp_replace(text, "|".join([re.escape(ESCAPE), *patterns]), r"$0\\")


DEFAULT_TEMPLATE = ChatTemplate(
    formats={
        "system": TurnFormat("[SYS]", "[/SYS]"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[REPLY]", "</s>", loss_on_text=True),
        "tool": TurnFormat("[TOOL]", "[/TOOL]"),
        OTHER: TurnFormat("[ROLE]", "[/ROLE]"),
    },
    transitions={
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant", END),
        "assistant": ("user", "tool", END),
        "tool": ("assistant", "tool"),
    },
    begin_marker="<s>",
    name_marker="[SAYS]",
)


def unescape(text: Column) -> Column:
    """Reverse ``ChatTemplate.escape``."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE, part_turns: int = 256
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as segments with loss flags.

    Conversations are split into parts of ``part_turns`` turn numbers so that no task has to hold a
    very large conversation in memory. Returns one row per conversation and ``part``, with
    ``segments`` (``text`` and ``loss``) and ``violations`` (``turn``, ``state`` and ``next_state``
    of each transition the template disallows). Concatenating the segments of all parts in order
    gives the formatted text. Invalid conversations are still formatted.

    Null texts and roles become empty strings, null turns sort last, and null ids are grouped into
    one conversation. Rows with the same turn number are all kept in the same part, ordered by role
    and text. Other columns are ignored, text is never truncated, and empty input returns no rows.
    """
    turn_number = F.col("turn").cast("long")
    rows = turns.select(
        "conv_id",
        F.coalesce(F.floor(turn_number / part_turns), F.lit(2**63 - 1)).alias("part"),
        turn_number.alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    known_roles = [role for role in template.formats if role != OTHER]
    rows = rows.withColumns(
        {
            "state": F.when(F.col("role").isin(known_roles), F.col("role")).otherwise(
                OTHER
            ),
            "place": F.struct("conv_id", "part"),
        }
    )

    # Each part's initial state is the final state of the previous part.
    part_window = Window.partitionBy("place.conv_id").orderBy("place.part")
    boundary_states = (
        rows.groupBy("place")
        .agg(F.max(F.struct("turn", "role", "state"))["state"].alias("exit"))
        .select(
            "place",
            F.lag("exit", 1, START).over(part_window).alias("entry"),
            F.isnull(F.lead("exit").over(part_window)).alias("is_last"),
        )
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", "state"))
    )
    parts = (
        rows.groupBy("place")
        .agg(sorted_turns.alias("turns"))
        .join(boundary_states, "place")
    )

    begin_segments = F.array(_build_segment(F.lit(template.begin_marker), F.lit(False)))
    segments = F.concat(
        F.when(F.col("entry") == START, begin_segments).otherwise(F.array()),
        F.flatten(
            F.transform("turns", lambda turn: _build_turn_segments(turn, template))
        ),
    )
    return parts.select(
        "place.*",
        segments.alias("segments"),
        _find_transition_violations(template).alias("violations"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse formatted text into the ``role`` and original ``text`` of each turn."""
    role_by_opening = {fmt.opening: role for role, fmt in template.formats.items()}
    closing_pattern = "|".join(
        re.escape(fmt.closing) for fmt in template.formats.values()
    )
    formatted_turns = F.split(
        F.replace(formatted, F.lit(template.begin_marker)), closing_pattern
    )

    def parse_turn(turn: Column) -> Column:
        cases = []
        for opening, role in role_by_opening.items():
            role_name = F.lit(role)
            text = F.substr(turn, F.lit(len(opening) + 1))
            if role == OTHER:
                role_name = unescape(F.substring_index(text, template.name_marker, 1))
                text = F.substring_index(text, template.name_marker, -1)
            parsed = F.struct(role_name.alias("role"), unescape(text).alias("text"))
            cases.append(F.when(turn.startswith(opening), parsed))
        return F.coalesce(*cases)

    return F.array_compact(F.transform(formatted_turns, parse_turn))


def _build_segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    def get_setting(field_name: str) -> Column:
        values = [getattr(fmt, field_name) for fmt in template.formats.values()]
        return F.map_from_arrays(F.lit(list(template.formats)), F.lit(values))[
            turn.state
        ]

    prefix = F.concat(template.escape(turn.role), F.lit(template.name_marker))
    opening = F.concat(
        get_setting("opening"), F.when(turn.state == OTHER, prefix).otherwise("")
    )
    return F.array(
        _build_segment(opening, F.lit(False)),
        _build_segment(template.escape(turn.text), get_setting("loss_on_text")),
        _build_segment(get_setting("closing"), get_setting("loss_on_closing")),
    )


def _find_transition_violations(template: ChatTemplate) -> Column:
    """Return the invalid state transitions in ``turns``, starting from the ``entry`` state.

    An invalid transition is recorded but still advances the state.
    """
    end_state = F.when(F.col("is_last"), F.lit([END])).otherwise(F.array())
    transitions = F.arrays_zip(
        F.col("turns.turn"),
        F.concat(F.array("entry"), F.col("turns.state")),
        F.concat(F.col("turns.state"), end_state),
    ).cast("array<struct<turn: long, state: string, next_state: string>>")
    allowed = F.lit(
        [
            [state, target]
            for state, targets in template.transitions.items()
            for target in targets
        ]
    )
    return F.filter(
        transitions,
        lambda transition: F.isnotnull(transition.next_state)
        & ~F.array_contains(allowed, F.array(transition.state, transition.next_state)),
    )
