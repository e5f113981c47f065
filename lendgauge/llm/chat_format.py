"""Render multi-speaker conversations as one training example per speaker, using only built-in SQL functions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendgauge.functions.syntax import column_list, literal
from lendgauge.llm.corpus import TEXT_EXPR, build_lookup
from lendgauge.operators.frames import with_columns, select_columns, aggregate_by
from lendgauge.operators.ordering import with_row_numbers, slice_by_range

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"
TURNS_PER_PART = 512

_TURN_ORDER = ("unnumbered", "turn", "role", "text_hash")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: opening marker, role (plus ' name=<name>' for users), newline, content, closing marker, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def _defused(self, expr: str) -> str:
        """Escape template markers in speaker input by inserting a space, to prevent turn injection."""
        for marker in (self.opening, self.closing):
            expr = f"replace({expr}, {literal(marker)}, {literal(f'{marker[0]} {marker[1:]}')})"
        return expr

    def message(self, turn: str, speaker: str) -> str:
        """Build a SQL struct (own, header, body) that renders a turn from the speaker's perspective.

        `own` is true for the speaker's own turns, and `body` includes the closing marker.
        """
        name = self._defused(
            rf"regexp_replace(coalesce({turn}.role, '{UNKNOWN_SPEAKER}'), r'\s', '_')"
        )
        role = (
            f"CASE {turn}.role WHEN {speaker} THEN 'assistant' WHEN '{SYSTEM_ROLE}' THEN '{SYSTEM_ROLE}'"
            f" ELSE concat('user name=', {name}) END"
        )
        header = rf"concat({literal(self.opening)}, {role}, '\n')"
        body = f"concat({self._defused(f'{turn}.text')}, {literal(self.closing)})"
        return f"struct({turn}.role <=> {speaker} AS own, {header} AS header, {body} AS body)"


CHATML = ChatTemplate()

_LOSS_SPANS_SQL = """aggregate(
    messages,
    struct(0 AS written, cast(array() AS array<struct<start: int, stop: int>>) AS spans),
    (so_far, message) -> struct(
        so_far.written + length(message.header) + length(message.body) + 1 AS written,
        if(
            message.own,
            array_append(so_far.spans, struct(
                so_far.written + length(message.header) AS start,
                so_far.written + length(message.header) + length(message.body) AS stop
            )),
            so_far.spans
        ) AS spans
    ),
    whole -> whole.spans
)"""


def _split_conversations(conversations: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations into parts, so that no single task has to hold a long conversation.

    Each row has conv_id, part, the part's sorted turns, and the roles of the entire conversation.
    """
    turns = select_columns(
        conversations,
        "conv_id",
        "turn",
        role="string(role)",
        text=TEXT_EXPR,
        unnumbered="turn IS NULL",
    )
    turns = with_columns(turns, text_hash="xxhash64(text)")
    long_conv_lookup = build_lookup(
        aggregate_by(turns, ["conv_id"], n="count(*)").filter(f"n > {turns_per_part}"),
        ["conv_id"],
    )
    long_turns = slice_by_range(
        long_conv_lookup.join_split(turns, _TURN_ORDER, "semi").distinct(),
        ["conv_id", *_TURN_ORDER],
    )
    numbered_turns = with_row_numbers(long_turns, ["conv_id"], _TURN_ORDER, "place")
    split_turns = with_columns(
        numbered_turns, part=f"int((place - 1) DIV {turns_per_part})"
    ).drop("place")
    unsplit_turns = with_columns(
        long_conv_lookup.join_split(turns, _TURN_ORDER, "anti"), part="0"
    )
    sorted_turns_expr = (
        f"sort_array(collect_set(struct({column_list(_TURN_ORDER)}, text)))"
    )
    parts = aggregate_by(
        unsplit_turns.unionByName(split_turns),
        ["conv_id", "part"],
        turns=sorted_turns_expr,
    )
    roles_lookup = build_lookup(
        aggregate_by(long_turns, ["conv_id"], roles="collect_set(role)"), ["conv_id"]
    )
    return with_columns(
        roles_lookup.join_split(parts, ["part"], "left"),
        roles="coalesce(roles, turns.role)",
    )


def render_perspectives(
    conversations: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows once per participant, with that participant as the assistant.

    Every role except 'system' is a participant; the other participants appear as named users. The result has conv_id,
    part, speaker, text, `turn_mask` (flags the speaker's turns) and `loss_spans` (zero-based [start, stop) character
    ranges of those turns' contents and closing markers). Every participant gets the full conversation, split into
    parts of `turns_per_part` turns to bound the row size. Concatenating texts and masks in `part` order gives the full
    rendering. Span offsets are relative to their own part.

    Null text is treated as empty. A null role becomes the user 'unknown', who gets no example, so a conversation with
    no named participant produces no rows. Null conv_ids form one conversation. Null turn numbers sort last, ties are
    broken by role and text hash, and duplicate rows are dropped. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    speakers_expr = f"array_except(roles, array('{SYSTEM_ROLE}', NULL))"
    speaker_parts = with_columns(
        _split_conversations(conversations, turns_per_part),
        speaker=f"explode({speakers_expr})",
    )
    return select_columns(
        with_columns(
            speaker_parts,
            messages=f"transform(turns, turn -> {template.message('turn', 'speaker')})",
        ),
        "conv_id",
        "part",
        "speaker",
        text=r"array_join(transform(messages, message -> concat(message.header, message.body, '\n')), '')",
        turn_mask="messages.own",
        loss_spans=_LOSS_SPANS_SQL,
    )
