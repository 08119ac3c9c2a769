"""Convert a chat event log to training text with a loss mask, using only SQL functions.

The log is repartitioned once, by conversation. Each message's events are then sorted and reduced
to its final text, and the messages are rendered. Conversations are split into parts of
``turns_per_part`` turn numbers, so a very large one is spread across tasks. Concatenating the
parts in order gives the full conversation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 256

# Turn template: opening marker, role, end-of-role marker, text, closing marker.
_OPENING = "<turn "
_ROLE_END = ">\n"
_CLOSING = "</turn>\n"
# Every marker contains an angle bracket, so none can appear in an escaped role or text.
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (conv_id, turn, role, text) to an event log, one message per row."""
    return turns.select(
        "conv_id",
        "turn",
        F.monotonically_increasing_id().alias("message_id"),
        F.lit(0).alias("seq"),
        F.lit(0).alias("revision"),
        F.lit(MESSAGE).alias("kind"),
        "role",
        "text",
    )


def normalize_event_log(df: DataFrame) -> DataFrame:
    """Normalize completed turns, or a log that may lack ``revision``, to the event log schema.

    Raises ``ValueError`` if only some of the required event columns are present.
    """
    required = {"message_id", "seq", "kind"}
    present = {name.lower() for name in df.columns}
    if not required & present:
        return turns_to_events(df)
    if missing := required - present:
        raise ValueError(
            f"a log also needs {sorted(missing)}, and turns have no {sorted(required)}"
        )
    return df if "revision" in present else df.withColumn("revision", F.lit(0))


def part_number(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the conversation part that contains a row's ``turn``, or null for a null turn."""
    return F.expr(f"turn div {turns_per_part}")


def compact_events(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Compact an event log into its final messages (conv_id, part, turn, role, text).

    Messages are keyed by ``conv_id``, ``turn`` and ``message_id``. Each event also has a ``seq``,
    ``revision``, ``kind``, ``role`` and ``text``. Events are applied in ``seq`` order:

    - ``message``, ``edit`` and ``regenerate`` overwrite the text and start a revision;
    - ``delta`` appends its text, unless its revision and the current one are non-null and differ;
    - ``delete`` removes the message until a later non-delta event restores it.

    Redelivered events are deduplicated, and events with an unknown or null kind are ignored. A null
    ``seq`` sorts first. At equal ``seq``, deltas sort last and other ties are broken by content. The
    first non-null role is used; a missing role or text becomes ''. Null keys are grouped like any
    other value, and extra columns are ignored.
    """
    kind = F.col("kind")
    event = F.struct(
        "seq", (kind == DELTA).alias("appends"), "revision", "kind", "role", "text"
    )
    valid_events = events.where(
        kind.isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE)
    ).select(
        "conv_id",
        part_number(turns_per_part).alias("part"),
        "turn",
        "message_id",
        event.alias("event"),
    )
    histories = (
        valid_events.repartition("conv_id", "part")
        .groupBy("conv_id", "part", "turn", "message_id")
        .agg(F.sort_array(F.collect_set("event")).alias("history"))
    )
    # The last overwrite supersedes all earlier events, so replay starts there and takes linear time.
    last_overwrite = (
        "array_max(transform(history, (event, i) -> IF(event.appends, 1, i + 1)))"
    )
    live_events = histories.selectExpr(
        "*", f"slice(history, {last_overwrite}, size(history)) AS live"
    )
    return live_events.where(f"live[0].kind <> '{DELETE}'").selectExpr(
        "conv_id",
        "part",
        "turn",
        "coalesce(get(array_compact(history.role), 0), '') AS role",
        "array_join(filter(live, e -> nvl(e.revision = live[0].revision, true)).text, '') AS text",
    )


def render(messages: DataFrame) -> DataFrame:
    """Render one row per ``conv_id`` and ``part``, with ``formatted`` text and ``loss_spans``.

    Each span covers the escaped text of one assistant turn. Its 0-based ``start`` and ``length``
    are in code points of ``formatted``. Turns are ordered by number (nulls last), role and text.
    """
    header = F.concat(F.lit(_OPENING), escape(F.col("role")), F.lit(_ROLE_END))
    escaped = messages.withColumns({"head": header, "body": escape(F.col("text"))})
    part_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end_offset = F.sum(F.length("head") + F.length("body") + len(_CLOSING)).over(
        cumulative_window
    )
    turn = F.struct(
        (end_offset - len(_CLOSING) - F.length("body")).alias("start"),
        F.length("body").alias("length"),
        (F.col("role") == TRAINED_ROLE).alias("trained"),
        F.concat("head", "body", F.lit(_CLOSING)).alias("rendered"),
    )
    rendered_turns = escaped.select("conv_id", "part", turn.alias("turn"))
    sorted_turns = F.sort_array(F.collect_list("turn"))
    parts = rendered_turns.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))
    return parts.selectExpr(
        "conv_id",
        "part",
        "array_join(turns.rendered, '') AS formatted",
        """transform(filter(turns, turn -> turn.trained),
            turn -> named_struct('start', turn.start, 'length', turn.length)) AS loss_spans""",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns with their original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role, text = (F.substring_index(turn, _ROLE_END, side) for side in (1, -1))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    turns = F.regexp_extract_all(formatted, F.lit(f"{_OPENING}([^<]*){_CLOSING}"))
    return F.transform(turns, parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and joined without separators."""
    span_texts = F.transform(
        loss_spans, lambda s: F.substring(formatted, s["start"] + 1, s["length"])
    )
    return unescape(F.array_join(span_texts, ""))


def escape(text: Column) -> Column:
    """Escape text so that it contains no turn markers. ``unescape`` is the exact inverse."""
    return _apply_replacements(text, _ESCAPES)


def unescape(text: Column) -> Column:
    """Restore the original text from the output of ``escape``."""
    return _apply_replacements(
        text, {entity: char for char, entity in reversed(_ESCAPES.items())}
    )


def _apply_replacements(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
