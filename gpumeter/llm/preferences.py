"""Formatting pairs of conversations for preference training, with built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from gpumeter.operators.joins import join_spread

SIDES = ("chosen", "rejected")

_LOSS_MASK_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``after_role``, text, ``closing``: ChatML by default.

    The loss covers the text and ``closing`` of turns by the ``trained_roles``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """The text of an array of turns."""
        rendered = transform(
            turns, lambda turn: concat(self._header(turn), self._body(turn))
        )
        return array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """The spans of :meth:`render` that carry loss, in code points with the end excluded.

        They are added up from lengths, so a text that imitates the markers cannot move them.
        """

        def advance(so_far: Column, turn: Column) -> Column:
            start = so_far["length"] + length(self._header(turn))
            end = start + length(self._body(turn))
            span = struct(start.alias("start"), end.alias("end"))
            is_trained = turn["role"].isin(list(self.trained_roles))
            spans = when(is_trained, array_append(so_far["spans"], span))
            return struct(
                end.alias("length"), spans.otherwise(so_far["spans"]).alias("spans")
            )

        nothing = struct(
            lit(0).alias("length"), array().cast(_LOSS_MASK_SCHEMA).alias("spans")
        )
        return aggregate(turns, nothing, advance, lambda so_far: so_far["spans"])

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.closing))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 4096,
) -> DataFrame:
    """Render the turns that two conversations start with once, and what follows in each.

    Turns are ordered by number, null first, then by role and text, and compared by role and text.
    A null text is empty and a null role is the template's ``missing_role``. Repeated rows count
    once. Rows without a ``conv_id`` belong to no pair, other columns are ignored, and a side that
    lacks the conversation has no turns. Empty tables give no rows.

    Args:
        chosen: The preferred conversations, a row per turn: ``conv_id``, ``turn``, ``role`` and
            ``text``.
        rejected: Their counterparts under the same ``conv_id``.
        template: How turns are rendered and which of them carry loss.
        part_turns: How many turn numbers go into one row. A conversation that runs past them
            continues in further rows, so that no task holds a runaway one whole. Joined in the
            order of ``part``, these give its full texts.

    Returns:
        One row per ``conv_id`` and ``part`` (0 for all usual conversations): the ``prompt``, the
        completions ``chosen`` and ``rejected``, their masks (:meth:`ChatTemplate.mask`) as
        ``chosen_mask`` and ``rejected_mask``, the number of turns in all three, and ``is_usable``,
        whether both completions carry any loss.
    """
    turns = _normalize_turns(chosen, "chosen", template).unionByName(
        _normalize_turns(rejected, "rejected", template)
    )
    turns = turns.withColumn("part", floor(greatest("turn", lit(0)) / part_turns))
    parts = _collect_turns_by_part(turns.filter(col("part") == 0))
    later = turns.filter(col("turn") >= part_turns)
    if not later.isEmpty():
        parts = parts.unionByName(
            _limit_to_common_prefix(
                _collect_turns_by_part(later), _collect_turns_by_part(turns)
            )
        )

    shared = col("shared")
    completions = {
        side: F.slice(side, shared + 1, size(side) - shared) for side in SIDES
    }
    return parts.select(
        "conv_id",
        "part",
        template.render(F.slice("chosen", 1, shared)).alias("prompt"),
        *(template.render(rest).alias(side) for side, rest in completions.items()),
        *(
            template.mask(rest).alias(f"{side}_mask")
            for side, rest in completions.items()
        ),
        shared.alias("prompt_turns"),
        *((size(side) - shared).alias(f"{side}_turns") for side in SIDES),
    ).withColumn("is_usable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0))


def _normalize_turns(
    conversations: DataFrame, side: str, template: ChatTemplate
) -> DataFrame:
    return conversations.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
        lit(side).alias("side"),
    )


def _collect_turns_by_part(turns: DataFrame) -> DataFrame:
    """Both sides' ordered turns in each part, and how many of them are ``shared`` at its start."""
    turn = struct("turn", "role", "text")
    sides = turns.groupBy("conv_id", "part").agg(
        *(sort_array(collect_set(when(col("side") == s, turn))).alias(s) for s in SIDES)
    )

    def alike(one: Column, other: Column) -> Column:
        return one["role"].eqNullSafe(other["role"]) & one["text"].eqNullSafe(
            other["text"]
        )

    agreement = array_append(zip_with(*SIDES, alike), False)
    return sides.withColumn(
        "shared", (array_position(agreement, False) - 1).cast("int")
    )


def _limit_to_common_prefix(later_parts: DataFrame, all_parts: DataFrame) -> DataFrame:
    """Let no part share turns once an earlier part of its conversation has forked."""
    forks = (
        all_parts.filter(col("shared") < greatest(*map(size, SIDES)))
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork"))
    )
    shared = when(col("part") > col("fork"), 0).otherwise(col("shared"))
    joined = join_spread(later_parts, forks, "conv_id", ["part"], "left")
    return joined.withColumn("shared", shared).drop("fork")
