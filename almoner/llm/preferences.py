"""Format chosen and rejected conversations for preference training using only SQL expressions.

The common prefix of the two conversations is rendered once as the prompt. The remaining turns of
each form its completion, with a loss mask that marks the text to train on.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.columns import bind, columns_except, with_struct_fields
from almoner.operators.joins import join_groups

TURNS_PER_PART = 1024
_OUTPUT_COLUMNS = (
    "shared_turns",
    "prompt",
    "chosen_completion",
    "chosen_mask",
    "rejected_completion",
    "rejected_mask",
    "usable",
)
_TURNS_TYPE = "array<struct<role: string, text: string>>"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as `before_role`, its role, `after_role`, its text and `after_text`."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def collect_turns(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Collect rows of ``conv_id``, ``turn``, ``role`` and ``text`` into sorted ``turns`` arrays.

    To bound row size, each conversation gets one row per ``part`` of `turns_per_part` turn numbers.
    Duplicate rows are dropped, and ties on turn number are broken by role and text. Turns with a
    null number sort first in part 0. Rows with a null ``conv_id`` are grouped together.
    """
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part")
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    return turns.groupBy("conv_id", part).agg(sorted_turns.alias("turns"))


def format_preferences(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    parts_of: str | None = None,
) -> DataFrame:
    """Render rows whose ``chosen`` and ``rejected`` are arrays of turns with ``role`` and ``text``.

    Replaces the two arrays with ``shared_turns``, ``prompt``, and a ``_completion`` and ``_mask``
    for each side. A mask lists the zero-based, end-exclusive code point spans of the trained role's
    texts and end-of-turn markers. A row is ``usable`` if both masks are non-empty. Pairs that are
    identical, or where one side is a prefix of the other, are returned but aren't usable.

    Null arrays and texts are treated as empty; null roles become the template's ``missing_role``.
    Duplicate rows are each rendered. Texts are not escaped; masks never depend on their content.

    If pairs span multiple rows numbered by ``part``, set `parts_of` to the pair id column.
    Concatenating the parts' prompts and completions in order then gives those of the full pair.
    """
    chosen, rejected = (
        _fill_turn_nulls(F.col(side), template) for side in ("chosen", "rejected")
    )
    passthrough = F.struct(
        *columns_except(pairs, ["chosen", "rejected", *_OUTPUT_COLUMNS])
    ).alias("others")
    keys = [F.col(parts_of).alias("pair"), "part"] if parts_of else []
    normalized = pairs.select(
        passthrough, *keys, chosen.alias("chosen"), rejected.alias("rejected")
    )
    prefix_length = _common_prefix_length(F.col("chosen"), F.col("rejected"))
    if parts_of:
        normalized = _flag_earlier_divergence(normalized)
        prefix_length = F.when(F.col("differed_before"), 0).otherwise(prefix_length)
    rendered = bind(prefix_length, lambda length: _render_pair(length, template))
    return with_struct_fields(normalized, rendered).select("others.*", *_OUTPUT_COLUMNS)


def _fill_turn_nulls(turns: Column, template: ChatTemplate) -> Column:
    def fill_nulls(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(template.missing_role))
        return F.struct(
            role.alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text")
        )

    return F.coalesce(F.transform(turns, fill_nulls), F.array().cast(_TURNS_TYPE))


def _common_prefix_length(chosen: Column, rejected: Column) -> Column:
    matches = F.zip_with(chosen, rejected, lambda left, right: left.eqNullSafe(right))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _flag_earlier_divergence(pairs: DataFrame) -> DataFrame:
    """Flag parts whose chosen and rejected conversations already diverged in an earlier part.

    The flags are joined on the unmodified grouping keys of `collect_turns` to avoid reshuffling its
    output. That join misses the pair with a null id, which is handled by a scalar subquery.
    """
    first_diffs = (
        pairs.where("chosen <> rejected")
        .groupBy("pair")
        .agg(F.min("part").alias("first"))
    )
    parts = pairs.select("pair", "part").distinct()
    # A plain join would push a null filter into this branch and prevent shuffle reuse.
    later_parts = join_groups(parts, first_diffs, ["pair"]).where("part > first")
    null_id_first_diff = first_diffs.where("pair IS NULL").select("first").scalar()
    first_diff = F.when(F.isnull("pair"), null_id_first_diff).otherwise(F.col("first"))
    joined = pairs.join(later_parts, ["pair", "part"], "left")
    return joined.withColumn("differed_before", F.col("part") > first_diff)


def _render_pair(prefix_length: Column, template: ChatTemplate) -> Column:
    fields = {
        "shared_turns": prefix_length,
        "prompt": _render_turns(F.slice("chosen", 1, prefix_length), template),
    }
    usable = F.lit(True)
    for side in ("chosen", "rejected"):
        completion_turns = F.slice(side, prefix_length + 1, F.size(side))
        fields[f"{side}_completion"] = _render_turns(completion_turns, template)
        fields[f"{side}_mask"] = _loss_mask_spans(completion_turns, template)
        usable &= F.array_contains(completion_turns["role"], template.trained_role)
    return F.struct(
        *(value.alias(name) for name, value in {**fields, "usable": usable}.items())
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.before_role), turn["role"], F.lit(template.after_role)
        )
        return F.concat(header, turn["text"], F.lit(template.after_text))

    return F.array_join(F.transform(turns, render), "")


def _loss_mask_spans(turns: Column, template: ChatTemplate) -> Column:
    def make_state(length: Column, spans: Column) -> Column:
        return F.struct(length.alias("length"), spans.alias("spans"))

    def add_turn(acc: Column, turn: Column) -> Column:
        header_length = (
            len(template.before_role)
            + F.length(turn["role"])
            + len(template.after_role)
        )
        start = acc["length"] + header_length
        end = start + F.length(turn["text"]) + len(template.after_text)
        updated_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        is_trained = turn["role"] == template.trained_role
        return make_state(
            end, F.when(is_trained, updated_spans).otherwise(acc["spans"])
        )

    return F.aggregate(
        turns, make_state(F.lit(0), F.array().cast(_SPANS_TYPE)), add_turn
    )["spans"]
