"""Convert logged chat turns into training texts, keeping only the latest snapshot of each conversation.

Chat logs often store a new snapshot of a conversation after every turn. A rolling hash over the turns
identifies each prefix, and an anti-join drops conversations whose full hash matches a prefix of another.
Deduplication shuffles only hashes; the texts are shuffled once, for rendering.

All functions read `conv_id`, `turn`, `role` and `text`, and ignore other columns. Turns are ordered by
turn number, nulls first, with ties broken by role and text hash. Duplicate rows count once. A null text
is treated as empty, a null role becomes `unknown`, and rows with a null `conv_id` are dropped.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtime.sources.scratch import stage

MISSING_ROLE = "unknown"
# Split conversations into parts of this many turn numbers so that a very long one cannot overload a task.
PART_TURNS = 4096

_PART_KEY = ["conv_id", "part"]
_TURN_ORDER = ["turn", "role", "text_digest"]
_HASH_HALVES = ["high", "low"]
_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format, ChatML by default: `opening`, role, `after_role`, text, `closing`, `separator`."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    # Roles whose text the model is trained to generate.
    trained_roles: tuple[str, ...] = ("assistant",)

    def defused(self, content: Column) -> Column:
        """Escape template markers in `content` with a zero-width space to prevent turn injection."""
        for marker in (self.opening, self.closing):
            content = F.replace(
                content,
                F.lit(marker),
                F.lit(marker[:1] + _ZERO_WIDTH_SPACE + marker[1:]),
            )
        return content


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Deduplicate as in `find_maximal_conversations`, then render as in `render_conversations`. Empty input returns no rows."""
    cleaned_turns = _clean_turns(turns, part_turns)
    prefixes = stage(_compute_prefix_hashes(cleaned_turns))
    maximal_parts = (
        prefixes.select(_PART_KEY)
        .distinct()
        .join(_select_maximal_ids(prefixes), "conv_id", "semi")
    )
    return _apply_template(
        cleaned_turns.repartition(*_PART_KEY).join(maximal_parts, _PART_KEY, "semi"),
        template,
    )


def find_maximal_conversations(
    turns: DataFrame, part_turns: int = PART_TURNS
) -> DataFrame:
    """Return the `conv_id` of each conversation that is not a prefix of a longer one.

    Exact duplicates keep the smallest id. Turns are compared by role and text; turn numbers only determine order.
    """
    return _select_maximal_ids(
        stage(_compute_prefix_hashes(_clean_turns(turns, part_turns)))
    )


def render_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Render each conversation as `conv_id`, `part`, `n_turns`, `text` and `trained_spans`, without truncation.

    Turn numbers below `part_turns` go in `part` 0; later turns continue in additional rows. A trained span
    covers a turn's text and closing marker as [`start`, `end`), in code point offsets within its row.
    """
    return _apply_template(
        _clean_turns(turns, part_turns).repartition(*_PART_KEY), template
    )


def _clean_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    return turns.filter("conv_id is not null").selectExpr(
        "conv_id",
        f"greatest(turn, 0) div {part_turns} as part",
        "turn",
        f"coalesce(role, '{MISSING_ROLE}') as role",
        "unhex(sha2(coalesce(text, ''), 256)) as text_digest",
        "coalesce(text, '') as text",
    )


def _compute_prefix_hashes(cleaned_turns: DataFrame) -> DataFrame:
    """Compute each turn's `position` and a 128-bit hash of the conversation prefix ending at that turn."""
    digests = cleaned_turns.drop("text").distinct()
    numbered_turns = _add_running_totals(
        digests, {"position": F.lit(1)}, F.sum, operator.add
    )
    # Include the position in each turn's hash so that the cumulative XOR is order-sensitive.
    turn_hashes = {
        half: F.xxhash64(F.lit(half), "position", "role", "text_digest")
        for half in _HASH_HALVES
    }
    return _add_running_totals(
        numbered_turns, turn_hashes, F.bit_xor, lambda a, b: a.bitwiseXOR(b)
    ).select(*_PART_KEY, "position", *_HASH_HALVES)


def _add_running_totals(
    turns: DataFrame, exprs: dict[str, Column], agg_fn: Callable, combine_fn: Callable
) -> DataFrame:
    """Add a running aggregate for each of `exprs`, combining the value within a part with that of preceding parts."""
    part_window = Window.partitionBy(_PART_KEY).orderBy(_TURN_ORDER)
    preceding_parts_window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_offsets = (
        turns.groupBy(_PART_KEY)
        .agg(*[agg_fn(expr).alias(name) for name, expr in exprs.items()])
        .select(
            *_PART_KEY,
            *[
                F.coalesce(agg_fn(name).over(preceding_parts_window), F.lit(0)).alias(
                    name
                )
                for name in exprs
            ],
        )
    )
    return turns.join(part_offsets, _PART_KEY).withColumns(
        {
            name: combine_fn(F.col(name), agg_fn(expr).over(part_window))
            for name, expr in exprs.items()
        }
    )


def _select_maximal_ids(prefixes: DataFrame) -> DataFrame:
    full_hashes = prefixes.groupBy("conv_id").agg(
        *[F.max_by(half, "position").alias(half) for half in _HASH_HALVES]
    )
    full_hash_counts = full_hashes.groupBy(_HASH_HALVES).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("ending")
    )
    prefix_counts = (
        prefixes.groupBy(_HASH_HALVES)
        .count()
        .toDF("reached_high", "reached_low", "reaching")
    )
    # If more conversations share a prefix than end at it, at least one of them extends it.
    is_proper_prefix = F.expr(
        "high = reached_high and low = reached_low and reaching > ending"
    )
    return full_hash_counts.join(
        prefix_counts.filter("reaching > 1"), is_proper_prefix, "anti"
    ).select("conv_id")


def _apply_template(cleaned_turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = F.concat(
        F.lit(template.opening),
        template.defused(F.col("role")),
        F.lit(template.after_role),
    )
    body = F.concat(template.defused(F.col("text")), F.lit(template.closing))
    rendered_turns = (
        cleaned_turns.distinct()
        .withColumn("body", body)
        .withColumn("written", F.concat(header, "body"))
    )

    separator_length = len(template.separator)
    end_offset = (
        F.sum(F.length("written") + separator_length).over(
            Window.partitionBy(_PART_KEY).orderBy(_TURN_ORDER)
        )
        - separator_length
    )
    trained_span = F.when(
        F.col("role").isin(*template.trained_roles),
        F.expr("struct(end - length(body) as start, end)"),
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("end", "written")))["written"]
    return (
        rendered_turns.withColumn("end", end_offset)
        .groupBy(_PART_KEY)
        .agg(
            F.count("*").alias("n_turns"),
            F.concat(
                F.array_join(sorted_texts, template.separator),
                F.lit(template.separator),
            ).alias("text"),
            F.sort_array(F.collect_list(trained_span)).alias("trained_spans"),
        )
    )
