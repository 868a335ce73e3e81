"""Chat formatting that turns a multi-party dialogue into one training example per participant.

Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    expr,
    lit,
    nullif,
    regexp_replace,
    replace,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from starledger.operators.joins import balanced_join
from starledger.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"
MAX_TURNS_PER_PART = 512


def _sanitise_turns(conversations_df: DataFrame) -> DataFrame:
    """Normalize turns, escaping anything in `speaker` or `text` that could be read as a ChatML control token."""

    def escape_control_tokens(text: Column) -> Column:
        return replace(text, lit("<|im_"), lit("<| im_"))

    speaker = trim(regexp_replace(escape_control_tokens(col("role")), r"\s+", " "))
    return conversations_df.select(
        "conv_id",
        "turn",
        coalesce(nullif(speaker, lit("")), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce(escape_control_tokens(col("text")), lit("")).alias("text"),
    )


def _assign_turn_parts(participant_turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn number a `part` and its `variants` count, for conversations over `part_turns` distinct turns.

    Running counts are computed over buckets of turn numbers, so a conversation-wide window has only one row per bucket.
    """

    def sum_preceding_sizes(order_col: str, *partition_cols: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(asc_nulls_last(order_col))
        ) - col("size")

    long_conversations_df = materialize(
        participant_turns_df.groupBy("conv_id")
        .count()
        .filter(col("count") > part_turns)
    )
    turn_counts_df = (
        balanced_join(
            participant_turns_df,
            long_conversations_df,
            ["conv_id"],
            "left_semi",
            nulls_match=True,
        )
        .groupBy("conv_id", expr(f"turn DIV {part_turns:d} AS stretch"), "turn")
        .agg(count_distinct(xxhash64("speaker", "text")).alias("size"))
    )
    bucket_offsets_df = (
        turn_counts_df.groupBy("conv_id", "stretch")
        .agg(F.sum("size").alias("size"))
        .select(
            "conv_id",
            "stretch",
            sum_preceding_sizes("stretch", "conv_id").alias("earlier"),
        )
    )
    num_variants = ceil(
        F.sum("size").over(Window.partitionBy("conv_id", "part")) / part_turns
    )
    return (
        balanced_join(
            turn_counts_df, bucket_offsets_df, ["conv_id", "stretch"], nulls_match=True
        )
        .withColumn(
            "earlier",
            col("earlier") + sum_preceding_sizes("turn", "conv_id", "stretch"),
        )
        .withColumn("part", expr(f"earlier DIV {part_turns:d}"))
        .select("conv_id", "turn", "part", num_variants.alias("variants"))
    )


def _build_dialogues(
    turns_df: DataFrame, system_roles: Sequence[str], part_turns: int
) -> DataFrame:
    """Collect sorted, distinct `turns` per part and variant, including all of the conversation's system turns."""
    is_system = col("speaker").isin(*system_roles)
    assignments_df = materialize(
        _assign_turn_parts(turns_df.filter(~is_system), part_turns)
    )
    parts_df = assignments_df.drop("turn").distinct()
    participant_turns_df = balanced_join(
        turns_df.filter(~is_system),
        assignments_df,
        ["conv_id", "turn"],
        "left",
        nulls_match=True,
    )
    system_turns_df = balanced_join(
        turns_df.filter(is_system).distinct(),
        parts_df,
        ["conv_id"],
        "left",
        nulls_match=True,
    )
    return (
        participant_turns_df.withColumn(
            "variant",
            expr("pmod(xxhash64(turn, speaker, text), coalesce(variants, 1))"),
        )
        .unionByName(
            system_turns_df.withColumn(
                "variant", expr("explode(sequence(0, coalesce(variants, 1) - 1))")
            )
        )
        .groupBy("conv_id", expr("coalesce(part, 0) AS part"), "variant")
        .agg(
            expr(
                "sort_array(collect_set(struct(turn IS NULL AS unnumbered, turn, speaker, text))) AS turns"
            )
        )
    )


def _build_messages(system_roles: Sequence[str]) -> Column:
    """Format `turns` as ChatML messages with `participant` as the assistant."""

    def format_message(turn: Column) -> Column:
        is_assistant = turn["speaker"] == col("participant")
        role = (
            when(is_assistant, "assistant")
            .when(turn["speaker"].isin(*system_roles), "system")
            .otherwise(concat(lit("user name="), turn["speaker"]))
        )
        header = concat(lit(TURN_START), role, lit("\n"))
        body = concat(turn["text"], lit(TURN_END))
        return struct(
            is_assistant.alias("own"), header.alias("head"), body.alias("body")
        )

    return transform("turns", format_message)


_LOSS_SPANS_SQL = """aggregate(
    transform(messages, message -> struct(message.own, length(message.head) AS head, length(message.body) AS body)),
    struct(0 AS done, CAST(array() AS array<struct<start: int, end: int>>) AS spans),
    (seen, next) -> struct(
        seen.done + next.head + next.body + 1 AS done,
        if(
            next.own,
            array_append(seen.spans, struct(seen.done + next.head AS start, seen.done + next.head + next.body AS end)),
            seen.spans
        ) AS spans
    ),
    seen -> seen.spans
)"""


def render_chat_perspectives(
    conversations_df: DataFrame,
    *,
    system_roles: Sequence[str] = ("system",),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Render each dialogue in ChatML once per participant, with them as `assistant` and the others as named users.

    The input has `conv_id`, `turn`, `role` (the speaker) and `text`; other columns are ignored.
    `system_roles` render as `system` and get no example. Returns `conv_id`, `part`, `variant`, `participant`,
    `n_turns`, the rendered `text`, and `loss_spans`: the end-exclusive character ranges of the
    participant's own messages, including their end tokens. Everything else is masked from the loss.

    A conversation with at most `part_turns` non-system turns is never split, regardless of turn numbering.
    A longer one starts a new `part` every `part_turns` non-system turns. Each part is rendered for its own
    speakers and includes all of the conversation's system turns, but no other turns from other parts.
    `variant` is 0 unless duplicate turn numbers push a part over the limit, in which case its non-system
    turns are hashed into several variants. Each non-system turn is a training target exactly once; a
    conversation with only system turns produces no examples.

    Duplicate rows count once. Ties on turn number are broken by speaker and text, and null turn numbers
    sort last. A null or blank role becomes the speaker `unknown`, null text is treated as empty, and rows
    with a null `conv_id` form one conversation. `<|im_` in a text or name is escaped as `<| im_`. Texts are
    never truncated. Empty input produces empty output.
    """
    participants = F.filter(
        array_distinct("turns.speaker"), lambda speaker: ~speaker.isin(*system_roles)
    )
    key_cols = ["conv_id", "part", "variant", "participant"]
    return (
        _build_dialogues(_sanitise_turns(conversations_df), system_roles, part_turns)
        .withColumn("participant", explode(participants))
        .select(*key_cols, _build_messages(system_roles).alias("messages"))
        .selectExpr(
            *key_cols,
            "size(messages) AS n_turns",
            r"array_join(transform(messages, message -> concat(message.head, message.body, '\n')), '') AS text",
            f"{_LOSS_SPANS_SQL} AS loss_spans",
        )
    )
