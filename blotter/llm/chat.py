r"""Format conversations as training windows under a token budget, using only native Spark expressions.

A turn is rendered as `<|role|>\ntext</s>\n`. A conversation that exceeds the budget is split at turn boundaries. Each
subsequent window repeats the system turn and recent history as context. An assistant turn contributes to the loss only
in the window where it first appears.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.frames import join_skewed
from blotter.llm.spreading import broadcast_if_small
from blotter.workspace import materialize

ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"
# Delimiters used by this template and by other common chat templates.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

_LAST_TURN = 2**63 - 1


@dataclass(frozen=True)
class WindowBudget:
    """Limits on the size of a window and on the history it repeats.

    A window also ends after every chunk of `chapter_turns` turns, so no task has to hold an entire conversation.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    chapter_turns: int = 512

    def __post_init__(self):
        if not 0 <= self.history_turns < self.chapter_turns:
            raise ValueError("history_turns must be at least 0 and below chapter_turns")


def escape(text: Column) -> Column:
    """Double each backslash, and insert a backslash after the first character of each control string."""
    control_patterns = [
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    ]
    return F.regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per run of up to five letters or three digits, and one per other symbol or line break."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,5}|\p{N}{1,3}|[^ ]"))


def format_conversations(
    conversations: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Convert turns (`conv_id`, `turn`, `role`, `text`) into one row per training window.

    Returns `conv_id`, `first_turn` (the number of turns before the first new one), `text`, `n_context_turns`,
    `n_new_turns`, `n_tokens`, `over_budget` and `loss_spans`: the zero-based `start` and `length`, in code points, of
    each new assistant text. With `F.octet_length` as `count_tokens`, the budget holds for any byte-level tokenizer.

    The system turn is a conversation's first turn with that role. Turns are never truncated: one that does not fit
    alongside the system turn gets a window flagged `over_budget`. Null roles and texts are treated as empty. Turns are
    ordered by `turn`, nulls last, then by role and text; duplicate rows are separate turns. Rows with a null `conv_id`
    form one conversation. Other columns are ignored, and empty input produces no windows.
    """
    turns = conversations.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias("turn"),
        *[
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ],
    )
    chunks = _render_chunks(_assign_chunks(turns, budget), count_tokens)
    windows = chunks.withColumn("spans", _choose_spans(budget)).select(
        "conversation.conv_id",
        (F.col("chapter") * budget.chapter_turns - F.col("n_carried")).alias(
            "turns_before"
        ),
        F.inline(F.transform("spans", _build_window)),
    )
    new_turns = F.slice("shown", -F.col("n_new_turns"), F.col("n_new_turns"))

    def build_loss_span(turn: Column) -> Column:
        start = (
            turn["chars_through"]
            - len(TURN_END)
            - turn["body_chars"]
            - F.col("chars_skipped")
        )
        return F.struct(
            start.cast("int").alias("start"), turn["body_chars"].alias("length")
        )

    return windows.select(
        "conv_id",
        (F.col("turns_before") + F.col("first_new")).alias("first_turn"),
        F.array_join("shown.rendered", "").alias("text"),
        (F.size("shown") - F.col("n_new_turns")).alias("n_context_turns"),
        "n_new_turns",
        "n_tokens",
        (F.col("n_tokens") > budget.max_tokens).alias("over_budget"),
        F.transform(
            F.filter(new_turns, lambda turn: turn["is_target"]), build_loss_span
        ).alias("loss_spans"),
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows, adding their new `turns` (`role`, `text`) and loss `targets`, all unescaped."""

    def parse_turn(rendered_turn: Column) -> Column:
        parts = F.split(
            F.substr(rendered_turn, F.lit(len(ROLE_OPEN) + 1)), re.escape(ROLE_CLOSE), 2
        )
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    def extract_target(span: Column) -> Column:
        return unescape(F.substr("text", span["start"] + 1, span["length"]))

    rendered = F.split("text", re.escape(TURN_END))
    new_turns = F.slice(
        rendered,
        F.col("n_context_turns") + 1,
        F.size(rendered) - 1 - F.col("n_context_turns"),
    )
    return windows.withColumns(
        {
            "turns": F.transform(new_turns, parse_turn),
            "targets": F.transform("loss_spans", extract_target),
        }
    )


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the turns and targets parsed from the windows.

    Intended for auditing. Partial SHA-256 digests cannot be merged, so unlike formatting, this collects each
    conversation into a single row.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    part = F.struct(
        "first_turn",
        F.array_join(lines, "").alias("turns"),
        F.array_join("targets", "").alias("loss"),
    )
    aggregated = (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
    loss_text = F.array_join("parts.loss", "")
    return aggregated.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _assign_chunks(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn to a chunk (`chapter`), and copy context turns into later chunks with `own` set to false."""
    chunk_size = budget.chapter_turns
    long_conversations = broadcast_if_small(
        turns.groupBy("conversation").count().filter(F.col("count") > chunk_size)
    )
    single_chunk = turns.join(long_conversations, "conversation", "anti").withColumns(
        {"chapter": F.lit(0), "own": F.lit(True)}
    )
    ranked = _with_position(turns.join(long_conversations, "conversation"))

    position = F.col("position")
    last_chunk = F.floor((F.col("count") - 1) / chunk_size)
    chunk = F.floor(position / chunk_size)
    history_chunk = F.floor((position + budget.history_turns) / chunk_size)
    history = ranked.filter(
        (history_chunk > chunk) & (history_chunk <= last_chunk)
    ).withColumn("chapter", history_chunk)
    system_turns = (
        ranked.filter(F.col("role") == "system")
        .groupBy("conversation", "count")
        .agg(F.min(F.struct("position", "turn", "role", "text")).alias("first"))
        .select("conversation", "count", "first.*")
        .filter(history_chunk < last_chunk)
        .withColumn("chapter", F.explode(F.sequence(history_chunk + 1, last_chunk)))
    )
    context_turns = history.unionByName(system_turns).withColumn("own", F.lit(False))
    multi_chunk = ranked.withColumns(
        {"chapter": chunk, "own": F.lit(True)}
    ).unionByName(context_turns)
    return single_chunk.unionByName(multi_chunk.select(*single_chunk.columns))


def _with_position(turns: DataFrame) -> DataFrame:
    """Add each turn's zero-based `position` using a distributed sort, so a conversation can span partitions."""
    ordered = turns.sort("conversation", "turn", "role", "text").withColumn(
        "serial", F.monotonically_increasing_id()
    )
    materialized = materialize(
        ordered.withColumn(
            "stretch", F.struct("conversation", F.spark_partition_id().alias("task"))
        )
    )
    partition_stats = materialized.groupBy("stretch").agg(
        F.count("*").alias("n"), F.min("serial").alias("first")
    )
    running_count = F.sum("n").over(
        Window.partitionBy("stretch.conversation").orderBy("first")
    )
    offsets = partition_stats.select(
        "stretch", (running_count - F.col("n") - F.col("first")).alias("shift")
    )
    position = F.col("serial") + F.col("shift")
    return join_skewed(materialized, offsets, "stretch").select(
        *turns.columns, position.alias("position")
    )


def _render_chunks(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per chunk with its rendered `turns`, token prefix `sums` and `system` turn index."""
    rendered = F.concat(
        F.lit(ROLE_OPEN),
        escape(F.col("role")),
        F.lit(ROLE_CLOSE),
        "body",
        F.lit(TURN_END),
    )
    window_spec = Window.partitionBy("conversation", "chapter").orderBy(
        "own", "turn", "role", "text"
    )
    cumulative_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_columns = {
        "index": F.row_number().over(window_spec) - 1,
        "tokens_through": F.sum(count_tokens(F.col("rendered")).cast("long")).over(
            cumulative_spec
        ),
        "chars_through": F.sum(F.length("rendered")).over(cumulative_spec),
        "body_chars": F.length("body"),
        "is_target": F.col("role") == "assistant",
    }
    return (
        turns.withColumn("body", escape(F.col("text")))
        .withColumn("rendered", rendered)
        .withColumns(turn_columns)
        .groupBy("conversation", "chapter")
        .agg(
            F.sort_array(F.collect_list(F.struct(*turn_columns, "rendered"))).alias(
                "turns"
            ),
            F.count_if(~F.col("own")).cast("int").alias("n_carried"),
            F.min(F.when(F.col("role") == "system", F.col("index"))).alias("system"),
        )
        .withColumn(
            "sums", F.array_prepend("turns.tokens_through", F.lit(0).cast("long"))
        )
    )


def _count_span_tokens(start: Column, stop: Column) -> Column:
    """Count the tokens in a chunk's turns from `start` (inclusive) to `stop` (exclusive)."""
    return F.get("sums", stop) - F.get("sums", start)


def _count_window_tokens(start: Column, stop: Column) -> Column:
    """Count the tokens in a span of turns, plus those of the system turn if it has to be repeated."""
    system_idx = F.col("system")
    return _count_span_tokens(start, stop) + F.when(
        system_idx < start, _count_span_tokens(system_idx, system_idx + 1)
    ).otherwise(0)


def _choose_spans(budget: WindowBudget) -> Column:
    """Pack turns into windows greedily, returning the `first` and `first_new` turn indices of each window."""

    def add_turn(spans: Column, index: Column) -> Column:
        def fits_budget(start: Column) -> Column:
            return _count_window_tokens(start, index + 1) <= budget.max_tokens

        starts = F.sequence(F.greatest(index - budget.history_turns, F.lit(0)), index)
        valid_starts = F.filter(
            starts,
            lambda start: fits_budget(start)
            & (_count_span_tokens(start, index) <= budget.history_tokens),
        )
        new_span = F.struct(
            F.coalesce(F.get(valid_starts, 0), index).alias("first"),
            index.alias("first_new"),
        )
        current_span = F.try_element_at(spans, F.lit(-1))
        return F.when(fits_budget(current_span["first"]), spans).otherwise(
            F.concat(spans, F.array(new_span))
        )

    new_turn_indices = F.sequence("n_carried", F.size("turns") - 1)
    return F.aggregate(
        new_turn_indices,
        F.array().cast("array<struct<first int, first_new int>>"),
        add_turn,
    )


def _build_window(span: Column, number: Column) -> Column:
    """Build the window for a span, including its turns (`shown`) and the count of earlier chunk characters it omits."""
    start, system_idx = span["first"], F.col("system")
    stop = F.coalesce(F.get("spans", number + 1)["first_new"], F.size("turns"))
    span_turns = F.slice("turns", start + 1, stop - start)
    first_turn = F.get("turns", start)
    system_chars = F.when(
        system_idx < start, F.length(F.get("turns", system_idx)["rendered"])
    ).otherwise(0)
    return F.struct(
        span["first_new"].alias("first_new"),
        (stop - span["first_new"]).alias("n_new_turns"),
        _count_window_tokens(start, stop).alias("n_tokens"),
        F.when(
            system_idx < start,
            F.concat(F.slice("turns", system_idx + 1, 1), span_turns),
        )
        .otherwise(span_turns)
        .alias("shown"),
        (
            first_turn["chars_through"]
            - F.length(first_turn["rendered"])
            - system_chars
        ).alias("chars_skipped"),
    )
