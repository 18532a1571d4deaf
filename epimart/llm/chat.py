"""Split conversations into training windows that fit a token budget, using only Spark SQL.

Prefix sums of per-turn token counts give the size of any span with one subtraction. Windows are
packed greedily with whole turns. Each subsequent window starts with the system turn and recent
history as context only, so every assistant text is covered by the loss mask of exactly one window.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.llm.batches import text_or_empty
from epimart.llm.chat_template import (
    ASSISTANT,
    MARKERS,
    SYSTEM,
    parse_turns,
    render_turn,
    unescape,
)
from epimart.sources.scratch import materialize

SECTION_KEYS = ["conv_id", "section", "n_sections"]

_MARKER_TOKENS = 2


@dataclass(frozen=True)
class WindowBudget:
    """Limits on the size of a window and on the history it repeats from earlier turns.

    Conversations are split into sections of `section_turns` turns that can be processed in
    parallel. Each section starts a new window, with the system turn and history like any other.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    section_turns: int = 256


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count: one per run of up to four letters or digits, or other non-space character."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


def format_windows(
    conversations: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Build training windows from `conv_id`, `turn`, `role` and `text`; other columns are ignored.

    Returns one row per window:

    - `conv_id` and `first_turn`: the conversation and the 0-based position of the first new turn.
    - `text` and `n_tokens`: the formatted turns and their token count.
    - `n_repeated`: the number of leading turns repeated from earlier windows.
    - `loss_spans`: `start` and `end` of each new assistant text, in code points, end exclusive.
    - `over_budget`: true if a turn does not fit together with the system turn. Such a turn gets
      its own window and is not truncated.
    - `section` (0-based) and `n_sections` of the conversation. The output is partitioned by
      `conv_id` and `section`, so grouping by those columns does not shuffle the text.

    A null role or text is treated as empty. Turns are ordered by `turn` (nulls last), then by role
    and text, and duplicate rows are kept as separate turns. Only the first turn can be the system
    turn. Rows with a null `conv_id` form one conversation. Empty input produces no windows.
    """
    turns_df = conversations.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    sections_df = _aggregate_sections(_assign_sections(turns_df, budget), count_tokens)
    turns = F.col("turns")
    windows = F.transform(
        _choose_spans(turns, budget), lambda span: _render_window(turns, span)
    )
    turn_offset = F.col("section") * budget.section_turns - F.col("n_carried")
    return sections_df.select(
        *SECTION_KEYS, turn_offset.alias("before"), F.inline_outer(windows)
    ).select(
        "conv_id",
        (F.col("before") + F.col("first")).alias("first_turn"),
        "text",
        "n_tokens",
        "n_repeated",
        "loss_spans",
        (F.col("n_tokens") > budget.max_tokens).alias("over_budget"),
        "section",
        "n_sections",
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add each window's new `turns`, parsed from its text, and the `targets` in its loss spans.

    Ordered by `first_turn`, these reconstruct the original conversation and its assistant texts.
    """
    text = F.col("text")

    def extract_target(span: Column) -> Column:
        return unescape(F.substr(text, span["start"] + 1, span["end"] - span["start"]))

    turns = F.filter(parse_turns(text), lambda _, index: index >= F.col("n_repeated"))
    return windows.withColumns(
        {"turns": turns, "targets": F.transform("loss_spans", extract_target)}
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]


def _assign_sections(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each row a `section`, and add `carried` copies where later sections need context.

    Only conversations with multiple sections are shuffled in this step.
    """
    turn_counts_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.count("*").alias("n_turns")
    )
    long_convs_df = materialize(
        turn_counts_df.filter(F.col("n_turns") > budget.section_turns),
        "long-conversations",
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    single_section_df = turns_df.join(
        long_convs_df, join_condition, "left_anti"
    ).withColumns(
        {"section": F.lit(0), "n_sections": F.lit(1), "carried": F.lit(False)}
    )

    position = F.col("position")
    last_position = F.col("n_turns") - 1
    needed_until = F.when(
        (position == 0) & (F.col("role") == SYSTEM), last_position
    ).otherwise(F.least(position + budget.history_turns, last_position))
    first_section, last_section = (
        F.floor(pos / budget.section_turns) for pos in (position, needed_until)
    )
    multi_section_df = (
        _with_turn_positions(
            turns_df.join(long_convs_df, join_condition), budget.section_turns
        )
        .withColumn("section", F.explode(F.sequence(first_section, last_section)))
        .withColumn("n_sections", F.ceil(F.col("n_turns") / budget.section_turns))
        .withColumn("carried", F.col("section") != first_section)
    )
    return single_section_df.unionByName(
        multi_section_df.select(single_section_df.columns)
    )


def _with_turn_positions(turns_df: DataFrame, bucket_size: int) -> DataFrame:
    """Add each turn's 0-based `position`, bucketing by `turn` so no task sorts a whole conversation."""
    bucket = F.struct("conv_id", F.floor(F.col("turn") / bucket_size).alias("number"))
    bucketed_df = turns_df.withColumn("band", bucket)
    cumulative_window = Window.partitionBy("band.conv_id").orderBy(
        F.asc_nulls_last("band.number")
    )
    offset = F.sum("count").over(cumulative_window) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy("band").count().select("band", offset.alias("offset"))
    )
    row_number = F.row_number().over(Window.partitionBy("band").orderBy(*_turn_order()))
    return bucketed_df.join(offsets_df, "band").withColumn(
        "position", F.col("offset") + row_number - 1
    )


def _aggregate_sections(
    turns_df: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per section, with its rendered `turns` and their token and character offsets."""
    section_window = Window.partitionBy("conv_id", "section").orderBy(
        F.desc("carried"), *_turn_order()
    )
    cumulative_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    role, text = F.col("role"), F.col("text")
    sizes_df = turns_df.withColumns(
        {
            "tokens": count_tokens(text) + _MARKER_TOKENS,
            "chars": F.length(render_turn(role, text)),
        }
    )
    prefix_sums_df = sizes_df.withColumns(
        {
            "index": F.row_number().over(section_window) - 1,
            "token_end": F.sum("tokens").over(cumulative_window),
            "char_end": F.sum("chars").over(cumulative_window),
        }
    )
    turn = F.struct(
        "index",
        "carried",
        "role",
        (F.col("token_end") - F.col("tokens")).alias("token_start"),
        "token_end",
        (F.col("char_end") - F.col("chars")).alias("char_start"),
        "char_end",
        render_turn(role, text).alias("rendered"),
    )
    return prefix_sums_df.groupBy(SECTION_KEYS).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.count_if("carried").alias("n_carried"),
    )


def _system_turn_count(turns: Column, start: Column) -> Column:
    """Return 1 if the system turn must be prepended to a span beginning at `start`, else 0."""
    return ((turns[0]["role"] == SYSTEM) & (start > 0)).cast("int")


def _span_token_count(turns: Column, start: Column, last: Column) -> Column:
    system_tokens = _system_turn_count(turns, start) * turns[0]["token_end"]
    return system_tokens + turns[last]["token_end"] - turns[start]["token_start"]


def _choose_spans(turns: Column, budget: WindowBudget) -> Column:
    """Pack a section's turns into spans, with history from `start` and new turns `first` to `last`."""

    def add_turn(spans: Column, turn: Column) -> Column:
        index = turn["index"]
        current = F.try_element_at(spans, F.lit(-1))
        follows_system = (index == 1) & (turns[0]["role"] == SYSTEM)
        fits = follows_system | (
            _span_token_count(turns, current["start"], index) <= budget.max_tokens
        )
        completed_spans = F.slice(spans, 1, F.size(spans) - 1)

        def is_within_budget(start: Column) -> Column:
            history_tokens = turn["token_start"] - turns[start]["token_start"]
            window_fits = _span_token_count(turns, start, index) <= budget.max_tokens
            return window_fits & (history_tokens <= budget.history_tokens)

        candidate_starts = F.sequence(
            F.greatest(index - budget.history_turns, F.lit(0)), index
        )
        start = F.coalesce(
            F.array_min(F.filter(candidate_starts, is_within_budget)), index
        )
        new_span = F.struct(
            start.alias("start"), index.alias("first"), index.alias("last")
        )
        return F.when(
            current.isNotNull() & fits,
            F.concat(completed_spans, F.array(current.withField("last", index))),
        ).otherwise(F.concat(spans, F.array(new_span)))

    empty_spans = F.array().cast("array<struct<start: int, first: int, last: int>>")
    return F.aggregate(
        F.filter(turns, lambda turn: ~turn["carried"]), empty_spans, add_turn
    )


def _render_window(turns: Column, span: Column) -> Column:
    start = span["start"]
    first = span["first"]
    last = span["last"]
    n_system_turns = _system_turn_count(turns, start)
    window_turns = F.concat(
        F.slice(turns, 1, n_system_turns), F.slice(turns, start + 1, last - start + 1)
    )
    char_offset = n_system_turns * turns[0]["char_end"] - turns[start]["char_start"]
    open_marker, close_marker = MARKERS[ASSISTANT]

    def to_loss_span(turn: Column) -> Column:
        return F.struct(
            (turn["char_start"] + char_offset + len(open_marker))
            .cast("int")
            .alias("start"),
            (turn["char_end"] + char_offset - len(close_marker))
            .cast("int")
            .alias("end"),
        )

    new_turns = F.slice(turns, first + 1, last - first + 1)
    targets = F.filter(new_turns, lambda turn: turn["role"] == ASSISTANT)
    return F.struct(
        first.alias("first"),
        F.array_join(window_turns["rendered"], "").alias("text"),
        _span_token_count(turns, start, last).alias("n_tokens"),
        (n_system_turns + first - start).alias("n_repeated"),
        F.transform(targets, to_loss_span).alias("loss_spans"),
    )
