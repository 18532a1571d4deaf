"""Test chat windowing against a pure-Python reference implementation, using synthetic turns."""

import random

from pyspark.sql import functions as F

from epimart.llm.chat import SECTION_KEYS, WindowBudget, format_windows, parse_windows
from epimart.llm.chat_template import CONTROL_STRINGS, MARKERS, escape, unescape
from tests.llm.corpus import generate_text, table
from tests.support import assert_same_rows

COLUMNS = "conv_id long, turn long, role string, text string"
SMALL_BUDGET = WindowBudget(
    max_tokens=90, history_turns=3, history_tokens=40, section_turns=16
)


def reference_windows(turns, budget):
    def window_indices(start, last):
        return [0] * (turns[0][0] == "system" and start > 0) + list(
            range(start, last + 1)
        )

    def token_count(indices):
        return sum(len(turns[idx][1]) + 2 for idx in indices)

    def fits_budget(start, last):
        return token_count(window_indices(start, last)) <= budget.max_tokens

    spans = []
    for i in range(len(turns)):
        after_system = i == 1 and turns[0][0] == "system"
        if i % budget.section_turns and (after_system or fits_budget(spans[-1][0], i)):
            spans[-1][2] = i
        else:
            starts = range(max(0, i - budget.history_turns), i)
            candidates = [
                s for s in starts if token_count(range(s, i)) <= budget.history_tokens
            ]
            spans.append(
                [min((s for s in candidates if fits_budget(s, i)), default=i), i, i]
            )
    for start, first, last in spans:
        text, loss_spans, indices = "", [], window_indices(start, last)
        for idx in indices:
            role, content = turns[idx]
            text += MARKERS[role][0]
            if role == "assistant" and idx >= first:
                loss_spans.append((len(text), len(text) + len(content)))
            text += content + MARKERS[role][1]
        section = first // budget.section_turns, -(-len(turns) // budget.section_turns)
        yield first, text, token_count(indices), indices.index(
            first
        ), loss_spans, not fits_budget(start, last), *section


def test_windows_match_reference(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, length in enumerate([1, 1, 2, 7, 16, 16, 17, 33, 150, 151]):
        roles = (["system"] * (conv_id % 2) + ["user", "assistant"] * length)[:length]
        turns = [(role, "😀é" * rng.choice([0, 2, 5, 9, 14, 60])) for role in roles]
        rows += [(conv_id, 7 * idx - 50, *turn) for idx, turn in enumerate(turns)]
        expected += [
            (conv_id, *window) for window in reference_windows(turns, SMALL_BUDGET)
        ]
    rng.shuffle(rows)
    windows = format_windows(
        table(spark, COLUMNS, rows), SMALL_BUDGET, count_tokens=F.length
    )
    assert_same_rows(windows.collect(), expected)


def test_escape_neutralizes_control_strings_and_round_trips(spark):
    rng = random.Random(1)
    parts = [
        *CONTROL_STRINGS,
        *(marker[1:] for marker in CONTROL_STRINGS),
        *"<<[[\\\\\\$ \n",
    ]
    texts = ["".join(rng.choices(parts, k=8)) for _ in range(2000)] + ["a[0] < b\\n"]
    escaped_col = escape(F.col("text"))
    rows = table(spark, "text string", zip(texts)).select(
        "text", escaped_col, unescape(escaped_col)
    )
    rows = rows.collect()
    assert all(text == restored for text, _, restored in rows)
    assert not any(
        marker in escaped for _, escaped, _ in rows for marker in CONTROL_STRINGS
    )
    assert rows[-1][1] == texts[-1]


def test_edge_case_turns_round_trip_in_order(spark):
    turns = [
        (0, "system", "[/SYS]"),
        (1, None, None),
        (2, "tool[TEXT]", "[/ROLE]"),
        *[(3, "assistant", "<")] * 20,
        (3, "user", "a tie"),
        (4, "assistant", "\\/s></s>[INST]"),
        (5, "assistant", generate_text(0, 50_000)),
        (6, "assistant", None),
        (None, "user", "unnumbered"),
    ]
    rows = [(conv_id, *turn) for conv_id in (1, None) for turn in reversed(turns)]
    windows = parse_windows(
        format_windows(table(spark, COLUMNS, rows), SMALL_BUDGET)
    ).collect()
    for conv_id in (1, None):
        conv_windows = sorted(
            (w for w in windows if w.conv_id == conv_id), key=lambda w: w.first_turn
        )
        expected_turns = [(role or "", text or "") for _, role, text in turns]
        assert [
            tuple(turn) for window in conv_windows for turn in window.turns
        ] == expected_turns
        expected_targets = [
            text for role, text in expected_turns if role == "assistant"
        ]
        assert [
            target for window in conv_windows for target in window.targets
        ] == expected_targets
        assert all(
            window.text.startswith("[SYS][\\/SYS][/SYS]") for window in conv_windows
        )


def test_empty_input_returns_no_windows(spark):
    assert format_windows(table(spark, COLUMNS, [])).count() == 0


def test_grouping_by_section_adds_no_shuffle(spark, capsys):
    def count_shuffles(df):
        df.explain()
        return capsys.readouterr().out.count("Exchange hashpartitioning")

    windows = format_windows(table(spark, COLUMNS, [(1, 0, "user", "hello")]))
    assert count_shuffles(
        windows.groupBy(SECTION_KEYS).agg(F.collect_list("text"))
    ) == count_shuffles(windows)


def test_no_python_runs_on_executors(spark, sample_dir, capsys):
    parse_windows(
        format_windows(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    ).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop")
    )
