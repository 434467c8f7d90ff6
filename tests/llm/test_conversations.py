"""Test conversation repair against an exhaustive search of edit scripts. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from quotelake.llm.conversations import repair_conversations, compute_transcript_digests
from quotelake.llm.grammar import Chart, EditCosts, Terminal, find_best_repair

SCHEMA = "conv_id long, turn int, role string, text string"
ROLE_NAMES = {"u": "user", "a": "assistant"}


def find_min_cost_edit_script(terminals: tuple[Terminal, ...]) -> tuple[int, str]:
    insertions = [
        (2 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    edits_by_position = [insertions]
    for role_initial, must_delete, is_truncated in terminals:
        keep_or_relabel = (
            []
            if must_delete
            else [
                (is_truncated, "K", role_initial),
                (2 + is_truncated, "R", "u"),
                (2 + is_truncated, "R", "a"),
            ]
        )
        edits_by_position += [[(3, "D", ""), *keep_or_relabel], insertions]
    scripts = [(0, "", "")]
    for edits in edits_by_position:
        extended_scripts = (
            tuple(x + y for x, y in zip(script, edit, strict=True))
            for script, edit in product(scripts, edits)
        )
        scripts = [
            script
            for script in extended_scripts
            if re.fullmatch("s?(ua)*u?", script[2])
        ]
    return min(
        (cost, audit)
        for cost, audit, roles in scripts
        if re.fullmatch("(s?(ua)+)?", roles)
    )


def reference_repair(rows: list[tuple]) -> tuple[tuple, tuple]:
    """Repair ``(turn, role, text)`` rows by backward shortest path; return the report and ``(role, text)`` pairs."""
    rows = [
        (turn, *[" " if value is None else value for value in message])
        for turn, *message in rows
    ]
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        )
    )
    defects = []
    for index, (_, role, text) in enumerate(rows):
        non_whitespace = re.sub(r"[\x20\x09-\x0D]", "", text)
        is_duplicate = (role, text) in [row[1:] for row in rows[:index]]
        defects.append(
            "blank"
            if not non_whitespace
            else (
                "duplicate"
                if is_duplicate
                else "truncated" * (non_whitespace[-1] not in ".!?")
            )
        )

    def prepend_edit(edit: tuple, suffix: tuple) -> tuple:
        return tuple(x + y for x, y in zip(edit, suffix, strict=True))

    def relax_insertions(best: dict) -> dict:
        for prev_role in ["u", "a", "u", "s", ""]:
            next_role = "a" if prev_role == "u" else "u"
            best[prev_role] = min(
                best[prev_role],
                prepend_edit((2, "I", ((ROLE_NAMES[next_role], ""),)), best[next_role]),
            )
        return best

    best = relax_insertions(
        {
            prev_role: (0 if prev_role in ("", "a") else 10**9, "", ())
            for prev_role in ("", "s", "u", "a")
        }
    )
    for (_, role, text), defect in zip(rows[::-1], defects[::-1], strict=True):
        new_best = {}
        truncation_cost = defect == "truncated"
        for prev_role in best:
            next_role, candidates = "a" if prev_role == "u" else "u", [
                prepend_edit((3, "D", ()), best[prev_role])
            ]
            if defect not in ("blank", "duplicate"):
                candidates.append(
                    prepend_edit(
                        (2 + truncation_cost, "R", ((ROLE_NAMES[next_role], text),)),
                        best[next_role],
                    )
                )
                if role[:1] == next_role or (role[:1], prev_role) == ("s", ""):
                    candidates.append(
                        prepend_edit(
                            (truncation_cost, "K", ((role, text),)), best[role[0]]
                        )
                    )
            new_best[prev_role] = min(candidates)
        best = relax_insertions(new_best)

    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    num_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    num_invalid_transitions = sum(
        x[1][:1] + y[1][:1] not in ("su", "ua", "au") for x, y in pairwise(rows)
    )
    defect_counts = [
        defects.count(defect) for defect in ("blank", "duplicate", "truncated")
    ]
    return (
        num_missing_turns,
        *defect_counts,
        num_invalid_transitions,
        *best[""][:2],
    ), best[""][2]


def generate_conversation_rows(
    conv_id: int | None, num_turns: int, seed: int
) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
    edge_case_texts = [
        None,
        "",
        " \t\n",
        "Again.",
        "Again.",
        "cut",
        "Done?\r\n",
        " ",
        "é😀!",
    ]
    return [
        (
            conv_id,
            None if rng.random() < 0.05 else rng.randrange(-2, 2 * num_turns),
            rng.choice(roles),
            (
                rng.choice(edge_case_texts)
                if rng.random() < 0.3
                else f"Line {n}{rng.choice('..!? ')}"
            ),
        )
        for n in range(num_turns)
    ]


def test_chart_parser_finds_min_cost_edit_script():
    terminal_variants = [
        Terminal("", True, False),
        *[
            Terminal(role_initial, False, is_truncated)
            for role_initial in "suat"
            for is_truncated in (False, True)
        ],
    ]
    chart = Chart(EditCosts())
    for length in range(4):
        for terminals in product(terminal_variants, repeat=length):
            assert find_best_repair(
                chart.parse(terminals)
            ) == find_min_cost_edit_script(terminals)


def test_repairs_match_hand_computed_examples(spark):
    rows = [
        (1, n, role, f"Fine {n}.")
        for n, role in enumerate(["system", "user", "assistant"])
    ]
    rows += [
        (2, 0, "user", "Hi."),
        (2, 0, "user", "Hi."),
        (2, 3, "user", "Anyone"),
        (2, 4, "assistant", " "),
    ]
    rows += [(3, 7, "assistant", "Unasked."), (4, None, None, None)]
    repairs = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, repairs.report.collect())) == [
        (1, 0, 0, 0, 0, 0, 0, "KKK"),
        (2, 2, 1, 1, 1, 2, 9, "KDRD"),
        (3, 0, 0, 0, 0, 0, 2, "IK"),
        (4, 0, 1, 0, 0, 0, 3, "D"),
    ]
    assert sorted(map(tuple, repairs.turns.filter("conv_id > 1").collect())) == [
        (2, 0, "user", "Hi.", "K", 0),
        (2, 1, "assistant", "Anyone", "R", 3),
        (3, 0, "user", "", "I", None),
        (3, 1, "assistant", "Unasked.", "K", 7),
    ]


@pytest.mark.parametrize("stretch_rows", [2000, 7, 1])
def test_repairs_match_reference_with_and_without_chunking(spark, stretch_rows):
    rows = [
        row for n in range(40) for row in generate_conversation_rows(n, 1 + n % 15, n)
    ]
    rows += [
        *generate_conversation_rows(99, 150, 99),
        *generate_conversation_rows(None, 30, 100),
        *[(77, 1, "user", "The same.")] * 20,
    ]
    rows += [
        (78, 0, "user", "long " * 200_000),
        (78, 1, "assistant", "long " * 200_000 + "."),
    ]
    conflicting_columns = {
        name: F.lit("clash")
        for name in ("audit", "place", "stretch", "slice", "count", "odd`.name")
    }
    turns = (
        spark.createDataFrame(rows, SCHEMA)
        .repartition(3)
        .withColumns(conflicting_columns)
    )
    repairs = repair_conversations(turns, stretch_rows=stretch_rows)

    conversations = defaultdict(list)
    repaired = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    for row in repairs.turns.orderBy("turn").collect():
        assert row.turn == len(repaired[row.conv_id])
        repaired[row.conv_id].append((row.role, row.text))
    transcripts = {
        conv_id: "\n".join(map(":".join, messages)).encode()
        for conv_id, messages in repaired.items()
    }
    digests = dict(compute_transcript_digests(repairs.turns).collect())
    assert digests == {
        conv_id: hashlib.sha256(text).hexdigest()
        for conv_id, text in transcripts.items()
    }
    reports = repairs.report.collect()
    assert len(reports) == len(conversations)
    for report in reports:
        assert (report[1:], tuple(repaired[report.conv_id])) == reference_repair(
            conversations[report.conv_id]
        )


def test_custom_edit_costs_are_applied_and_validated(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "Unasked.")], SCHEMA)
    assert repair_conversations(turns, EditCosts(delete=1)).report.first()[-2:] == (
        1,
        "D",
    )
    with pytest.raises(ValueError, match="insertion"):
        repair_conversations(turns, EditCosts(insert=0))


def test_empty_input_returns_empty_results(spark):
    repairs = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert (
        repairs.report.count()
        == repairs.turns.count()
        == compute_transcript_digests(repairs.turns).count()
        == 0
    )
