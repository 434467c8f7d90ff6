"""Repair chat logs so that each has an optional system turn followed by alternating user and assistant turns.

A conversation is normally parsed in a single task. Oversized conversations are split into chunks (the ``stretch``
column) and parsed in parallel. Only their parse chart cells, a few bytes per row, are merged in one task, and the
resulting edits are then applied to each chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotelake.llm.frames import WorkerSingleton, working_tables
from quotelake.llm.grammar import (
    LEGAL_TRANSITIONS,
    Cell,
    Chart,
    EditCosts,
    Terminal,
    find_best_repair,
    joined,
)
from quotelake.operators.joins import prepare_for_join
from quotelake.operators.sliced_windows import SlicedWindow, sum_before
from quotelake.runtime import materialize

_WHITE_SPACE = " \t\n\v\f\r"
_FULL_STOPS = (".", "!", "?")
_ROLES = ("user", "assistant")
_BATCH_CHARACTERS = 2 << 20

_FAULT_TYPES = ("gaps", "blank", "duplicate", "truncated", "illegal")
_REPORT_TYPE = pa.struct(
    {**dict.fromkeys((*_FAULT_TYPES, "cost"), pa.int64()), "audit": pa.string()}
)
_TURN_TYPE = pa.struct(
    {
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
        "edit": pa.string(),
        "source_turn": pa.int64(),
    }
)
_REPAIRED_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "report": _REPORT_TYPE, "turns": pa.list_(_TURN_TYPE)}
)
_BOUNDARY_TURN_TYPE = pa.struct({"turn": pa.int64(), "role": pa.string()})
_PARSED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("conv_id", "stretch", "rows"), pa.int64()),
        "faults": pa.list_(pa.int64()),
        "cell": pa.list_(
            pa.struct({"symbol": pa.string(), "cost": pa.int64(), "audit": pa.string()})
        ),
        **dict.fromkeys(("first", "last"), _BOUNDARY_TURN_TYPE),
    }
)
_EDIT_SCRIPT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("conv_id", "stretch", "start", "length"), pa.int64()),
        "edits": pa.string(),
        "report": _REPORT_TYPE,
    }
)


class _TurnRow(NamedTuple):
    turn: int | None
    role: str
    text: str = ""
    seen_earlier: bool = False


@dataclass(frozen=True)
class RepairResult:
    """The repaired conversations and a per-conversation report of faults and edits.

    ``report`` has columns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``. ``turns`` has columns
    ``conv_id, turn, role, text, edit, source_turn``, where ``turn`` is zero-based and contiguous.
    """

    report: DataFrame
    turns: DataFrame


def _iter_tuples(
    table: pa.RecordBatch | pa.Table, columns: Sequence[str]
) -> Iterator[tuple]:
    return zip(*[table[name].to_pylist() for name in columns], strict=True)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _count_transition_faults(
    adjacent_rows: Iterable[tuple[_TurnRow, _TurnRow]],
) -> tuple[int, int]:
    """Count missing turn numbers and illegal role transitions between adjacent rows."""
    gaps = illegal = 0
    for previous, current in adjacent_rows:
        gaps += 0 if previous.turn is None else max(current.turn - previous.turn - 1, 0)
        illegal += previous.role[:1] + current.role[:1] not in LEGAL_TRANSITIONS
    return gaps, illegal


def _parse(rows: list[_TurnRow], chart: Chart) -> tuple[tuple[int, ...], Cell]:
    """Parse consecutive rows and return their fault counts, in ``_FAULT_TYPES`` order, and their chart cell."""
    seen = set()
    terminals = []
    counts = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    for _, role, text, seen_earlier in rows:
        if not (stripped := text.rstrip(_WHITE_SPACE)):
            fault = "blank"
        elif seen_earlier or (role, text) in seen:
            fault = "duplicate"
        else:
            fault = None if stripped.endswith(_FULL_STOPS) else "truncated"
        seen.add((role, text))
        counts[fault] += 1
        must_delete = fault in ("blank", "duplicate")
        terminals.append(
            Terminal("" if must_delete else role[:1], must_delete, fault == "truncated")
        )
    gaps, illegal = _count_transition_faults(pairwise(rows))
    return (
        gaps,
        counts["blank"],
        counts["duplicate"],
        counts["truncated"],
        illegal,
    ), chart.parse(terminals)


def _repaired_length(edits: str) -> int:
    return len(edits) - edits.count("D")


def _apply_edits(
    rows: Iterable[_TurnRow], edits: str, start_turn: int, total_turns: int
) -> list[tuple]:
    """Apply ``edits``, numbering turns from ``start_turn``. The last of the ``total_turns`` is an assistant turn."""
    rows, turns = iter(rows), []
    for edit in edits:
        row = _TurnRow(None, "") if edit == "I" else next(rows)
        if edit != "D":
            turn = start_turn + len(turns)
            turns.append(
                (
                    turn,
                    row.role if edit == "K" else _ROLES[(total_turns - turn) % 2],
                    row.text,
                    edit,
                    row.turn,
                )
            )
    return turns


def _repair_unchunked(rows: DataFrame, worker_chart: WorkerSingleton) -> DataFrame:
    """Repair conversations with a single shuffle, returning one ``_REPAIRED_SCHEMA`` row per conversation."""

    def repair_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in _iter_tuples(batch, ["conv_id", "turn", "role", "text"])
        )
        chart = worker_chart.value
        repaired = []
        buffered_chars = 0
        for conv_id, group in groupby(input_rows, itemgetter(0)):
            conversation = [_TurnRow(*row[1:]) for row in group]
            faults, cell = _parse(conversation, chart)
            cost, edits = find_best_repair(cell)
            repaired.append(
                (
                    conv_id,
                    (*faults, cost, edits),
                    _apply_edits(conversation, edits, 0, _repaired_length(edits)),
                )
            )
            buffered_chars += sum(len(row.text) + 100 for row in conversation)
            if buffered_chars > _BATCH_CHARACTERS:
                yield _to_record_batch(repaired, _REPAIRED_SCHEMA)
                repaired, buffered_chars = [], 0
        yield _to_record_batch(repaired, _REPAIRED_SCHEMA)

    sorted_rows = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    )
    return sorted_rows.mapInArrow(repair_partition, from_arrow_schema(_REPAIRED_SCHEMA))


def _assign_chunks(rows: DataFrame, stretch_rows: int) -> DataFrame:
    """Add the per-conversation row index (``place``), chunk ID (``stretch``) and duplicate flag (``seen_earlier``)."""
    # The struct makes the key null-safe, and the salt lets range partitioning separate identical rows.
    salted = rows.withColumns(
        {"conversation": F.struct("conv_id"), "salt": F.spark_partition_id()}
    )
    window = SlicedWindow(keys=["conversation"], order=["turn", "role", "text", "salt"])
    indexed = materialize(
        window.add(window.cut(salted), place=sum_before(F.lit(1))), "places"
    )
    indexed = indexed.withColumn("digest", F.sha2("text", 256))
    message_keys = ["conversation", "role", "digest"]
    first_occurrences = prepare_for_join(
        indexed.groupBy(*message_keys).agg(F.min("place").alias("first_place"))
    )
    chunk_id = F.call_function("div", F.col("place"), F.lit(stretch_rows)).alias(
        "stretch"
    )
    seen_earlier = (F.col("place") > F.col("first_place")).alias("seen_earlier")
    return materialize(
        indexed.join(first_occurrences, message_keys).select(
            *rows.columns, "place", chunk_id, seen_earlier
        ),
        "stretches",
    )


def _rows_of(chunk: pa.Table) -> list[_TurnRow]:
    return list(
        map(_TurnRow._make, _iter_tuples(chunk.sort_by("place"), _TurnRow._fields))
    )


def _resolve_chunk_edits(parsed: pa.Table) -> pa.Table:
    """Build per-chunk edit scripts from a conversation's ``_PARSED_SCHEMA`` rows. Only the first holds the report."""
    chunks = parsed.sort_by("stretch").to_pylist()
    cells = [
        {entry["symbol"]: (entry["cost"], entry["audit"]) for entry in chunk["cell"]}
        for chunk in chunks
    ]
    cost, edits = find_best_repair(joined(cells))
    gaps, illegal = _count_transition_faults(
        (_TurnRow(**previous["last"]), _TurnRow(**current["first"]))
        for previous, current in pairwise(chunks)
    )
    faults = map(
        sum,
        zip(
            (gaps, 0, 0, 0, illegal),
            *[chunk["faults"] for chunk in chunks],
            strict=True,
        ),
    )
    report = (*faults, cost, edits)
    total_turns = _repaired_length(edits)

    row_edit_offsets = np.flatnonzero(
        np.frombuffer(edits.encode(), np.uint8) != ord("I")
    )
    boundaries = row_edit_offsets[np.cumsum([chunk["rows"] for chunk in chunks])[:-1]]
    edit_scripts, start_turn = [], 0
    for chunk, (start, end) in zip(
        chunks, pairwise([0, *boundaries, len(edits)]), strict=True
    ):
        edit_scripts.append(
            (
                chunk["conv_id"],
                chunk["stretch"],
                start_turn,
                total_turns,
                edits[start:end],
                None if start else report,
            )
        )
        start_turn += _repaired_length(edits[start:end])
    return pa.table(_to_record_batch(edit_scripts, _EDIT_SCRIPT_SCHEMA))


def _repair_chunked(
    rows: DataFrame, worker_chart: WorkerSingleton, stretch_rows: int
) -> DataFrame:
    """Repair oversized conversations in chunks, returning one ``_REPAIRED_SCHEMA`` row per chunk."""

    def parse_chunk(chunk: pa.Table) -> pa.Table:
        chunk_rows = _rows_of(chunk)
        key = next(_iter_tuples(chunk[:1], ["conv_id", "stretch"]))
        faults, cell = _parse(chunk_rows, worker_chart.value)
        entries = [(symbol, *best_repair) for symbol, best_repair in cell.items()]
        return pa.table(
            _to_record_batch(
                [
                    (
                        *key,
                        len(chunk_rows),
                        faults,
                        entries,
                        chunk_rows[0][:2],
                        chunk_rows[-1][:2],
                    )
                ],
                _PARSED_SCHEMA,
            )
        )

    def repair_chunk(chunk: pa.Table, edit_script: pa.Table) -> pa.Table:
        [(conv_id, report, *edit_args)] = _iter_tuples(
            edit_script, ["conv_id", "report", "edits", "start", "length"]
        )
        return pa.table(
            _to_record_batch(
                [(conv_id, report, _apply_edits(_rows_of(chunk), *edit_args))],
                _REPAIRED_SCHEMA,
            )
        )

    chunks = _assign_chunks(rows, stretch_rows).groupBy("conv_id", "stretch")
    parsed = chunks.applyInArrow(parse_chunk, from_arrow_schema(_PARSED_SCHEMA))
    edit_scripts = parsed.groupBy("conv_id").applyInArrow(
        _resolve_chunk_edits, from_arrow_schema(_EDIT_SCRIPT_SCHEMA)
    )
    return chunks.cogroup(edit_scripts.groupBy("conv_id", "stretch")).applyInArrow(
        repair_chunk, from_arrow_schema(_REPAIRED_SCHEMA)
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), stretch_rows: int = 2000
) -> RepairResult:
    """Detect faults in ``(conv_id, turn, role, text)`` rows and repair each conversation with minimum-cost edits.

    Rows are sorted by ``turn`` (nulls first), role and text. Only the first matching fault is counted for each row:
    ``blank`` if it has only ASCII whitespace, ``duplicate`` if its role and text appeared earlier, or ``truncated`` if
    it doesn't end in one of ``.!?``. ``gaps`` counts missing turn numbers between the lowest and the highest.
    ``illegal`` counts pairs of adjacent rows whose role initials aren't in ``LEGAL_TRANSITIONS``.

    Each row is kept (K), relabeled as user or assistant (R), or deleted (D). Blank and duplicate rows are always
    deleted, and empty turns may be inserted (I). ``audit`` holds the edit script, with cost ties broken
    lexicographically. Conversations of more than ``stretch_rows`` rows are split across tasks, with the same result.

    A null role or text is replaced with a single space, and rows with a null ``conv_id`` form one conversation.
    Repeated rows count as duplicates, and texts are compared and returned without truncation. Other columns are
    ignored. Empty input produces two empty DataFrames.
    """
    if min(costs) < 0 or costs.insert < 1 or stretch_rows < 1:
        raise ValueError(
            "No cost may be negative, an insertion must cost something, and a stretch needs a row."
        )
    spark = turns.sparkSession
    key_columns = [F.col(name).cast("long").alias(name) for name in ("conv_id", "turn")]
    rows = turns.select(
        *key_columns,
        *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")],
    )
    worker_chart = WorkerSingleton(spark, partial(Chart, costs))
    with working_tables(spark, "conversations") as persist_result:
        row_counts = rows.groupBy(F.col("conv_id").alias("long_id")).count()
        oversized = row_counts.where(F.col("count") > stretch_rows)
        if oversized.isEmpty():
            repaired = persist_result(_repair_unchunked(rows, worker_chart))
        else:
            oversized, join_condition = materialize(oversized, "long"), F.col(
                "conv_id"
            ).eqNullSafe(F.col("long_id"))
            repaired_chunks = _repair_chunked(
                rows.join(oversized, join_condition, "left_semi"),
                worker_chart,
                stretch_rows,
            )
            repaired = persist_result(
                _repair_unchunked(
                    rows.join(oversized, join_condition, "left_anti"), worker_chart
                ).union(repaired_chunks)
            )
    report = repaired.where(F.col("report").isNotNull()).select("conv_id", "report.*")
    return RepairResult(report, repaired.select("conv_id", F.inline("turns")))


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Return ``(conv_id, sha256)``, hashing each conversation's newline-joined ``role:text`` lines in ``turn`` order.

    Lines are hashed incrementally, so a whole conversation never has to fit in memory.
    """
    schema = pa.schema({"conv_id": pa.int64(), "sha256": pa.string()})

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for conv_id, line in _iter_tuples(batch, ["conv_id", "line"]):
                if pending and pending[-1][0] == conv_id:
                    pending[-1][1].update(b"\n" + line)
                else:
                    pending.append((conv_id, hashlib.sha256(line)))
            yield _to_record_batch(
                [(conv_id, hasher.hexdigest()) for conv_id, hasher in pending[:-1]],
                schema,
            )
            del pending[:-1]
        yield _to_record_batch(
            [(conv_id, hasher.hexdigest()) for conv_id, hasher in pending], schema
        )

    lines = turns.select(
        "conv_id", "turn", F.concat_ws(":", "role", "text").cast("binary").alias("line")
    )
    sorted_lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return sorted_lines.mapInArrow(hash_partition, from_arrow_schema(schema))
