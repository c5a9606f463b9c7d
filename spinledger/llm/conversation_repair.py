"""Detect faults in logged conversations and repair them with minimum-cost edits.

Rows are shuffled once by conversation and sorted by turn. Each task streams them through the
dynamic programming algorithm in ``turn_edits``, carrying its state across Arrow batches. Each row
is buffered with two bytes of backpointers until its conversation ends and the best path can be
traced back. Buffered rows that do not fit in memory are spilled.

A conversation too long for one task is split into parts. Each part's cost between every pair of
states is computed first, which determines its entry and exit states on the best path. The parts are
then streamed like whole conversations, with the same result.
"""

import hashlib
import io
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    left,
    lit,
    posexplode,
    right,
    rtrim,
    sha2,
    split,
    struct,
    substring,
    transform,
    try_subtract,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from spinledger.functions.numbers import or_zero
from spinledger.llm.backlog import SpillBuffer
from spinledger.llm.turn_edits import (
    BLANK,
    DUPLICATE,
    END,
    FAULTS,
    CONTINUES,
    START,
    TRUNCATED,
    Aligner,
    EditCosts,
)
from spinledger.llm.workers import prepare_workers
from spinledger.operators.sequences import (
    RunningValuesFn,
    look_back_in_slices,
    look_back_in_window,
)
from spinledger.operators.skew import attach, split_heavy_groups
from spinledger.sources import files
from spinledger.sources.scratch import materialise, new_scratch_path

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = [".", "!", "?"]
_OPENING_CHARS = 64
_PART_KEYS = ["conv_id", "part"]
_FINDING_COLUMNS = [
    "conv_id",
    "position",
    "turn",
    "role",
    "text",
    "fault",
    "n_missing",
    "is_illegal",
]
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_AUDITS_PER_BATCH = 4096


@dataclass(frozen=True)
class RepairResult:
    """Edited rows of the conversations processed ``whole`` and of those processed ``in_parts``."""

    whole: DataFrame
    in_parts: DataFrame | None
    id_type: DataType

    def rows(self) -> DataFrame:
        """Return every input row with its findings and edits, keyed by ``conv_id, position``.

        ``position`` is one-based. The findings are ``fault``, ``n_missing`` (turn numbers skipped
        before the row) and ``is_illegal`` (its role may not follow the previous one). ``edits``
        holds the one-letter codes of the edits applied at the row, ``cost`` their cost, and
        ``repaired`` the list of turns that replaces the row.
        """
        rows = self.whole if self.in_parts is None else self.whole.union(self.in_parts)
        return self._typed(rows).withColumn("turn", col("turn").cast("long"))

    def turns(self) -> DataFrame:
        """Return the repaired conversations as ``conv_id, position, step, role, text``."""
        turns = posexplode("repaired").alias("step", "turn")
        exploded = self.rows().select("conv_id", "position", turns)
        return exploded.select("conv_id", "position", "step", "turn.*")

    def audit(self, expected_df: DataFrame | None = None) -> DataFrame:
        """Return each conversation's finding counts, ``cost``, ``audit`` and ``repaired_sha256``.

        ``audit`` concatenates all its edit codes, and the digest covers its repaired turns as
        ``role:text`` lines. Both depend on row order, so even the longest conversation is streamed
        through a single task here. A ``conv_id`` in ``expected_df`` that has no rows is reported as
        an empty conversation.
        """
        counts_ddl = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
        schema = f"conv_id string, {counts_ddl}, audit string, repaired_sha256 string"
        audits = _prepare_audit_rows(self.whole).mapInPandas(_audit_partition, schema)
        if self.in_parts is not None:
            repartitioned = _prepare_audit_rows(self.in_parts).repartition("conv_id")
            sorted_rows = repartitioned.sortWithinPartitions("conv_id", "position")
            audits = audits.union(sorted_rows.mapInPandas(_audit_partition, schema))
        if expected_df is None:
            return self._typed(audits)
        defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
        joined = attach(
            expected_df.select("conv_id").distinct(), self._typed(audits), ["conv_id"]
        )
        return joined.fillna(dict.fromkeys(_COUNT_COLUMNS, 0) | defaults)

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("conv_id", col("conv_id").cast(self.id_type))


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    part_rows: int = 1_000_000,
    max_held_bytes: int = 32 << 20,
) -> RepairResult:
    """Repair rows of ``conv_id, turn, role, text`` into conversations with alternating roles.

    A row's fault is the first that applies: blank, duplicate (same role and text as an earlier
    row), or truncated (text does not end in ".", "!" or "?"). Blank and duplicate rows are always
    deleted. Any other row is kept, relabelled with the expected role or deleted, and empty turns
    may be inserted. Roles are identified by their first letter. Ties in cost are broken by the
    lexicographically smallest edit codes.

    A null role or text is treated as empty, null turns sort first, and rows with a null id form one
    conversation. Rows with the same turn are ordered by role, then by text prefix, and repeated
    rows count as duplicates. Texts of any length are compared in full by SHA-256. Other columns are
    ignored, and empty input gives empty output. ``part_rows`` and ``max_held_bytes`` only control
    task size and do not affect the result.
    """
    prepare_workers(turns.sparkSession)
    string_cols = [
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    ]
    rows = turns.select("conv_id", col("turn").cast("long"), *string_cols)
    rows = rows.toDF("conv_id", "turn", "role", "text")
    heavy_keys = (
        rows.groupBy("conv_id").count().where(col("count") > part_rows).drop("count")
    )
    regular_rows, heavy_rows = split_heavy_groups(rows, ["conv_id"], heavy_keys)

    whole = _detect_faults(regular_rows.repartition("conv_id"), look_back_in_window)
    whole = whole.withColumns({"entry": lit(START), "goal": lit(END)})
    align = partial(
        _align_partitions,
        costs=costs,
        part_rows=part_rows,
        max_held_bytes=max_held_bytes,
    )
    in_parts = None
    if heavy_rows is not None:
        in_parts = align(
            _partition_long_conversations(
                _detect_faults(heavy_rows, look_back_in_slices), costs, part_rows
            )
        )
    return RepairResult(align(whole), in_parts, turns.schema["conv_id"].dataType)


def _detect_faults(rows: DataFrame, running_values_fn: RunningValuesFn) -> DataFrame:
    """Return each row's findings and the ``initial`` of its role, or "?" for an unknown role."""
    initial = left("role", lit(1))
    enriched = rows.withColumns(
        {
            "digest": unhex(sha2("text", 256)),
            "opening": left("text", lit(_OPENING_CHARS)),
            "initial": when(initial.isin("s", "u", "a"), initial).otherwise("?"),
        }
    )
    ranked = running_values_fn(enriched, ["conv_id", "role", "digest"], ["turn"])
    ranked = ranked.withColumnRenamed("position", "copy")
    order_cols = ["turn", "role", "opening", "digest", "copy"]
    ordered = running_values_fn(
        ranked, ["conv_id"], order_cols, carry=["turn", "initial"]
    )

    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    transition = concat("previous_initial", "initial")
    findings = {
        "fault": when(last_char == "", BLANK)
        .when(col("copy") > 1, DUPLICATE)
        .when(~last_char.isin(_SENTENCE_ENDS), TRUNCATED),
        "n_missing": greatest(
            or_zero(try_subtract("turn", "previous_turn")) - 1, lit(0)
        ),
        "is_illegal": transition.isNotNull() & ~transition.isin("su", "ua", "au"),
    }
    return ordered.withColumns(findings).select(*_FINDING_COLUMNS, "initial")


def _partition_long_conversations(
    rows: DataFrame, costs: EditCosts, part_rows: int
) -> DataFrame:
    """Repartition long conversations by part, adding each part's ``entry`` and ``goal`` states."""

    def compute_transition_costs(part: pa.Table) -> pa.Table:
        part = part.sort_by("position")
        turns = list(zip(part["initial"].to_numpy(), part["fault"].to_numpy()))
        transition_costs = pa.array([list(Aligner(costs).crossings(turns))])
        return part.select(_PART_KEYS)[:1].append_column("crossings", transition_costs)

    def resolve_boundary_states(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        states = pa.array(
            Aligner(costs).route(parts["crossings"].to_pylist()), pa.int32()
        )
        with_entry = parts.select(_PART_KEYS).append_column("entry", states[:-1])
        return with_entry.append_column("goal", states[1:])

    with_part = rows.withColumn(
        "part", call_function("div", col("position") - 1, lit(part_rows))
    )
    keys_ddl = with_part.select(*_PART_KEYS).schema.toDDL()
    boundary_states = (
        with_part.select(*_PART_KEYS, "position", "initial", "fault")
        .groupBy(*_PART_KEYS)
        .applyInArrow(
            compute_transition_costs, f"{keys_ddl}, crossings array<array<long>>"
        )
        .groupBy("conv_id")
        .applyInArrow(resolve_boundary_states, f"{keys_ddl}, entry int, goal int")
    )
    return attach(with_part, materialise(boundary_states), _PART_KEYS).repartition(
        *_PART_KEYS
    )


def _align_partitions(
    rows: DataFrame, costs: EditCosts, part_rows: int, max_held_bytes: int
) -> DataFrame:
    """Sort each partition and stream it through the aligner. A part must not span partitions."""
    spark = rows.sparkSession
    is_part_start = (col("position") - 1) % part_rows == 0
    # Cast to string so that null and very large ids and turns pass through pandas unchanged.
    string_casts = {name: col(name).cast("string") for name in ("conv_id", "turn")}
    sorted_rows = (
        rows.sortWithinPartitions("conv_id", "position")
        .withColumns(
            string_casts
            | {"entry": when(is_part_start, col("entry")).otherwise(CONTINUES)}
        )
        .select(*_FINDING_COLUMNS, "entry", "goal", "initial")
    )
    findings_schema = sorted_rows.select(*_FINDING_COLUMNS).schema
    buffer_schema = to_arrow_schema(findings_schema).append(
        pa.field("backpointers", pa.uint16())
    )
    spill_dir = files.qualify_path(spark, new_scratch_path(spark, "backlog"))

    def align_partition(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(costs)
        for _, segment in groupby(
            _run_forward_pass(frames, aligner), key=lambda item: item[0]
        ):
            with SpillBuffer(buffer_schema, spill_dir, max_held_bytes) as buffer:
                for _, frame in segment:
                    buffer.append(frame)
                yield from _run_traceback(buffer, aligner)

    schema = f"{findings_schema.toDDL()}, cost long, edits string, roles string"
    return (
        sorted_rows.mapInPandas(align_partition, schema)
        .withColumn("repaired", _repaired_turns())
        .drop("roles")
    )


def _run_forward_pass(
    frames: Iterable[pd.DataFrame], aligner: Aligner
) -> Iterator[tuple[int, pd.DataFrame]]:
    """Yield findings with their backpointers, in numbered segments that end on part boundaries."""
    segment_id = 0
    for frame in frames:
        steps = zip(
            *(frame[name].tolist() for name in ("entry", "goal", "initial", "fault"))
        )
        annotated = frame[_FINDING_COLUMNS].assign(backpointers=aligner.forward(steps))
        part_starts = np.flatnonzero(frame["entry"] != CONTINUES)
        if len(part_starts):
            yield segment_id, annotated.iloc[: part_starts[-1]]
            segment_id = segment_id + 1
            annotated = annotated.iloc[part_starts[-1] :]
        yield segment_id, annotated


def _run_traceback(buffer: SpillBuffer, aligner: Aligner) -> Iterator[pd.DataFrame]:
    """Find each frame's end state from the backpointers alone, then yield the frames with edits."""
    end_states = [END]
    for frame_idx in range(buffer.n_frames - 1, 0, -1):
        end_states.append(
            aligner.trace(buffer.column(frame_idx, "backpointers"), end_states[-1])[1]
        )
    for frame_idx, state in enumerate(reversed(end_states)):
        frame = buffer.frame(frame_idx)
        if moves := aligner.trace(frame["backpointers"].to_numpy(), state)[0]:
            *_, cost, edits, roles = map(list, zip(*moves))
            yield frame[_FINDING_COLUMNS].assign(cost=cost, edits=edits, roles=roles)


def _repaired_turns() -> Column:
    def apply_edit(edit: Column, index: Column) -> Column:
        expected_role = when(substring("roles", index + 1, 1) == "u", "user").otherwise(
            "assistant"
        )
        role = when(edit == "K", col("role")).otherwise(expected_role)
        text = when(edit == "I", "").otherwise(col("text"))
        return when(edit != "D", struct(role.alias("role"), text.alias("text")))

    return array_compact(transform(split("edits", ""), apply_edit))


def _prepare_audit_rows(rows: DataFrame) -> DataFrame:
    lines = transform(
        "repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])
    )
    return rows.withColumn("repaired", array_join(lines, "\n")).drop(
        "turn", "role", "text"
    )


def _audit_partition(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for frame in frames for row in frame.itertuples(index=False))
    audits = (
        _audit_conversation(conv_id, group)
        for conv_id, group in groupby(rows, attrgetter("conv_id"))
    )
    while batch := list(islice(audits, _AUDITS_PER_BATCH)):
        yield pd.DataFrame(
            batch, columns=["conv_id", *_COUNT_COLUMNS, "audit", "repaired_sha256"]
        )


def _audit_conversation(conv_id: str | None, rows: Iterable) -> tuple:
    counts = Counter()
    edits = io.StringIO()
    digest = hashlib.sha256()
    separator = b""
    for row in rows:
        counts["gaps"] += row.n_missing
        counts[row.fault] += 1
        counts["illegal"] += row.is_illegal
        counts["cost"] += row.cost
        edits.write(row.edits)
        if row.repaired:
            digest.update(separator + row.repaired.encode())
            separator = b"\n"
    return (
        conv_id,
        *(counts[name] for name in _COUNT_COLUMNS),
        edits.getvalue(),
        digest.hexdigest(),
    )
