"""Test conversation repair against an exhaustive edit-script search. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import product

import pandas as pd
import pyarrow as pa
import pytest

from spinledger.llm.backlog import SpillBuffer
from spinledger.llm.conversation_repair import repair_conversations
from spinledger.llm.turn_edits import END, CONTINUES, START, Aligner, EditCosts
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import (
    make_df,
    sort_rows,
    get_physical_plan,
    collect_sorted,
    session_settings,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"u": "user", "a": "assistant"}
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}


def reference_min_cost_repair(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Return the cost, edits and turns of the best repair of ``(role, text, fault)`` rows.

    Uses uniform-cost search, so the first complete repair found has the minimum cost.
    """
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, pos, initials, turns = heapq.heappop(queue)
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, turns
        if (pos, initials) in seen or not re.fullmatch("s?(ua)*u?", initials):
            continue
        seen.add((pos, initials))
        options = [(costs.insert, "I", 0, [(role, "")]) for role in ROLES.values()]
        if pos < len(rows):
            role, text, fault = rows[pos]
            options.append((costs.delete, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                options.append((penalty, "K", 1, [(role, text)]))
                options += [
                    (costs.rerole + penalty, "R", 1, [(r, text)])
                    for r in ROLES.values()
                ]
        for edit_cost, edit, step, added in options:
            next_initials = initials + "".join(role[:1] or "?" for role, _ in added)
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edits + edit,
                    pos + step,
                    next_initials,
                    (*turns, *added),
                ),
            )


def reference_repairs(rows: list[tuple]) -> tuple[list[tuple], dict]:
    """Return the expected audit rows and the non-empty repaired turn lists by conversation ID."""
    rows_by_conv = defaultdict(list)
    audits = []
    repaired = {}
    for conv_id, turn, role, text in rows:
        rows_by_conv[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_rows in rows_by_conv.items():
        messages, classified = [row[2:] for row in sorted(conv_rows)], []
        for i, (role, text) in enumerate(messages):
            last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            checks = {
                "blank": not last_char,
                "duplicate": (role, text) in messages[:i],
                "truncated": last_char not in ".!?",
            }
            classified.append(
                (role, text, next((name for name in checks if checks[name]), None))
            )
        turn_numbers = {row[1] for row in conv_rows} - {None}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [sum(row[2] == name for row in classified) for name in checks]
        n_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in zip(messages, messages[1:])
        )
        cost, edits, turns = reference_min_cost_repair(classified)
        digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
        audits.append(
            (conv_id, n_gaps, *fault_counts, n_invalid_transitions, cost, edits, digest)
        )
        if turns:
            repaired[conv_id] = list(turns)
    return sort_rows(audits), repaired


def make_malformed_conversations() -> list[tuple]:
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "", None]
    rows = []
    for conv_id in [*range(120), None, 2**62 + 1]:
        for turn in range(rng.choice([1, 2, 3, 5, 8, 40])):
            sentence = random_text(rng.randrange(30), 2) + rng.choice([".", "? ", ""])
            text = rng.choice([sentence] * 9 + EDGE_CASE_TEXTS[:3])
            turn_number = rng.choice([turn] * 8 + [None, turn + 3])
            rows += [(conv_id, turn_number, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [2]
            )
    long_text = random_text(1, 100_000)
    rows += [(-1, 2**60 + i, "user", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return rows + [
        (-2, i, "user", long_text + suffix) for i, suffix in enumerate([".", "!", "."])
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 9, 1, 0), EditCosts(7, 2, 2, 1)]
)
def test_aligner_finds_lexicographically_smallest_min_cost_script(costs):
    turn_types = [*product("sua?", [None, "truncated"]), ("u", "blank")]
    rng, aligner = random.Random(2), Aligner(costs)
    short_conversations = [
        conv for n in (1, 2, 3) for conv in product(turn_types, repeat=n)
    ]
    for conv in short_conversations + [
        rng.choices(turn_types, k=rng.randint(4, 14)) for _ in range(300)
    ]:
        steps = [
            (CONTINUES if i else START, END, *turn_type)
            for i, turn_type in enumerate(conv)
        ]
        moves, _ = aligner.trace(aligner.forward(steps), END)
        actual = sum(move.cost for move in moves), "".join(move.edits for move in moves)
        assert (
            actual
            == reference_min_cost_repair(
                [(role, "", fault) for role, fault in conv], costs
            )[:2]
        )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"max_held_bytes": 0}, {"part_rows": 3, "max_held_bytes": 4000}],
    ids=["in memory", "spilled", "in parts"],
)
def test_repairs_do_not_depend_on_batches_spills_or_parts(spark, sizes):
    rows = make_malformed_conversations()
    turns = with_conflicting_columns(
        make_df(spark, rows, TURNS_SCHEMA).repartition(3), "position", "fault", "part"
    )
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        repairs = repair_conversations(turns, **sizes)
        audits = collect_sorted(repairs.audit())
        repaired = defaultdict(list)
        for conv_id, _, _, role, text in collect_sorted(repairs.turns()):
            repaired[conv_id].append((role, text))
        assert collect_sorted(repairs.rows().select("conv_id", "turn")) == sort_rows(
            r[:2] for r in rows
        )
    assert (audits, repaired) == reference_repairs(rows)


def test_repairs_large_conversation_whose_edits_depend_on_last_row(spark):
    # Which rows are reassigned to the assistant depends on the parity of the total row count.
    turns = spark.range(30_001).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "concat(id, '.') AS text"
    )
    for sizes in ({"max_held_bytes": 10_000}, {"part_rows": 7_000}):
        audit = repair_conversations(turns, **sizes).audit().first()
        assert (audit.cost, audit.audit) == (3 * 15_001, "KI" + "KR" * 15_000)


def test_texts_are_shuffled_once(spark):
    repairs = repair_conversations(
        make_df(spark, [(1, 0, "user", "Hi.")], TURNS_SCHEMA)
    )
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange", get_physical_plan(repairs.audit()), re.MULTILINE
            )
        )
        == 1
    )


def test_expected_conversation_without_rows_is_audited_as_empty(spark):
    repairs = repair_conversations(make_df(spark, [], TURNS_SCHEMA))
    assert repairs.turns().collect() == repairs.audit().collect() == []
    expected_ids = make_df(spark, [(5,), (5,)], "conv_id long")
    assert collect_sorted(repairs.audit(expected_ids)) == [
        (5, *[0] * 6, "", hashlib.sha256().hexdigest())
    ]


def test_spill_buffer_spills_above_max_bytes_and_deletes_its_file(tmp_path):
    frames = [
        pd.DataFrame({"text": ["x" * 1000, None], "code": [n, -n]}) for n in range(5)
    ]
    schema = pa.schema({"text": pa.string(), "code": pa.int64()})
    with SpillBuffer(schema, str(tmp_path), max_bytes=3000) as buffer:
        for frame in frames:
            buffer.append(frame)
        assert [buffer.column(n, "code")[0] for n in (4, 3, 0)] == [4, 3, 0]
        assert all(buffer.frame(n).equals(frame) for n, frame in enumerate(frames))
        assert 3000 < next(tmp_path.iterdir()).stat().st_size < 6000
    assert not list(tmp_path.iterdir())
