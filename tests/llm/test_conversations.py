"""Tests for conversation repair against brute-force and reference implementations. All chat turns are synthetic."""

import hashlib
import re
from itertools import groupby, pairwise, product
from random import Random

import pytest

from snapledger.llm.conversations import repair_conversations, transcript_digests
from snapledger.llm.edit_lattice import EditCosts, passages
from snapledger.session import create_small_df
from tests.compare import rows
from tests.llm.corpus import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE = " \t\n\x0b\x0c\r"


def enumerate_repairs(
    role_codes: str, defects: str, costs: EditCosts, inserts_left: int = 2
):
    """Yield the cost, edit script and resulting role codes of every edit sequence with bounded insertions."""
    edits = [(costs.insert, "I", role, 0) for role in "ua" if inserts_left]
    if not role_codes:
        yield 0, "", ""
    else:
        edits.append((costs.delete, "D", "", 1))
        if defects[0] not in "bd":
            penalty = costs.truncated * (defects[0] == "t")
            edits += [
                (penalty, "K", role_codes[0], 1),
                *((costs.rerole + penalty, "R", role, 1) for role in "ua"),
            ]
    for cost, edit_code, role, consumed in edits:
        for suffix in enumerate_repairs(
            role_codes[consumed:],
            defects[consumed:],
            costs,
            inserts_left - 1 + consumed,
        ):
            yield cost + suffix[0], edit_code + suffix[1], role + suffix[2]


def reference_repair(turns: list[tuple]) -> tuple:
    """Compute a conversation's expected report and digest by dynamic programming, backward from the last turn."""
    turns = sorted(turns, key=lambda row: (row[0] is not None, row))
    messages = [(role, text) for _, role, text in turns]
    turn_numbers = {turn for turn, *_ in turns} - {None}
    defects = [
        (
            "b"
            if not (stripped := text.strip(WHITESPACE))
            else "d" if (role, text) in messages[:i] else "t."[stripped[-1] in ".!?"]
        )
        for i, (role, text) in enumerate(messages)
    ]
    next_role = {"": "user", "s": "user", "u": "assistant", "a": "user"}

    def prepend_edit(
        cost: int, edit_code: str, lines: list[str], suffix: tuple
    ) -> tuple:
        return cost + suffix[0], edit_code + suffix[1], lines + suffix[2]

    def relax_insertions(best: dict) -> dict:
        for _ in range(2):
            best = {
                state: min(
                    best[state], prepend_edit(5, "I", [f"{role}:"], best[role[0]])
                )
                for state, role in next_role.items()
            }
        return best

    best = relax_insertions(
        {state: (0 if state in ("", "a") else 10**9, "", []) for state in next_role}
    )
    for (role, text), defect in zip(reversed(messages), reversed(defects), strict=True):
        candidates, penalty = {
            state: [prepend_edit(2, "D", [], best[state])] for state in next_role
        }, 5 * (defect == "t")
        for state in next_role if defect not in "bd" else ():
            candidates[state].append(
                prepend_edit(
                    1 + penalty,
                    "R",
                    [f"{next_role[state]}:{text}"],
                    best[next_role[state][0]],
                )
            )
            if (state, role[:1]) in (("", "s"), (state, next_role[state][0])):
                candidates[state].append(
                    prepend_edit(penalty, "K", [f"{role}:{text}"], best[role[0]])
                )
        best = relax_insertions(
            {state: min(options) for state, options in candidates.items()}
        )
    cost, edit_script, lines = best[""]
    missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev_role[:1] + curr_role[:1] not in ("su", "ua", "au")
        for (prev_role, _), (curr_role, _) in pairwise(messages)
    )
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (
        missing_turns,
        *map(defects.count, "bdt"),
        invalid_transitions,
        cost,
        edit_script,
        digest,
    )


def outcome(repair) -> list[tuple]:
    digests = dict(rows(transcript_digests(repair.turns())))
    return [
        (*row, digests.get(row[0], hashlib.sha256().hexdigest()))
        for row in rows(repair.report())
    ]


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 1), EditCosts(0, 3, 2, 0)],
    ids=["default", "ties", "free"],
)
def test_search_minimizes_cost_and_breaks_ties_by_edit_script(costs):
    rng = Random(2)
    turn_types = ["".join(pair) for pair in product("sua?", ".bt")]
    patterns = [
        *(pattern for size in range(3) for pattern in product(turn_types, repeat=size))
    ]
    for pattern in [
        *patterns,
        *(rng.choices(turn_types, k=rng.randint(3, 4)) for _ in range(40)),
    ]:
        role_codes, defects = "".join(pattern)[::2], "".join(pattern)[1::2]
        valid_repairs = (
            repair[:2]
            for repair in enumerate_repairs(role_codes, defects, costs)
            if re.fullmatch("(s?(ua)+)?", repair[2])
        )
        [actual] = passages(role_codes, defects, True, True, costs)
        assert (actual.cost, actual.label[::2]) == min(valid_repairs)


@pytest.mark.parametrize("stretch_rows", [1 << 14, 4], ids=["whole", "in stretches"])
def test_repair_matches_reference_for_any_conversation_length(
    spark, configure, stretch_rows
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng, turns = Random(3), []
    for conv_id, length in enumerate([400, *rng.choices(range(1, 12), k=120)]):
        for turn in range(length):
            role = rng.choice(
                ["system", "tool", *["user", "assistant"][turn % 2 :] * 3, "user"]
            )
            text = rng.choice(
                ["", " \n", "Again.", f"Cut {turn}", *[f"Whole {turn}! "] * 6]
            )
            turns.append(
                (conv_id, rng.choice([None, turn + 2, *[turn] * 9]), role, text)
            )
    repair = repair_conversations(
        create_small_df(spark, turns, TURNS_SCHEMA).repartition(3),
        stretch_rows=stretch_rows,
    )
    expected = [
        (key, *reference_repair([row[1:] for row in group]))
        for key, group in groupby(turns, lambda row: row[0])
    ]
    assert outcome(repair) == expected


def test_repaired_turns_reflect_every_edit_type(spark):
    messages = [
        ("system", "Be brief."),
        ("assistant", "Hi."),
        ("user", ""),
        ("user", "Why?"),
        ("tool", "So."),
    ]
    turns = create_small_df(
        spark,
        [(7, 2 * i, *message) for i, message in enumerate(messages)],
        TURNS_SCHEMA,
    )
    repair = repair_conversations(turns, EditCosts(rerole=3, delete=9, insert=2))
    assert rows(repair.report()) == [(7, 4, 1, 0, 0, 3, 14, "KIKDKR")]
    assert [
        row[1:] for row in rows(repair.turns(), "place", "turn", "role", "text")
    ] == [
        (0, "system", "Be brief."),
        (None, "user", ""),
        (2, "assistant", "Hi."),
        (6, "user", "Why?"),
        (8, "assistant", "So."),
    ]
    assert rows(repair.edits().filter("edit = 'D'"), "turn", "role") == [(4, None)]


def test_handles_nulls_duplicates_and_long_text(spark):
    long_text = "word " * 400_000 + "end."
    turns = [
        (None, None, None, "No role."),
        (None, 3, "assistant", long_text),
        (1, None, "user", None),
    ]
    turns += [(2, 0, "user", "The same row.")] * 50
    filled_turns = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in turns
    ]
    expected = [
        (key, *reference_repair([row[1:] for row in group]))
        for key, group in groupby(filled_turns, lambda row: row[0])
    ]
    assert (
        outcome(
            repair_conversations(
                with_conflicting_columns(create_small_df(spark, turns, TURNS_SCHEMA))
            )
        )
        == expected
    )
    assert [row[7] for row in expected] == ["RK", "D", "D" * 50]


def test_empty_input_returns_empty_results(spark):
    assert outcome(repair_conversations(create_small_df(spark, [], TURNS_SCHEMA))) == []
