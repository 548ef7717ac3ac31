"""Repair of conversations against a search through all edits. All turns are made up for the test."""

import functools
import hashlib
import random
from collections import Counter, defaultdict

import pytest

from touchline.llm import conversation_repair
from touchline.llm.conversation_repair import conversation_digests, repair_conversations

BLANKS = " \t\n\x0b\f\r"
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def cheapest(turns: tuple) -> tuple[int, str, tuple]:
    """Cost, letters and repaired turns of the cheapest edits of turns given as role, text and fault."""

    @functools.cache
    def rest(at: int, last: str, inserted: int) -> tuple[int, str, tuple]:
        role, found = NEXT[last], []

        def edit(letter: str, cost: int, state: tuple, turn: tuple) -> None:
            more, letters, kept = rest(*state)
            found.append((cost + more, letter + letters, turn + kept))

        if at == len(turns) and last in ("", "a"):
            found.append((0, "", ()))
        if inserted < 2:
            edit("I", 3, (at, role[0], inserted + 1), ((role, ""),))
        if at < len(turns):
            name, text, fault = turns[at]
            edit("D", 4, (at + 1, last, 0), ())
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                edit("R", 3 + extra, (at + 1, role[0], 0), ((role, text),))
                if name[:1] == role[0] or (name[:1] == "s" and not last):
                    edit("K", extra, (at + 1, name[0], 0), ((name, text),))
        return min(found, default=(10**9, "", ()))

    return rest(0, "", 0)


def repaired(rows: list[tuple]) -> Counter:
    """conv_id, gaps, faults, illegal neighbours, cost, letters and digest of each conversation."""
    conversations, found = defaultdict(list), Counter()
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        seen, faults, marked = set(), Counter(), []
        for _, _, role, text in sorted(turns):
            shown = text.strip(BLANKS)
            fault = "blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated"
            seen.add((role, text))
            faults[fault] += 1
            marked.append((role, text, fault))
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        numbers = {t[1] for t in turns if t[0]}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        cost, letters, kept = cheapest(tuple(marked))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest() if kept else None
        found[conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, letters, digest] += 1
    return found


def made_turns() -> list[tuple]:
    draw, rows = random.Random(4), []
    for conv_id in [None, *range(60)]:
        for turn in range(draw.randrange(1, 12)):
            role = draw.choice(["user", "assistant"] * 4 + ["system", None, "", "tool"])
            text = draw.choice(["Yes.", "No!", "Why?", "and then", " \t", "", None, f"Turn {turn}.", f"Turn {turn}. \n", "Ça va\u0085"])
            rows += [(conv_id, draw.choice([turn, turn, turn, turn + 3, None]), role, text)] * draw.choice([1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("block", [3, 1024])
def test_repair_matches_a_search_through_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    rows = made_turns()
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, fault string, at int").repartition(3)
    repair = repair_conversations(turns)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repair.edits.filter("edit <> 'D'"), ["block", "place"]).collect()}
    assert Counter((*r, digests.get(r.conv_id)) for r in repair.summary.collect()) == repaired(rows)


def test_a_long_conversation_takes_many_blocks(spark):
    rows = [(1, k, "user" if k % 2 else "assistant", f"Turn {k}." + "x" * (k % 50 == 0)) for k in range(5000)]
    (found,) = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).summary.collect()
    # It begins with an assistant and ends with a user.
    assert (found.gaps, found.truncated, found.illegal) == (0, 100, 0)
    assert found.cost == 4 + 99 * 3 + 3
    assert found.audit == "D" + "K" * 4999 + "I"


def test_no_conversations(spark):
    repair = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.summary.count() == repair.edits.count() == 0
