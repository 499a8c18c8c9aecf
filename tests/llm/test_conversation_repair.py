"""Cheapest repairs equal an exhaustive search, however conversations are cut into blocks."""

import hashlib
import heapq
import random
import re

import pytest

from storelens.llm.conversation_repair import repair_conversations

ALLOWED, BEGUN = re.compile(r"(s?(ua)+)?"), re.compile(r"(s?(ua)*u?)?")
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """(blank, duplicate, truncated, cost, letters, repaired turns) by trying edits in order of cost."""
    seen, faults = set(), []
    for turn in turns:
        core = turn[1].strip()
        faults.append("blank" if not core else "duplicate" if turn in seen else "" if core[-1] in ".!?" else "truncated")
        seen.add(turn)
    queue, best, reached = [(0, "", 0, "", ())], None, {}
    while queue:
        cost, letters, i, roles, kept = heapq.heappop(queue)
        if best and cost > best[0]:
            break
        if not BEGUN.fullmatch(roles) or reached.setdefault((i, roles[-1:]), cost) < cost:
            continue
        if i == len(turns) and ALLOWED.fullmatch(roles):
            best = min(best or (cost, "~"), (cost, letters, kept))
        for r, name in NAMES.items():
            heapq.heappush(queue, (cost + 3, letters + "I", i, roles + r, (*kept, (name, ""))))
        if i < len(turns):
            (role, text), fault = turns[i], faults[i]
            heapq.heappush(queue, (cost + 4, letters + "D", i + 1, roles, kept))
            if fault in ("", "truncated"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + extra, letters + "K", i + 1, roles + (role[:1] or "?"), (*kept, turns[i])))
                for r, name in NAMES.items():
                    heapq.heappush(queue, (cost + extra + 3, letters + "R", i + 1, roles + r, (*kept, (name, text))))
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), *best)


@pytest.fixture(scope="module")
def conversations():
    """Invented turns with every kind of fault; conversation 0 is long."""
    source = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No", "", " \t", "Why?", "Go on!", "so "]
    made = {c: [(source.choices(roles, (5, 5, 1, 1, 1))[0], source.choice(texts) if source.random() < 0.5 else f"{source.random()}.")
                for _ in range(60 if c == 0 else source.randint(1, 9))] for c in range(60)}
    return made | {60: [("user", "Same.")] * 7, 61: [("user", f"{i}.") for i in range(9)]}


@pytest.mark.parametrize("most_turns", [1000, 3])
def test_repairs_equal_an_exhaustive_search(spark, conversations, most_turns):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string").repartition(5)
    found = {r["conv_id"]: r for r in repair_conversations(turns, most_turns=most_turns).collect()}
    assert found.keys() == conversations.keys()
    for c, given in conversations.items():
        blank, duplicate, truncated, cost, letters, kept = cheapest(given)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(given, given[1:]))
        assert tuple(found[c])[1:] == (0, blank, duplicate, truncated, illegal, cost, letters, digest), c


def test_nulls_gaps_and_conversations_without_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, 2, "user", "Hi."), (1, 7, "assistant", "Hi."), (1, None, None, None), (None, None, "user", "Hi.")], schema)
    found = {r["conv_id"]: r for r in repair_conversations(turns, spark.createDataFrame([(1,), (9,), (None,), (9,)], "conv_id long")).collect()}
    assert tuple(found[1])[1:8] == (4, 1, 0, 0, 1, 4, "DKK")
    assert tuple(found[9])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert tuple(found[None])[1:8] == (0, 0, 0, 0, 0, 3, "KI") and len(found) == 3
    assert repair_conversations(turns.where("false")).count() == 0
