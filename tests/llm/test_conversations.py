"""Tries and repairs of conversations against plain versions, on made-up chat turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from recoflow.llm import prefix_trie, turn_repair

TURNS = "conv_id long, turn long, role string, text string, depth string, content int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def turn_rows(spark, conversations: dict[int, list[tuple]]):
    """Made-up turns as a table, with columns that the operators use for themselves."""
    return spark.createDataFrame([(c, i, role, text, "x", 1) for c, turns in conversations.items()
                                  for i, (role, text) in enumerate(turns)], TURNS)


def ids(spark, conversations):
    return spark.createDataFrame([(c,) for c in conversations], "conv_id long")


def plain_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out, leaves, saved = [], dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in sorted(members, key=len, reverse=True):
        children = [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        leaves[node] = sum(leaves[n] for n in children) or 1
        own = (len(members[node]) - 1) * len((node[-1][1] or "").encode()) if node else 0
        saved[node] = own + sum(saved[n] for n in children)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(children), leaves[node], saved[node], sha(ends)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def chats() -> dict[int, list[tuple]]:
    """Short invented chats with common beginnings, fifty copies of one, a long one and empty ones."""
    rng = random.Random(3)
    chats = {c: [(rng.choice(["user", "assistant"]), rng.choice(["Yes.", "né", ""])) for _ in range(rng.randint(0, 5))]
             for c in range(100)}
    chats |= {c: [("user", "Hello."), ("assistant", "Hi.")] for c in range(100, 150)}
    chats |= {150: [("user", str(i)) for i in range(300)], 151: [("user", str(i)) for i in range(200)], 152: []}
    return chats


@pytest.mark.parametrize("turns_per_task", [2, 15, 200, 1_000_000])
def test_trie_is_the_same_however_it_is_cut(spark, chats, turns_per_task):
    found = prefix_trie.prefix_trie(turn_rows(spark, chats), ids(spark, chats), turns_per_task)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_trie(chats)


def test_trie_of_odd_rows(spark):
    nothing = turn_rows(spark, {})
    assert prefix_trie.prefix_trie(nothing).count() == 0
    turnless = prefix_trie.prefix_trie(nothing, ids(spark, [4, 7])).collect()
    assert [tuple(r) for r in turnless] == [(4, 0, None, 2, 0, 1, 0, sha("4,7"))]
    odd = spark.createDataFrame([(1, None, None, None), (1, 0, "user", "a"), (2, 0, "", ""), (2, 1, "user", "a")],
                                "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(odd).where("n_convs = 2").count() == 3


def cheapest(roles: str, faults: bytes) -> tuple[int, str]:
    """Uniform-cost search over whole role strings; equal costs in alphabetical order of the edits."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, said = heapq.heappop(heap)
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", said):
            return cost, edits
        if (at, said) in seen:
            continue
        seen.add((at, said))
        due = {"": "su", "s": "u", "u": "a", "a": "u"}[said[-1:]]
        if at < len(roles):
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, said))
        for role in due:
            if role != "s":
                heapq.heappush(heap, (cost + 3, edits + "I", at, said + role))
            if at < len(roles) and faults[at] in (turn_repair.SOUND, turn_repair.TRUNCATED):
                extra = 3 if faults[at] == turn_repair.TRUNCATED else 0
                if roles[at] == role:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, said + role))
                elif role != "s":
                    heapq.heappush(heap, (cost + extra + 3, edits + "R", at + 1, said + role))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(1)
    for _ in range(1_000):
        roles = "".join(rng.choices("uasx ", k=rng.randint(0, 7)))
        faults = bytes(rng.choice([0, 0, 0, 1, 2, 3]) for _ in roles)
        assert turn_repair.cheapest_edits(roles, faults) == cheapest(roles, faults), (roles, faults)


def test_long_conversations_take_linear_work():
    rng = random.Random(2)
    roles = "".join(rng.choices("uas", k=30_000))
    cost, edits = turn_repair.cheapest_edits(roles, bytes(len(roles)))
    assert len(edits.replace("I", "")) == len(roles) and cost > 0


def test_repair_report(spark):
    # Made-up chats, damaged on purpose.
    chats = {1: [("user", "Hello."), ("assistant", "Hi."), ("assistant", "Hi."), ("user", " \n"), ("user", "cut")],
             2: [("system", "Be kind."), ("assistant", "Sure!")], 3: [], 4: [(None, None), ("user", None)]}
    found = turn_repair.repair_report(turn_rows(spark, chats), ids(spark, chats))
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == {
        1: (0, 1, 1, 1, 2, 8 + 4, "KKDDD", sha("user:Hello.\nassistant:Hi.")),
        2: (0, 0, 0, 0, 1, 3, "KIK", sha("system:Be kind.\nuser:\nassistant:Sure!")),
        3: (0, 0, 0, 0, 0, 0, "", sha("")),
        4: (0, 2, 0, 0, 1, 8, "DD", sha("")),
    }
    assert turn_repair.repair_report(turn_rows(spark, {})).count() == 0


def test_gaps_repeated_numbers_and_repaired_texts(spark):
    # Made-up chat: turn 2 comes twice, turns 3 and 4 are missing, one turn has no number.
    turns = spark.createDataFrame(
        [(1, 5, "user", "Last."), (1, 2, "user", "B."), (1, 2, "assistant", "A."), (1, None, "user", "First.")],
        "conv_id long, turn long, role string, text string")
    plans = turn_repair.plan_repairs(turns)
    assert [(r.gaps, r.illegal, r.cost, r.audit) for r in plans.collect()] == [(2, 1, 3, "KKKR")]
    texts = [(r.position, r.text) for r in turn_repair.repaired_turns(turns, plans).collect()]
    assert [t for _, t in texts if t] == ["First.", "A.", "B.", "Last."] and [p for p, _ in texts] == [0, 1, 2, 3]
