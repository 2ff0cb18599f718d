"""The tree of conversation openings against a brute-force version."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from blotter.llm import prefix_tree


def tree_by_brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes with the columns of ``conversation_tree``, for lists of (role, text)."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children: dict[tuple, int] = {}
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * words
    return {(convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children.get(node, 0), leaves[node],
             saved[node], hashlib.sha256(",".join(str(c) for c in convs if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, convs in members.items()}


def _made_up(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations that share openings; one is very long, many are copies, one has no turns."""
    draw = random.Random(seed)
    out = {i: [(draw.choice(["user", ""]), draw.choice(["a b", "", "c  d\te", "Ü"])) for _ in range(draw.randrange(1, 7))]
           for i in range(150)}
    out |= {i * 1000: [("user", "hello you"), ("assistant", "hi"), ("user", "bye now")] for i in range(1, 60)}
    out[500] = [("user", f"turn {i % 7}") for i in range(400)]
    out[501] = out[500][:250] + [("user", "other")]
    return out | {-7: out[3], 777: []}


@pytest.mark.parametrize("part_nodes, run", [(20_000, 4096), (30, 16)])
def test_tree(spark, monkeypatch, part_nodes, run):
    monkeypatch.setattr(prefix_tree, "PART_NODES", part_nodes)
    monkeypatch.setattr(prefix_tree, "RUN", run)
    monkeypatch.setattr(prefix_tree.join_by_demand, "__defaults__", ("inner", run))
    conversations = _made_up(part_nodes)
    rows = [(c, None if i == 0 else i * 3, role or None, text or None, "x", 5)
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    rows.append((None, 1, "user", "left out", "x", 5))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string, node1 long")
    ids = spark.createDataFrame([(777,), (3,), (None,)], "conv_id long")
    got = [tuple(r) for r in prefix_tree.conversation_tree(turns, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == tree_by_brute_force(conversations)


def test_equal_turn_numbers_and_empty_table(spark):
    rows = [(1, 1, "user", "a"), (1, 1, "user", "b"), (2, 1, "user", "b"), (2, 1, "user", "a"), (3, 1, "user", "a"), (3, 1, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.depth): r for r in prefix_tree.conversation_tree(turns).collect()}
    assert got[1, 2].n_convs == 2 and got[3, 2].n_convs == 1 and got[1, 0].n_convs == 3
    assert prefix_tree.conversation_tree(turns.where("false")).count() == 0
