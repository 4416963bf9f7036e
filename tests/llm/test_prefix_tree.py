"""The tree of shared beginnings against a plain dictionary of all beginnings."""

import random
from hashlib import sha256

import pytest

from replicant.llm import prefix_tree


def plain_tree(conversations):
    """Rows by distinct start, from a mapping of ids to lists of (role, text)."""
    members = {(): []}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = {}
    for start, convs in members.items():
        below = [other for other in members if other[: len(start)] == start]
        parents = {other[:-1] for other in members if other}
        ends = ",".join(str(c) for c in sorted(convs) if tuple(conversations[c]) == start)
        rows[start] = (min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs), sum(len(other) == len(start) + 1 for other in below),
                       sum(other not in parents for other in below), sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other),
                       sha256(ends.encode()).hexdigest() if ends else None)
    return rows


@pytest.mark.parametrize("few", [1, 7, 10_000])
def test_tree_matches_all_beginnings(spark, monkeypatch, few):
    monkeypatch.setattr(prefix_tree, "FEW_TURNS", few)
    monkeypatch.setattr(prefix_tree, "IDS", 7)
    rng = random.Random(few)
    # Chat turns made up for the test.
    says = [("user", "hello there"), ("user", ""), ("", "user"), ("bot", "one two  three"), ("bot", "hello there")]
    conversations = {c: [rng.choice(says[: rng.randrange(1, 6)]) for _ in range(rng.randrange(7))] for c in range(-3, 90)}
    conversations |= {c: [("user", f"question {c}")] for c in range(200, 270)} | {c: [says[0]] * 12 for c in range(300, 330)}
    rows = [(c, i or None, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "nobody", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, id string").repartition(3)
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_tree.prefix_tree(turns, every).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_tree(conversations).values()))


def test_repeated_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(5, 1, "u", "a b"), (5, 1, "u", "a b")], "conv_id long, turn int, role string, text string")
    assert sorted((r.depth, r.n_convs, r.n_leaves) for r in prefix_tree.prefix_tree(turns).collect()) == [(0, 1, 1), (1, 1, 1), (2, 1, 1)]
    assert prefix_tree.prefix_tree(turns.limit(0)).count() == 0


def test_children_are_found_in_every_layout():
    root, paths = prefix_tree.Node(b"", 0), [bytes([first, second]) for first in range(0, 256, 3) for second in (9, 200)]
    random.Random(1).shuffle(paths)
    for entry, path in enumerate(paths):
        prefix_tree.insert(root, path, entry)
    assert isinstance(root.children, prefix_tree.Direct)
    found = [leaf.entry for node in root.children.ordered() for leaf in node.children.ordered()]
    assert [paths[entry] for entry in found] == sorted(paths)
