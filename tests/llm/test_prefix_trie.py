"""The prefix trie of conversations compared with one built from dictionaries."""
import hashlib
import random
import re
from collections import defaultdict

import pytest

from eventlens.llm import prefix_trie
from tests.llm import plain

ROWS = "conv_id bigint, turn int, role string, text string, depth int"


def nodes(conversations):
    """Brute force over {id: ((role, text), ...)}."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    for prefix, m in members.items():
        own = (len(m) - 1) * len(re.findall(plain.WORD, prefix[-1][1])) if prefix else 0
        for d in range(len(prefix) + 1):
            saved[prefix[:d]] += own
            leaves[prefix[:d]] += prefix not in children
    digest = lambda p: hashlib.sha256(",".join(str(c) for c in sorted(conversations) if conversations[c] == p).encode()).hexdigest()
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children.get(p, 0), leaves[p], saved[p], digest(p))
        for p, m in members.items()
    )


def made_up_rows():
    """Made-up chat turns: common beginnings, copies, a long conversation, and odd values."""
    pick = random.Random(2)
    rows = []
    for c in range(120):
        for t in range(pick.choice([1, 2, 3, 5])):
            rows.append((c, t, ["user", "assistant"][t % 2], pick.choice(["yes", "no", "tell me more", "ok\tthen"]), 7))
    rows += [(c, t, "user", "hello there", 7) for c in (200, 201) for t in range(150)]
    rows += [(201, 150, "user", "one more", 7), (202, None, None, None, None), (202, 0, "user", "", 7), (203, 0, "use", "r1:", 7), (204, 0, "user", "1:", 7)]
    rows += [(None, 0, "user", "no id", 7), (205, 1, "b", "x", 7), (205, 1, "b", "x", 7), (205, 1, "a", "y", 7)]
    pick.shuffle(rows)
    return rows


def in_order(rows):
    turns = defaultdict(list)
    for c, turn, role, text, _ in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: tuple(x[2:] for x in sorted(t)) for c, t in turns.items()}


@pytest.mark.parametrize("shard_turns", [20, 1 << 20])
def test_nodes(spark, shard_turns):
    rows = made_up_rows()
    found = prefix_trie.prefix_nodes(prefix_trie.turns_in_order(spark.createDataFrame(rows, ROWS)), shard_turns)
    got = sorted(tuple(-1 if x is None else x for x in r) for r in found.collect())
    assert got == nodes(in_order(rows))


def test_conversations_without_turns(spark):
    schema = "conv_id bigint, turns array<struct<role: string, text: string>>"
    found = prefix_trie.prefix_nodes(spark.createDataFrame([(5, []), (3, []), (4, [("a", "b")])], schema)).collect()
    assert [tuple(r)[:7] for r in sorted(found, key=lambda r: r.depth)] == [(3, 0, None, 3, 1, 1, 0), (4, 1, 3, 1, 0, 1, 0)]
    assert max(r.ends_sha256 for r in found if not r.depth) == hashlib.sha256(b"3,5").hexdigest()
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], schema)).count() == 0
