"""The prefix trie against plain Python, on made-up conversations with shared, repeated, long and odd turns."""

import hashlib
import random

import pytest

from indexflow.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, conv string, depth string, id string, ids string"


def plain(conversations):
    """All nodes of the trie of {conversation: [(role, text), ...]}."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    kids, leaves, spared = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves.setdefault(node, 1)
        spared[node] = spared.get(node, 0) + (len(members[node]) - 1) * len(node[-1][1] if node else "")
        if node:
            above = node[:-1]
            kids[above] = kids.get(above, 0) + 1
            leaves[above] = leaves.get(above, 0) + leaves[node]
            spared[above] = spared.get(above, 0) + spared[node]
    out = set()
    for node, of in members.items():
        ends = ",".join(str(c) for c in sorted(of) if len(conversations[c]) == len(node))
        out.add((min(of), len(node), min(members[node[:-1]]) if node else None, len(of), kids.get(node, 0), leaves[node],
                 spared[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_turns", [3, 40, 200_000])
@pytest.mark.parametrize("seed", [1, 2])
def test_trie_of_all_prefixes(spark, shard_turns, seed):
    rng = random.Random(seed)
    said = [("user", "a"), ("user", "bé😀"), ("assistant", "a"), (None, None), ("", "x" * 50)]
    conversations = {c: [rng.choice(said[: 2 + c % 4]) for _ in range(rng.choice([1, 2, 3, 5, 9]))] for c in range(120)}
    conversations |= {1000 + i: conversations[i % 3] for i in range(40)}  # equal conversations
    conversations |= {2000: [said[0]] * 300, 2001: [said[0]] * 200, 2002: [said[1]] * 150, 2003: [said[1]] * 150}
    rows = [(c, t or None, role, text, "x", "x", "x", "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    silent = [5, 3000, 3001]  # two of these have no turns
    rows.append((None, 1, "user", "lost", None, None, None, None))
    ids = spark.createDataFrame([(c,) for c in silent] + [(None,)], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), ids, shard_turns=shard_turns).collect()
    clean = {c: [(r or "", t or "") for r, t in turns] for c, turns in conversations.items()} | {3000: [], 3001: []}
    want = plain(clean)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0 and prefix_trie(none, none).count() == 0
    [root] = prefix_trie(none, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert tuple(root)[:7] == (7, 0, None, 1, 0, 1, 0) and root.ends_sha256 == hashlib.sha256(b"7").hexdigest()
