"""The trie of conversation beginnings and its list ranking, against brute force on made-up turns."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from farebox.llm import list_ranking, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, block long, x long"


def brute_force(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(conversations):
        for k in range(len(conversations[c]) + 1):
            members[conversations[c][:k]].append(c)
            if k:
                children[conversations[c][: k - 1]].add(conversations[c][:k])
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in members[node] if conversations[c] == node)
        parent = members[node[:-1]][0] if node else None
        found.add((members[node][0], len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.fixture(scope="module")
def conversations():
    """Shared beginnings, many copies, one very long conversation and one that continues another."""
    rng = random.Random(9)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "é€ why", ""]))
    made = {k: tuple(turn() for _ in range(rng.randrange(1, 7))) for k in range(150)}
    made |= {k: made[3] for k in range(9000, 9060)} | {k: made[7] + made[8] for k in range(200, 230)}
    made[500] = tuple(turn() for _ in range(700))
    made[501] = made[500][:300] + made[500][:50]
    return made


def frame(spark, conversations, rng=random.Random(1)):
    # Turn numbers have gaps, the first is null, and rows without a conversation are mixed in.
    rows = [(c, 3 * k if k else None, r or None, x or None, 1, 1, 1) for c, turns in conversations.items() for k, (r, x) in enumerate(turns)]
    rows += [(None, 0, "user", "lost", 1, 1, 1)] * 3
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("last_items", [50_000, 20])
def test_trie_matches_brute_force(spark, conversations, last_items, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 16)
    found = prefix_trie.build_trie(frame(spark, conversations), last_items=last_items).collect()
    assert {tuple(r) for r in found} == brute_force(conversations) and len(found) == len(brute_force(conversations))


def test_conversations_without_turns_end_at_the_root(spark, conversations):
    few = {k: conversations[k] for k in (3, 4, 9000)} | {1: (), 77: ()}
    found = prefix_trie.build_trie(frame(spark, few), spark.createDataFrame([(k,) for k in (1, 77, 3, 3, None)], "conv_id long")).collect()
    assert {tuple(r) for r in found} == brute_force(few)


def test_no_conversations_give_no_nodes(spark, conversations):
    assert prefix_trie.build_trie(frame(spark, {})).count() == 0


def test_running_sums_of_a_shuffled_list(spark):
    rng = random.Random(2)
    keys = [(k // 7, k % 7) for k in range(3000)]
    rng.shuffle(keys)
    rows = [(*key, *after, k % 5, k) for k, (key, after) in enumerate(zip(keys, [*keys[1:], (None, None)]))]
    items = spark.createDataFrame(rows, list_ranking.ITEMS).repartition(11, F.rand(3))
    found = {(r.place, r.item): (r.leaves, r.savings) for r in list_ranking.running_sums(items, last_items=100).collect()}
    leaves = savings = 0
    for k, key in enumerate(keys):
        leaves, savings = leaves + k % 5, savings + k
        assert found[key] == (leaves, savings)
    assert len(found) == len(keys)
