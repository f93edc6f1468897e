"""Conversation operators against brute force, on invented turns."""

import collections
import hashlib
import heapq
import random
import re

import pytest

from colscope.llm import conversation_repair
from colscope.llm.conversation_repair import repair_conversations
from colscope.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, shard int"


@pytest.fixture()
def many_ranges(spark):
    """Keeps small ranges apart, so conversations and nodes reach over borders."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def table(spark, conversations):
    rows = [(c, *turn, "clash", 9) for c, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def trie_by_force(conversations):
    nodes = collections.defaultdict(list)
    for c, turns in conversations.items():
        turns = tuple((r or "", t or "") for _, r, t in turns)
        for depth in range(len(turns) + 1):
            nodes[turns[:depth]].append((c, depth == len(turns)))
    children = collections.Counter(path[:-1] for path in nodes if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, members in nodes.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(members) - 1) * words
    first = {path: min(members)[0] for path, members in nodes.items()}
    return sorted((first[p], len(p), first[p[:-1]] if p else None, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(str(c) for c, ends in sorted(m) if ends).encode()).hexdigest())
                  for p, m in nodes.items())


def test_trie_equals_brute_force(spark, many_ranges):
    rng = random.Random(5)
    texts = [None, "", "one", "two words", "three more words", " \n"]
    conversations = {c: [(i, rng.choice(["user", None, "assistant"]), rng.choice(texts)) for i in range(rng.randrange(6))]
                     for c in range(300)}
    # Many copies of one conversation, one without turn numbers, and a very long one.
    conversations |= {c: [(0, "user", "hot"), (1, "assistant", "copy")] for c in range(1000, 3500)}
    conversations |= {5000: [(None, "user", "x"), (None, "user", "x")], 5001: [(i, "user", f"t{i % 7}") for i in range(900)]}
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(table(spark, conversations), every)
    assert sorted(tuple(r) for r in got.collect()) == trie_by_force(conversations)


def test_empty_tables_have_no_nodes_or_repairs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).count() == 0
    assert repair_conversations(empty).count() == 0


def repair_by_force(turns):
    """The least edits in order of cost and letters, from a search over all edits."""
    seen, faults = set(), []
    turns = [(n, r or "", t or "") for n, r, t in turns]
    for _, role, text in turns:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen
                      else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    follows, names = {"": "u", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, kept = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            break
        due = follows[last]
        if i < len(turns):
            role, text = turns[i][1:]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, kept))
            if faults[i] in ("", "truncated"):
                more = cost + 5 * (faults[i] != "")
                if role[:1] == due or role[:1] == "s" and not last:
                    heapq.heappush(heap, (more, audit + "K", i + 1, role[:1], kept + (f"{role}:{text}",)))
                heapq.heappush(heap, (more + 1, audit + "R", i + 1, due, kept + (f"{names[due]}:{text}",)))
        heapq.heappush(heap, (cost + 5, audit + "I", i, due, kept + (f"{names[due]}:",)))
    numbers = {n for n, _, _ in turns if n is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def in_order(turns):
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", hashlib.md5((t[2] or "").encode()).digest()))


def test_repairs_equal_brute_force(spark, many_ranges, monkeypatch):
    rng = random.Random(3)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    conversations = {c: [(rng.choice([None, i, i, i, i // 3]), rng.choice(roles), rng.choice(
        [f"t{i}.", f"t{i}!", f"t{i}", f"t{i // 2}.", " ", None, "same."])) for i in range(n)]
        for c, n in enumerate([1, 2, 3, 2500, 40, 7, 1500, 3, 2] + [4] * 150)}
    conversations[3] += [(5, "user", "hot.")] * 400
    passes = []
    converged = conversation_repair._converged
    monkeypatch.setattr(conversation_repair, "_converged", lambda c: passes.append(converged(c)) or passes[-1])
    every = spark.createDataFrame([(c,) for c in [*conversations, 9999]], "conv_id long")
    got = sorted(tuple(r) for r in repair_conversations(table(spark, conversations), every).collect())
    assert got == [(c, *repair_by_force(in_order(t))) for c, t in sorted(conversations.items())] + [
        (9999, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
    spans, runs = passes[0]
    assert len(spans) > 4 and runs > 1, "long conversations reach over several ranges"
