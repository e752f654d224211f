from collections import Counter, defaultdict
from hashlib import sha256

from vitalframe.llm import conversation_trie
from vitalframe.llm.conversation_trie import prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_nodes(conversations):
    """The contents of every node, from whole sequences of turns."""
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    children = Counter(n[:-1] for n in members if n)
    leaves, saved = Counter(), Counter()
    for n, own in members.items():
        for d in range(len(n) + 1):
            leaves[n[:d]] += not children[n]
            saved[n[:d]] += (len(own) - 1) * len(n[-1][1].encode()) if n else 0
    return sorted((own[0], len(n), members[n[:-1]][0] if n else -1, len(own), children[n], leaves[n], saved[n],
                   sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, own in members.items())


def found_nodes(df, ids=None):
    return sorted(tuple(-1 if x is None else x for x in r) for r in prefix_nodes(df, ids).collect())


def test_nodes_equal_those_of_whole_sequences(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "CHUNK_IDS", 3)
    # Made-up turns: a long shared beginning that forks late, a common first turn, copies and a long single one.
    shared = [("user", "é" * (i % 4)) for i in range(40)]
    chats = {i: shared[:40 - i] + [("assistant", str(i % 3))] * (i % 4) for i in range(20)}
    chats |= {i: [("system", "x"), ("user", str(i))] for i in range(100, 130)}
    chats |= {i: [("user", "copy"), ("assistant", "copy")] for i in range(200, 225)}
    chats[300] = [("user", "same")] * 90
    rows = [(c, t, role, text, "mine") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(7,), (400,), (401,), (None,)], "conv_id long")
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert found_nodes(df, ids) == plain_nodes(chats | {400: [], 401: []})


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(1, None, None, "first", ""), (1, 0, "user", None, ""), (1, 0, "user", None, ""), (None, 0, "user", "x", ""),
            (2, 5, "", "first", "")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert found_nodes(df) == plain_nodes({1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")]})
    assert found_nodes(df.limit(0)) == []
    assert found_nodes(df.limit(0), spark.createDataFrame([(3,)], "conv_id long")) == plain_nodes({3: []})
