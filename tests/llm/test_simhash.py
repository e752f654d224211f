"""Fingerprints, Golay keys, links and components against brute force."""

import random

import numpy as np
import xxhash

from vitalframe.llm import simhash


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints):
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                root[find(i)] = find(j)
    least = {}
    for i, x in enumerate(ids):
        least[find(i)] = min(x, least.get(find(i), x))
    return [least[find(i)] for i in range(len(ids))]


def test_close_fingerprints_share_a_key():
    rng = random.Random(3)
    first = [rng.getrandbits(64) for _ in range(5000)]
    second = [x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for x in first]
    sets = []
    for own in (first, second):
        keys, rows = simhash.fuzzy_keys(np.array(own, np.uint64))
        found = [set() for _ in own]
        for k, r in zip(keys.tolist(), rows.tolist()):
            found[r].add(k)
        assert max(map(len, found)) <= 18
        sets.append(found)
    assert all(a & b for a, b in zip(*sets))


def test_components_match_brute_force(spark):
    rng = random.Random(4)
    words = ["ab", "Cd", "é", "x1", "THE", "of", "and", "end."]
    texts = [None, "", " \n\t", "one", "One", "a b", "a b c", "A  B\nC", "\x1c", "long " * 9000]
    base = " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(400))
    for _ in range(220):  # close copies of one text, which crowd the same keys
        parts = base.split(" ")
        parts[rng.randrange(400)] = "other"
        texts.append(" ".join(parts))
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 9))) for _ in range(150)]
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in simhash.components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = [plain_fingerprint(t) for _, t in rows]
    assert [got[i]["fingerprint"] for i, _ in rows] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i, _ in rows] == plain_components([i for i, _ in rows], prints)


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRED_KEY", 1)
    rng = random.Random(5)
    prints = [0, 1, 3, 7, 1 << 63, (1 << 63) | 6, 0xFFFF << 20]
    for _ in range(40):
        x = rng.getrandbits(64)
        prints += [x, x ^ 1 << rng.randrange(64), x ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)]
    signed = sorted(set(np.array(prints, np.uint64).view(np.int64).tolist()))
    df = spark.createDataFrame([(x,) for x in signed], "print long")
    for bits in (1, 2):
        got = {(r["u"], r["v"]) for r in simhash.links(df, bits).collect()}
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= bits}
        assert all((a, b) in want or bits == 2 and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2 for a, b in got)
        assert groups(got) == groups(want)


def groups(pairs):
    near = {}
    for a, b in pairs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    seen, out = set(), set()
    for start in near:
        if start not in seen:
            own, todo = {start}, [start]
            while todo:
                for x in near[todo.pop()] - own:
                    own.add(x)
                    todo.append(x)
            seen |= own
            out.add(frozenset(own))
    return out


def test_one_document_of_each_component_stays(spark):
    rows = [(5, "same text here now", "x"), (2, "same text here now", "y"), (2, "same text here now", "z"),
            (9, "quite another one", "x"), (None, "no id", "x"), (None, "no id", "y"), (7, None, "x"), (8, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, print string")
    kept = simhash.one_of_each(df)
    assert kept.columns == df.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 2, 7, 9]
    assert simhash.one_of_each(df.limit(0)).count() == 0


def test_survivors_of_repeated_ids_are_chosen_by_row(spark):
    first, second = "one text about a river", "some other words on hills"
    for rows in ([(5, first), (5, second), (1, second)], [(5, first), (5, second)], [(None, first), (3, second), (3, first)]):
        kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert sorted(r["text"] for r in kept) == [first, second]


def test_components_of_odd_rows(spark):
    rows = [(5, "same text here", "x"), (None, "same text here", "y"), (5, "quite another one", "x"), (None, None, ""),
            (4, "same text here", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = {(r["doc_id"], r["component_id"]) for r in simhash.components(df).collect()}
    assert found == {(5, 4), (None, 4), (4, 4), (5, 5), (None, None)}
    assert simhash.components(df.limit(0)).collect() == []
