import random

import numpy as np
from xxhash import xxh64_intdigest

from clubhouse.llm import simhash


def _components(items, linked):
    root = list(range(len(items)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(items)):
        for j in range(i):
            if linked(items[i], items[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return [top(i) for i in range(len(items))]


def _fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["É", " ", "ÀB"]
    texts = [None, "", " \n", "one", "One two", "a b c", "A  B\tc"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([5, 60, 300]))]
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(rng.choice([" ", "\n"]).join(copy))
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = _texts()
    rows = [(i * 3 + 1, text, "x", 7) for i, text in enumerate(texts)] + [(None, texts[-1], "x", 7), (4, texts[1], "y", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, print int")
    prints = [_fingerprint(text) for _, text, *_ in rows]
    groups = _components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    smallest = {}
    for (doc_id, *_), group in zip(rows, groups):
        if doc_id is not None:
            smallest[group] = min(doc_id, smallest.get(group, doc_id))
    expected = sorted((str(row[0]), f"{p:016x}", smallest.get(g)) for row, p, g in zip(rows, prints, groups))
    for shard_size in (4096, 2):
        found = simhash.near_duplicates(docs, shard_size=shard_size).drop("group_print").collect()
        assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in found) == expected

    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest.values()))


def test_trees_connect_what_all_pairs_connect():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (600, 3)).astype(np.uint64), axis=1)
    prints = np.unique(centres[rng.integers(0, 6, 600)] ^ flips)
    rng.shuffle(prints)
    unit = np.sort(rng.integers(0, 3, len(prints)))
    unit = np.unique(unit, return_inverse=True)[1]
    every = np.ones(len(prints), bool)
    found = simhash.link_units(unit, prints, every, every, 3)
    items = list(zip(unit.tolist(), prints.tolist()))
    assert found.tolist() == _components(items, lambda a, b: a[0] == b[0] and (a[1] ^ b[1]).bit_count() <= 3)


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(90, 80), (80, 90), (5, 5)], "a long, b long")
    roots = {r.node: r.root for r in simhash.connected(links).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {90: 80}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.keep_one_of_each_group(docs).count() == 0
