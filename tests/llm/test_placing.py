import os
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clubhouse.llm import mixing, packing, queries, sharding


def _least_capacity(sizes, shards):
    """By trying one capacity after another."""
    capacity = max(sizes)
    while True:
        used, free = 1, capacity
        for size in sizes:
            if size > free:
                used, free = used + 1, capacity
            free -= size
        if used <= shards:
            return capacity
        capacity += 1


def test_shards_are_minimax_and_whole(spark):
    rng = random.Random(4)
    texts = [None, "", *("x" * rng.randrange(60) for _ in range(200)), *["many copies"] * 150, "é" * 10]
    docs = spark.createDataFrame([(i % 340, t, "a", 1) for i, t in enumerate(texts)], "doc_id long, text string, shard string, size int")
    rows = sharding.shard_by_bytes(docs, 7).collect()
    groups, loads, slots = Counter(), Counter(), defaultdict(list)
    for t in texts:
        groups[t or ""] += len((t or "").encode()) + 16
    for r in rows:
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sum(loads.values()) == sum(groups.values()) and len(rows) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({(r.text_crc32, r["size"]) for r in rows}) == len({(r.text_crc32, r["size"], r.shard) for r in rows})
    assert max(loads.values()) == _least_capacity(sorted(groups.values(), reverse=True), 7)
    assert sharding.shard_by_bytes(docs.limit(0), 7).count() == 0


def test_mix_shares_shortages_among_siblings_first(spark):
    rows = [(i, "w " * 10, "a", "x", 1) for i in range(1000)] + [(5000 + i, "w " * 10, "a", "y", 1) for i in range(20)]
    rows += [(9000 + i, "w " * 10, "b", None, 1) for i in range(1000)] + [(None, None, None, "z", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, mix_epoch int")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    weights = {("a",): 1, ("b",): 1, ("a", "x"): 1, ("a", "y"): 1, ("",): 0}
    taken = mixing.mix(docs, levels, weights, budget=10_000, epochs=2)
    assert set(taken.columns) == set(docs.columns)
    found = Counter((r.lang, r.source) for r in taken.collect())
    # y has 20 documents for 250: it gives them twice, and x takes over the rest of the share.
    assert found["a", "y"] == 40
    assert abs(found["a", "x"] - 460) <= 1 and abs(found["b", None] - 500) <= 1
    again = mixing.mix(docs.repartition(5), levels, weights, budget=10_000, epochs=2)
    assert sorted(map(str, again.collect())) == sorted(map(str, taken.collect()))
    assert mixing.mix(docs.limit(0), levels).count() == 0
    # A budget of all words in a single leaf is one whole pass.
    assert mixing.mix(docs, {"lang": F.lit("one")}).count() == 2021


def test_corpus_is_mixed_to_its_target_weights(spark, tmp_path):
    # src0 and src2 share a domain and weigh the same in English, which weighs four times as much as German.
    sizes = {("en", "src0"): 900, ("en", "src2"): 300, ("de", "src0"): 300}
    rows = [(lang, source) for (lang, source), count in sizes.items() for _ in range(count)]
    docs = spark.createDataFrame([(i, "w " * 10, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = Counter((r.lang, r.source) for r in queries.source_mixing(spark, str(tmp_path)).collect())
    assert abs(found["en", "src0"] - 600) <= 1 and abs(found["en", "src2"] - 600) <= 1 and abs(found["de", "src0"] - 300) <= 1
    # A source without a given weight keeps to its size beside those that have one.
    new = docs.withColumn("source", F.when(F.col("source") == "src2", "new").otherwise(F.col("source"))).where("lang = 'en'")
    taken = Counter(r.source for r in mixing.mix(new, {"source": F.col("source")}, {("src0",): 1}, flatten=1).collect())
    assert abs(taken["src0"] - 900) <= 1 and abs(taken["new"] - 300) <= 1


def test_packed_pieces_give_the_documents_back(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rng = random.Random(6)
    odd = [None, "", " ", "a ", "  two   spaces ", "x \n y\n\n z", "it's <|endoftext|> end", "nb sp   é漢字 🙂", "word " * 5000]
    texts = odd + [" ".join(rng.choice(["the", "tree's", "42", "Größe,"]) for _ in range(rng.randrange(900))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(2)
    pieces = packing.pack(docs, file).collect()
    held, windows = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0
        held[p.doc_id][p.start] = ids
        windows[p.sequence_id][p.offset] = len(ids)
    for i, text in enumerate(texts):
        whole = np.concatenate([held[i][start] for start in sorted(held[i])])
        assert whole.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], repr(text)
        assert all(p.doc_tokens == len(whole) for p in pieces if p.doc_id == i)
    for window in windows.values():
        at = 0
        for offset in sorted(window):
            assert offset == at
            at += window[offset]
        assert at <= 1024
    assert sum(sum(w.values()) < 1024 for w in windows.values()) <= 2
    assert packing.pack(docs.limit(0), file).count() == 0


def test_budgets_equal_a_recursive_calculation(spark):
    rng = random.Random(9)

    def share(budget, node):
        """Siblings share by weight; what full ones can't take goes to the others."""
        if isinstance(node, float):
            return [min(budget, node)]
        open_children, given = {i for i, (weight, _) in enumerate(node) if weight}, {}
        while open_children:
            total = sum(node[i][0] for i in open_children)
            full = {i for i in open_children if room(node[i][1]) <= budget * node[i][0] / total}
            if not full:
                given |= {i: budget * node[i][0] / total for i in open_children}
                break
            given |= {i: room(node[i][1]) for i in full}
            budget -= sum(given[i] for i in full)
            open_children -= full
        return [x for i, (_, child) in enumerate(node) for x in share(given.get(i, 0.0), child)]

    room = lambda node: node if isinstance(node, float) else sum(room(child) for weight, child in node if weight)
    for _ in range(4):
        tree = [(rng.choice([0, 1, 2, 5]), [(rng.choice([0, 1, 3]), [(rng.choice([0, 1, 4]), float(rng.randrange(1, 900))) for _ in range(3)]) for _ in range(3)]) for _ in range(3)]
        paths = [(str(i), str(j), str(k)) for i in range(3) for j in range(3) for k in range(3)]
        weights = {(str(i),): w for i, (w, _) in enumerate(tree)}
        weights |= {(str(i), str(j)): w for i, (_, a) in enumerate(tree) for j, (w, _) in enumerate(a)}
        weights |= {(str(i), str(j), str(k)): w for i, (_, a) in enumerate(tree) for j, (_, b) in enumerate(a) for k, (w, _) in enumerate(b)}
        rooms = [tree[int(i)][1][int(j)][1][int(k)][1] for i, j, k in paths]
        leaves = spark.createDataFrame([(*path, held, held) for path, held in zip(paths, rooms)], "a string, b string, c string, tokens double, capacity double")
        found = {(r.a, r.b, r.c): r.budget for r in mixing.share_budgets(leaves, ["a", "b", "c"], weights, 0.7, 2000).collect()}
        expected = share(min(2000.0, room(tree)), tree)
        assert all(abs(found.get(path, 0.0) - budget) < 1e-6 for path, budget in zip(paths, expected))


def test_windows_are_placed_by_the_least_sum_of_squares():
    rng, capacity = random.Random(2), 12
    packer, levels, done = packing.WindowPacker(capacity, 10_000), Counter(), 0
    for i in range(400):
        size = rng.randrange(1, capacity)
        cost = {}
        for level in [0, *(at for at, count in levels.items() if count and at + size <= capacity)]:
            after = levels.copy()
            after[level] -= level > 0
            after[level + size] += level + size < capacity
            cost[level] = sum(count**2 for at, count in after.items() if 0 < at < capacity)
        before = Counter({at: int(n) for at, n in enumerate(packer.counts) if n})
        full = list(packer.add(i, np.zeros(size, np.uint32)))
        after = Counter({at: int(n) for at, n in enumerate(packer.counts) if n})
        assert before == +levels and sum(n**2 for n in after.values()) == min(cost.values())
        levels, done = after, done + len(full)
    assert done > 100
