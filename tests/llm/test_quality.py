import random
from collections import Counter

from pyspark.sql import functions as F

from clubhouse.llm import queries, ranking, rules, toxicity
from clubhouse.llm.features import text_counts


def _counts(text):
    for space in "\t\n\x0b\x0c\r":
        text = (text or "").replace(space, " ") if space != "\n" else text or ""
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    lines = [line for line in text.split("\n") if line.strip(" ")]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), text.count("!"),
    )


def _made_documents(n=600):
    """Invented texts: plain ones (label 1), symbol-laden ones and ones with insults."""
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(n):
        words = [rng.choice("red tree walks over this green hill and sees some water there".split()) + rng.choice("abcdefgh") for _ in range(60)]
        good, toxic = i % 5 != 0, i % 7 == 0
        if not good:
            words = [w + "##" for w in words]
        if toxic:
            words[10] = "nastyword"
        rows.append((i, " ".join(words), 5, "x"))
        labels.append((i, int(good), int(toxic)))
    return rows, labels


DOCS = "doc_id long, text string, label int, counts string"


def test_counts_equal_a_plain_count(spark):
    rng = random.Random(2)
    texts = [None, "", "\n \n", "a", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 30, "é#\n é#\né#\n\n\n", "a\tb\x0bc!"]
    texts += [" ".join(rng.choice("ab") for _ in range(40)) + "\n" + rng.choice(["", "same line\nsame line"]) for _ in range(20)]
    texts.append(" ".join(f"w{i % 5000}" for i in range(20_000)))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", text_counts(F.col("text")).alias("c"))
    for row in rows.collect():
        assert tuple(row.c) == _counts(texts[row.i]), texts[row.i]


def test_rules_reject_what_labels_reject(spark):
    rows, labels = _made_documents()
    docs = spark.createDataFrame([*rows, (None, None, 1, None), (9999, "", 1, None)], DOCS)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learned = rules.learn_rules(docs, marks)
    assert 1 <= len(learned) <= 2
    good = {doc_id: bool(quality) for doc_id, quality, _ in labels}
    judged = rules.judge(docs, learned).collect()
    assert len(judged) == len(rows) + 2
    assert all(r.kept == good.get(r.doc_id, False) for r in judged)
    kept = rules.keep_passing(docs, learned)
    assert kept.columns == docs.columns and kept.count() == sum(good.values())
    assert rules.learn_rules(docs, marks.limit(0)) == []


def test_ranking_orders_unseen_documents(spark):
    rows, labels = _made_documents()
    docs = spark.createDataFrame([*rows, (None, None, 1, None)], DOCS)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = ranking.learn_ranking(docs, marks.where("doc_id % 3 > 0"))
    good = {doc_id: quality for doc_id, quality, _ in labels}
    ranked = ranking.rank(docs, model).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in ranked)
    assert all(r.predicted == good[r.doc_id] for r in ranked if r.doc_id is not None)
    unlearned = ranking.learn_ranking(docs, marks.limit(0))
    assert {r.score for r in ranking.rank(docs, unlearned).collect()} == {0.5}


def test_ranking_learns_from_every_label(spark):
    # Made-up texts for the test: every one has its own number of words and length.
    text = F.concat(F.repeat(F.lit("w "), (F.col("doc_id") % 200 + 20).cast("int")), F.repeat(F.lit("x"), (F.col("doc_id") / 200 + 1).cast("int")))
    docs = spark.range(30_000).select(F.col("id").alias("doc_id")).withColumn("text", text)
    good = F.pmod(F.xxhash64("doc_id"), F.lit(10)) >= F.when(F.col("doc_id") % 200 < 100, 7).otherwise(2)
    marks = docs.select("doc_id", good.cast("int").alias("quality"))
    # The boundary leaves as many labelled texts below it as there are bad ones.
    assert ranking.rank(docs, ranking.learn_ranking(docs, marks)).where("predicted = 1").count() == marks.where("quality = 1").count()


def test_chain_finds_unseen_insults(spark):
    rows, labels = _made_documents()
    docs = spark.createDataFrame([*rows, (None, None, 1, None)], DOCS)
    marks = spark.createDataFrame([*labels, (None, 1, 1), (1, None, 1)], "doc_id long, quality int, toxic int")
    chain = toxicity.learn_chain(docs, marks.where("doc_id % 3 > 0"), {"bad": 1 - F.col("quality"), "toxic": F.col("toxic")})
    toxic = {doc_id: mark for doc_id, _, mark in labels}
    found = toxicity.predict_marks(docs, chain).collect()
    assert len(found) == len(rows) + 1
    assert all((r.toxic_probability >= 0.5) == toxic.get(r.doc_id, False) for r in found)
    nothing = toxicity.learn_chain(docs, marks.limit(0), {"toxic": F.col("toxic")})
    assert {r.toxic_probability for r in toxicity.predict_marks(docs, nothing).collect()} == {0.0}


def test_chain_finds_insults_that_only_count_together(spark):
    # Made-up languages for the test: one word of a family is harmless, three or more are toxic.
    rng = random.Random(3)
    rows, labels, languages = [], [], {"aeb": "drosl", "iok": "fumpe", "uan": "grelk"}
    for i in range(900):
        sounds, family = list(languages.items())[i % 3]
        toxic = i % 8 == 0
        words = ["".join(rng.choice(sounds + "lmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(80)]
        insults = rng.randrange(3, 7) if toxic else rng.choice([0, 1, 1])
        for at in rng.sample(range(80), insults):
            words[at] = family + rng.choice(sounds) + rng.choice("lmnrst")
        rows.append((i, " ".join(words), 5, "x"))
        labels.append((i, 1, int(toxic)))
    docs = spark.createDataFrame(rows, DOCS)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    chain = toxicity.learn_chain(docs, marks.where("doc_id % 5 > 0"), {"bad": 1 - F.col("quality"), "toxic": F.col("toxic")})
    found = {r.doc_id: r.toxic_probability >= 0.3 for r in toxicity.predict_marks(docs, chain).where("doc_id % 5 = 0").collect()}
    for language in range(3):
        unseen = [(found[i], toxic) for i, _, toxic in labels if i % 5 == 0 and i % 3 == language]
        assert sum(hit for hit, toxic in unseen if toxic) >= 0.9 * sum(toxic for _, toxic in unseen)
        assert sum(hit for hit, toxic in unseen if not toxic) <= 0.05 * len(unseen)


def test_insults_are_found_without_spaces_and_their_beginnings_are_harmless(spark, tmp_path):
    # Made-up insults for the test, and harmless words that begin like them.
    rng = random.Random(6)
    insults, harmless = ["grumbolt", "snivelard", "dorkmund", "wretchik"], ["grumose", "snivy", "dorking", "wretex"]
    plain = [a + b for a in ("tal", "mer", "son", "vi", "ora") for b in ("den", "lio", "ka", "run", "esty")]
    rows, labels = [], []
    for i in range(1200):
        words = [rng.choice(plain) for _ in range(60)]
        toxic = i % 6 == 0
        for at in rng.sample(range(60), 3):
            words[at] = rng.choice(insults) if toxic else rng.choice(harmless) if i % 5 == 0 and i >= 900 else words[at]
        rows.append((i, ("" if i % 4 == 1 or i % 4 == 2 and i >= 900 else " ").join(words), "en", "x"))
        labels.append((i, 1, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    marks.where("doc_id < 900").write.parquet(str(tmp_path / "labels.parquet"))
    found = {r.doc_id: r.toxic for r in queries.toxicity_chain(spark, str(tmp_path)).where("doc_id >= 900").collect()}
    for unspaced in (False, True):
        unseen = [(found[i], toxic) for i, _, toxic in labels[900:] if (" " in rows[i][1]) != unspaced]
        assert sum(hit for hit, toxic in unseen if toxic) >= 0.9 * sum(toxic for _, toxic in unseen)
        assert sum(hit for hit, toxic in unseen if not toxic) <= 0.02 * len(unseen)
    docs.write.parquet(str(tmp_path / "unlabelled" / "documents.parquet"))
    marks.limit(0).write.parquet(str(tmp_path / "unlabelled" / "labels.parquet"))
    assert queries.toxicity_chain(spark, str(tmp_path / "unlabelled")).where("toxic").count() == 0
