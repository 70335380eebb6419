import random
from collections import defaultdict

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def _write(spark, folder, rows, labels):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_clean_documents_and_pack_them_whole(spark, tmp_path):
    rng = random.Random(4)
    words = [a + b for a in ("tal", "mer", "son", "vi", "ora", "pel") for b in ("den", "lio", "ka", "run", "esty", "mo")]
    rows, labels = [], []
    for i in range(900):
        good = i % 4 != 0
        text = " ".join(rng.choice(words) + ("" if good else rng.choice(["###", "$$$", "!!"])) for _ in range(80))
        rows.append((i, text, rng.choice(["en", "de", "fr", "es", None]), rng.choice(["src0", "src1", "src2", None]), len(text)))
        labels.append((i, int(good), 0))
    copies = [(1000 + i, rows[i % 10 + 1][1], "en", "src0", None) for i in range(60)]
    odd = [(2000, None, None, None, None), (2001, "", "en", "src0", 0), (2002, " " * 1_200_000, "en", "src1", 0), (5, rows[5][1], "en", "src1", 1), (None, rows[7][1], "en", "src1", 1)]
    folder = _write(spark, str(tmp_path), [*rows, *copies, *odd], labels)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.settled(stage(spark, docs, folder), "pipeline-test")
        kept[name] = docs
        if name != "packing":
            assert docs.schema == spark.read.parquet(f"{folder}/documents.parquet").schema
    judged = {r.doc_id for r in kept["quality rules"].collect()}
    clean = {i for i, good, _ in labels if good}
    assert len(clean & judged) > 0.95 * len(clean) and len(judged & (set(range(900)) - clean)) < 10
    texts = [r.text for r in kept["near-duplicate removal"].collect()]
    assert len(texts) == len(set(texts)) and len(set(texts)) >= 0.95 * len(clean)
    pieces = defaultdict(int)
    for r in docs.collect():
        pieces[r.doc_id] += r.length
    mixed = kept["source mixing"].collect()
    assert set(pieces) == {r.doc_id for r in mixed} and len(mixed) > 0.8 * len(texts)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, str(tmp_path), [], [])).count() == 0
