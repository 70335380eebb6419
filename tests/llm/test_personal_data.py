import hashlib
import random
import re

import numpy as np
import pytest

from clubhouse.llm import personal, queries
from clubhouse.llm.tagger import Tagger

# All values in these tests are made up.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORDS = "the tree said nothing about it and went on with a long walk in the rain über größe niño été".split()


def test_patterns_find_leftmost_spans():
    rng = random.Random(3)
    texts = ["".join(rng.choice("a1.@-+ 2()é%\n") for _ in range(60)) for _ in range(3000)]
    texts += ["".join(rng.choice("4012 -+.") for _ in range(80)) for _ in range(1000)] + ["4111 1111 1111 1111", "a@b.c@d.e.f", "1.2.3.4.5.6.7.08 256.1.1.1"]
    found = 0
    for text in texts:
        expected = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if personal.is_valid(k, m.group())]
        assert personal.plain_spans(text) == expected, text
        found += len(expected)
    assert found > 500
    assert not personal.is_valid("ip", "1.2.3." + "9" * 5000) and personal.is_valid("ip", "001.2.3.4")
    for character in "a1@.+ ":
        personal.plain_spans(character * 300_000)


def test_slopes_are_those_of_the_loss():
    able = np.ones((3, 3), bool)
    tagger, draw = Tagger.untrained(3, 4, able, 1), np.random.default_rng(0)
    codes, tags = draw.integers(0, 129, (5, 7)).astype(np.uint8), draw.integers(0, 3, (5, 7))
    slopes = tagger.slopes(codes, tags)[1]
    for which, slope in enumerate(slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for step in (0.01, -0.01):
            weights = [w.copy() for w in tagger.weights()]
            weights[which][at] += step
            losses.append(Tagger(*weights).slopes(codes, tags)[0])
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(slope[at], rel=0.02, abs=1e-3)


@pytest.fixture(scope="module")
def tagger():
    rng = random.Random(1)
    return personal.learn_tagger([" ".join(rng.choice(WORDS) for _ in range(30)) for _ in range(500)], windows=12_000, steps=400)


def test_tagger_finds_unseen_values_and_little_else(tagger):
    draw, rng = np.random.default_rng(77), random.Random(2)
    right, wanted, wrong = 0, 0, 0
    texts = [" ".join(rng.choice(WORDS) for _ in range(60)) for _ in range(800)]
    labelled = [personal.labelled_text(text, draw) for text in texts]
    for (text, spans), found in zip(labelled, personal.tag_texts(tagger, [text for text, _ in labelled])):
        spans = {span for span in spans if personal.is_valid(span[0], text[span[1] : span[2]])}
        right, wanted, wrong = right + len(spans & set(found)), wanted + len(spans), wrong + len(set(found) - spans)
    assert right > 0.8 * wanted and wrong < 0.05 * wanted
    assert personal.tag_texts(tagger, texts) == [[]] * len(texts)


def test_pieces_of_windows_become_whole_spans():
    text = "x" * 100 + " " + "long.name" * 20 + "@example.org and more"
    pieces = [("email", 101, 128, 5.0, False, True), ("email", 64, 70, 1.0, False, False), ("email", 128, 192, 5.0, True, True), ("email", 192, 293, 9.0, True, False)]
    assert personal.reconcile(text, pieces) == [("email", 101, 293)]
    number = "4111 1111 1111 1111 12/29"
    pieces = [("phone", 5, 19, 2.0, False, False), ("card", 0, 20, 6.0, False, False), ("card", 0, 19, 5.0, False, False)]
    assert personal.reconcile(number, pieces) == [("card", 0, 19)]


def test_every_row_keeps_its_plain_spans(spark, tagger):
    card = "4111 1111 1111 1111"
    long_text = "walk in the rain " * 20_000
    texts = [None, "", "nothing here", f"paid with {card} 12/29 in the rain", f"é🙂 a.b@example.org, {card}", f"{long_text}+1 (411) 555-1507 {long_text}", "x" * 400_000]
    docs = spark.createDataFrame([(i % 6, text, 1, "x") for i, text in enumerate(texts)], "doc_id long, text string, spans int, kind string")
    rows = sorted(personal.find_personal_data(docs, tagger).collect(), key=lambda r: (r.doc_id, str(r.spans)))
    assert [r.doc_id for r in rows] == [0, 0, 1, 2, 3, 4, 5]
    spans = {r.doc_id: [(s.kind, s.start, s.end, s.plain) for s in r.spans] for r in rows}
    # The patterns read card and date as one number; the tagger tells them apart.
    assert spans[3] == [("card", 10, 29, False)]
    assert spans[4] == [("email", 3, 18, True), ("card", 20, 39, True)]
    assert spans[5] == [("phone", len(long_text), len(long_text) + 17, True)]
    assert not spans[0] and not spans[1] and not spans[2]
    assert personal.find_personal_data(docs.limit(0), tagger).count() == 0
    assert personal.sample_texts(docs.limit(0)) == [] and all(len(text) <= 160 for text in personal.sample_texts(docs))


def test_digest_of_plain_spans(spark, tagger, tmp_path, monkeypatch):
    monkeypatch.setattr(personal, "learn_tagger", lambda texts: tagger)
    texts = [None, "a@b.example, 1.2.3.4 and c@d.example", "nothing"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in queries.personal_data(spark, str(tmp_path)).collect()}
    spans = "email:0:11,email:25:36,ip:13:20"
    assert tuple(rows[1]) == (1, 2, 1, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert tuple(rows[0])[1:] == tuple(rows[2])[1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
