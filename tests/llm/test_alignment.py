import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from clubhouse.llm import alignment
from clubhouse.llm.tokens import ByteTokenizer, read_ranks

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, PIECES = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")


def _ends(tokens):
    at = 0
    for token in tokens:
        at += len(token)
        yield at


def test_aligned_tokens_equal_a_plain_calculation(spark):
    rng = random.Random(2)
    odd = [None, "", " ", "x ▁ y", "  two", "ä漢字🙂 it's <s> <|endoftext|>", "\x00", "tail  \n\n", "w" * 5000, "word " * 3000]
    texts = odd + [" ".join(rng.choice(["the", "brownish", "tree's", "42", "Größe,", "unalignable"]) for _ in range(rng.randrange(90))) for _ in range(150)]
    ranks = read_ranks(RANKS)
    by_id, bytewise = {place: token for token, place in ranks.items()}, ByteTokenizer(ranks)
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    piece = lambda i: bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    counts, parts = Counter(), []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a, b = (bytewise.encode(" " + text).tolist(), pieces.encode(text)) if text else ([], [])
        if b"".join(by_id[i] for i in a) != whole or b"".join(map(piece, b)) != whole:
            a, b = [], []
        ends_a, ends_b = dict(zip(_ends(by_id[i] for i in a), a)), dict(zip(_ends(map(piece, b)), b))
        links, groups, start = [(ends_a[e], ends_b[e]) for e in ends_a if e in ends_b], [], 0
        for end in (e for e in ends_a if e in ends_b):
            groups.append("|".join(",".join(str(i) for e, i in ends.items() if start < e <= end) for ends in (ends_a, ends_b)))
            start = end
        counts.update(links)
        parts.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = Counter()
    for (_, b), count in counts.items():
        best[b] = max(best[b], count)
    expected = [(i % 155, n_a, n_b, groups, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
                for i, (n_a, n_b, groups, links, digest) in enumerate(parts)]
    docs = spark.createDataFrame([(i % 155, text, 1, "x") for i, text in enumerate(texts)], "doc_id long, text string, pairs int, best string").repartition(3)
    assert sorted(map(tuple, alignment.align(docs, RANKS, PIECES).collect())) == sorted(expected)
    assert sum(row[1] == 0 for row in expected) >= 3
    assert alignment.align(docs.limit(0), RANKS, PIECES).count() == 0


def test_long_white_space_gives_the_usual_ids():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    own = ByteTokenizer(read_ranks(RANKS))
    for text in ("a" + "\n" * 1_200_000 + "b c", " " * 1_200_000, "x  " + " \n" * 600_000 + "word" + "\t" * 150_000, "a" * 1_000_000, "\x1f" * 200_000 + " a"):
        assert own.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
