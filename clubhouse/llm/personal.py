"""Find personal data in texts: emails, IP addresses, card and phone numbers.

Plain patterns find the usual forms. A character tagger, trained on texts with labelled spans,
adds what they miss: a card number that runs into other digits, a phone number without its plus,
an email written to hide from patterns. Long texts are tagged in overlapping windows; what
the windows find is put together again for the text as a whole.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.llm.tagger import PAD, Tagger, character_codes, train

KINDS = ("email", "ip", "card", "phone")
_WINDOW, _STEP = 128, 64
_TRAINED = 96
_WINDOWS_AT_ONCE = 2048
_SPANS = "array<struct<kind:string,start:long,end:long,plain:boolean>>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# A value holds a digit or an at sign, which may be spelled out in brackets.
_SIGN = re.compile(r"[0-9@]|[(\[{<]\s?at\s?[)\]}>]", re.IGNORECASE)
_AT, _DOT = r"\s?(?:@|[(\[{<]\s?at\s?[)\]}>])\s?", r"\s?(?:\.|[(\[{<]\s?dot\s?[)\]}>])\s?"
_EMAIL_FORM = re.compile(rf"[\w.%+-]+{_AT}[\w-]+(?:{_DOT}[\w-]+)+", re.IGNORECASE)


def _digits(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def is_valid(kind: str, value: str) -> bool:
    """Whether a value of the right form can be one of its kind."""
    if kind == "ip":
        parts = re.findall("[0-9]+", value)
        return len(parts) == 4 and all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in parts)
    size = sum("0" <= c <= "9" for c in value)
    return kind == "email" or (kind == "card" and 13 <= size <= 19 and luhn(_digits(value))) or (kind == "phone" and 9 <= size <= 15)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from their at signs, so that long runs of letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        first = at
        while first > done and (text[first - 1].isascii() and text[first - 1].isalnum() or text[first - 1] in "._%+-"):
            first -= 1
        domain = _DOMAIN.match(text, at + 1) if first < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield first, done
        at = text.find("@", done)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind``, ``start`` and ``end`` of what the patterns find, by kind and start."""
    found = [("email", start, end) for start, end in _emails(text)]
    for kind, pattern in _NUMBERS.items():
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if is_valid(kind, m.group())]
    return found


# Made-up values to learn from

def _number(draw: np.random.Generator, form: str) -> str:
    """``form`` with a random digit for each ``d``."""
    return "".join(str(draw.integers(10)) if c == "d" else c for c in form)


_CARDS = ("dddddddddddddddd", "dddd dddd dddd dddd", "dddd-dddd-dddd-dddd", "dddd.dddd.dddd.dddd", "dddd  dddd  dddd  dddd", "dddd dddddd ddddd", "dddd/dddd/dddd/dddd")
_PHONES = (
    "+d (ddd) ddd-dddd", "(ddd) ddd-dddd", "ddd-ddd-dddd", "ddd.ddd.dddd", "+d-ddd-ddd-dddd", "+dd ddd ddddddd", "+dd dd dd dd dd dd",
    "00dd ddd ddddddd", "0ddd/ddddddd", "0ddd ddddddd", "+dd (0) dd ddddddd", "+d ddd ddd dd dd",
)
_LOOKALIKES = (
    "dd.dd.20dd", "20dd-dd-dd", "dd/dd/dddd", "dd:dd", "dd:dd:dd", "d.d.d", "dd.d", "d,ddd.dd", "$dd.dd", "ddd", "dd", "d", "dddd", "19dd", "20dd",
    "dddddd", "dddddddd", "No. ddddd", "#dddd", "dd%", "dddd-dd", "dddddddddddddddddddddddddd", "v d.d.d", "dd-dd", "(dddd)", "d/dd", "@", "@home", "d @ dd.dd",
)
# What may stand around a value: quotes, a name, a card's date and code.
_SURROUNDINGS = ("|", "|", "|", "|", "|", "(|)", "<|>", "|,", "|.", "|;", ":|", '"|"', "=|", "\n|", "| exp. dd/dd", "| dd/dd", "| ddd", "| dd/dd ddd", "tel |", "no. |")


def _ip(draw: np.random.Generator) -> str:
    dot = draw.choice([".", ".", ".", "[.]", " . ", "(.)"])
    return dot.join(str(draw.integers(256)) for _ in range(4))


def _email(draw: np.random.Generator, words: Sequence[str]) -> str:
    pick = lambda: re.sub(r"[^\w-]", "", draw.choice(words)).lower()[:14] or "info"
    mailbox = pick() + draw.choice(["", ".", "_", "-", "+"]) + draw.choice([pick(), _number(draw, "dd"), _number(draw, "d")])
    at = draw.choice(["@", "@", "@", " @ ", " (at) ", "(at)", " [at] ", "[at]", " {at} "])
    dot = draw.choice([".", " [dot] ", " (dot) ", "[.]"]) if at.strip() != "@" and draw.random() < 0.6 else "."
    return mailbox + at + dot.join([pick() + draw.choice(["", _number(draw, "d")]), draw.choice(["com", "org", "net", "de", "fr", "es", "io", "example.com"])])


def made_up(kind: str, draw: np.random.Generator, words: Sequence[str]) -> str:
    """A random value of a kind in one of many forms; for other kinds, one that only looks like a value."""
    if kind == "email":
        return _email(draw, words)
    if kind == "ip":
        return _ip(draw)
    if kind in ("card", "phone"):
        return _number(draw, draw.choice(_CARDS if kind == "card" else _PHONES))
    if draw.random() < 0.3:
        return "".join(draw.choice(list("0123456789abcdef"), draw.integers(8, 50)))
    return _number(draw, draw.choice(_LOOKALIKES))


def labelled_text(text: str, draw: np.random.Generator) -> tuple[str, list[tuple[str, int, int]]]:
    """``text`` with made-up values between its words, and where they stand."""
    words = text.split(" ")
    values, out, spans = {}, [], []
    for _ in range(draw.integers(0, 4)):
        at = int(draw.integers(len(words) + 1))
        values.setdefault(at, []).append(str(draw.choice([*KINDS, "lookalike", "lookalike"])))
    size = 0
    for at, word in enumerate([*words, ""]):
        for kind in values.get(at, []):
            before, after = draw.choice(["|", "|", "|", "|", "(|)", "<|>", "|,", "|.", "|;", ":|", '"|"', "=|", "\n|", "|\n", "| exp. 01/29", "tel |"]).split("|")
            value = made_up(kind, draw, words)
            if kind in KINDS:
                spans.append((kind, size + len(before), size + len(before) + len(value)))
            out.append(before + value + after)
            size += len(out[-1]) + 1
        out.append(word)
        size += len(word) + 1
    return " ".join(out), spans


def _tags(length: int, spans: Sequence[tuple[str, int, int]]) -> np.ndarray:
    """Per character 0 outside spans, and for each kind one tag for a span's first character and one for the rest."""
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
    return tags


def training_windows(texts: Sequence[str], count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Character codes and tags of ``count`` windows from texts with labelled spans.

    Labelled are the made-up values that are put into the texts, and what patterns find there already.
    """
    draw = np.random.default_rng(seed)
    codes, tags = np.full((count, _TRAINED), PAD, np.uint8), np.zeros((count, _TRAINED), np.int64)
    for row in range(count):
        text = texts[int(draw.integers(len(texts)))]
        own = [(kind, m.start(), m.end()) for kind, pattern in _NUMBERS.items() for m in pattern.finditer(text) if len(m.group()) > 12 or kind == "ip"]
        if own or "@" in text:
            spans = [("email", *span) for span in _emails(text)]
            for kind, start, end in own:  # the check digit is not for the tagger to learn
                size = len(_digits(text[start:end]))
                apart = not text[max(start - 1, 0) : start].isalnum() and not text[end : end + 1].isalnum()
                if apart and (kind == "ip" or (kind == "card" and size == 16) or (kind == "phone" and size < 13)):
                    spans.append((kind, start, end))
            spans = [a for a in spans if not any(b is not a and b[1] <= a[1] and a[2] <= b[2] for b in spans)]
        else:
            text, spans = labelled_text(text, draw)
        first = int(draw.integers(max(len(text) - _TRAINED, 0) + 1))
        part = text[first : first + _TRAINED]
        codes[row, : len(part)] = character_codes(part)
        tags[row, : len(part)] = _tags(len(text), spans)[first : first + _TRAINED]
    return codes, tags


def learn_tagger(texts: Sequence[str], windows: int = 20_000, steps: int = 600, size: int = 20, seed: int = 17) -> Tagger:
    """A tagger trained on ``windows`` windows of ``texts`` with labelled spans."""
    tags = 1 + 2 * len(KINDS)
    able = np.ones((tags, tags), bool)
    for inside in range(2, tags, 2):
        able[:, inside] = False
        able[[inside - 1, inside], inside] = True
    texts = [text for text in texts if text] or ["a text"]
    return train(Tagger.untrained(tags, size, able, seed), *training_windows(texts, windows, seed), steps)


def sample_texts(docs: DataFrame, most: int = 3000, text: str = "text", id_column: str = "doc_id") -> list[str]:
    """Pieces of at most 160 characters from ``most`` documents, picked by a hash of the id.

    A piece lies around the text's first digit or at sign, if it has one, else at a random place.
    """
    sign, length = F.regexp_instr(text, F.lit("[0-9@]")), F.length(text)
    place = F.when(sign > 0, sign - 60).otherwise(F.pmod(F.xxhash64(id_column, F.lit(1)), length) - 60)
    # Cut before they are ordered: whole texts must not travel to the driver.
    pieces = docs.where(length > 0).select(F.col(id_column).alias("_id"), F.substring(text, F.greatest(place, F.lit(1)).cast("int"), F.lit(160)).alias("piece"))
    return [row.piece for row in pieces.orderBy(F.xxhash64("_id"), "_id", "piece").limit(most).select("piece").collect()]


# Tagging whole texts

def _windows(text: str) -> list[int]:
    """Starts of the windows that hold a sign of personal data; without one there is nothing to find."""
    last = max(-(-(len(text) - _WINDOW) // _STEP), 0)
    held = {at // _STEP - back for sign in _SIGN.finditer(text) for at in (sign.start(), sign.end() - 1) for back in (0, 1)}
    return [number * _STEP for number in sorted(held) if 0 <= number <= last]


def _runs(tags: np.ndarray) -> Iterator[tuple[str, int, int]]:
    starts = np.flatnonzero((tags > 0) & ((tags % 2 == 1) | (np.concatenate([[0], tags[:-1]]) == 0)))
    for start in starts:
        kind, end = (tags[start] - 1) // 2, start + 1
        while end < len(tags) and tags[end] == 2 * kind + 2:
            end += 1
        yield KINDS[kind], int(start), int(end)


def reconcile(text: str, pieces: list[tuple[str, int, int, float, bool, bool]]) -> list[tuple[str, int, int]]:
    """One set of spans for the whole text from what overlapping windows found.

    A piece is a span with its weight and whether a window's edge cuts its start or end. Cut
    pieces that overlap are joined; of all valid spans, those of the greatest total weight stay
    that do not overlap.
    """
    joined: list[tuple[str, int, int, float, bool, bool]] = []
    for piece in sorted(pieces, key=lambda p: p[1:3]):
        for i, other in enumerate(joined):
            if other[5] and piece[4] and other[0] == piece[0] and piece[1] <= other[2] < piece[2]:
                joined[i] = (piece[0], other[1], piece[2], other[3] + piece[3], other[4], piece[5])
                break
        else:
            joined.append(piece)
    whole = [(kind, value, weight) for kind, start, end, weight, _, _ in joined if (value := whole_value(text, kind, start, end))]
    spans = sorted({(end, start, kind, weight) for kind, (start, end), weight in whole})
    ends, best = [span[0] for span in spans], [(0.0, ())]
    for i, (end, start, kind, weight) in enumerate(spans):
        total, chosen = best[bisect_right(ends, start, 0, i)]
        best.append(max(best[-1], (total + weight, (chosen, (kind, start, end))), key=lambda b: b[0]))
    found, rest = [], best[-1][1]
    while rest:
        rest, span = rest
        found.append(span)
    return found[::-1]


def whole_value(text: str, kind: str, start: int, end: int) -> tuple[int, int] | None:
    """The longest valid value that starts and ends with whole words or numbers of a span, if there is one.

    The tagger may be a character off, or take a card's date for a part of its number.
    """
    while start > 0 and text[start - 1 : start + 1].isalnum():
        start -= 1
    while end < len(text) and text[end - 1 : end + 1].isalnum():
        end += 1
    words = [(m.start() + start, m.end() + start) for m in re.finditer(r"[^\W_]+", text[start:end])]
    found = []
    if kind == "email":
        found = [(m.start() + start, m.end() + start) for m in _EMAIL_FORM.finditer(text[start:end])]
    for i, (first, _) in enumerate(words if kind != "email" else []):
        if kind == "phone":
            first -= text.endswith("(", 0, first) and ")" in text[first:end]
            first -= text.endswith("+", 0, first)
        for _, last in words[i:]:
            value = text[first:last]
            digits = sum("0" <= c <= "9" for c in value)
            if digits > 19 or any(c.isalpha() for c in value):
                break
            if is_valid(kind, value):
                found.append((first, last))
    return max(found, key=lambda span: span[1] - span[0], default=None)


def tag_texts(tagger: Tagger, texts: Sequence[str]) -> list[list[tuple[str, int, int]]]:
    """The spans that the tagger finds in each text."""
    places = [(row, start) for row, text in enumerate(texts) for start in _windows(text)]
    pieces: dict[int, list] = {}
    for first in range(0, len(places), _WINDOWS_AT_ONCE):
        part = places[first : first + _WINDOWS_AT_ONCE]
        codes = np.full((len(part), _WINDOW), PAD, np.uint8)
        for i, (row, start) in enumerate(part):
            held = character_codes(texts[row][start : start + _WINDOW])
            codes[i, : len(held)] = held
        tags, scores = tagger.decode(codes)
        for i in np.flatnonzero(tags.any(axis=1)):
            row, offset = part[i]
            length = len(texts[row])
            for kind, start, end in _runs(tags[i, : min(_WINDOW, length - offset)]):
                at = np.arange(start, end)
                weight = float((scores[at, i, tags[i, at]] - scores[at, i, 0]).sum())
                cut = start == 0 and offset > 0, end == _WINDOW and offset + end < length
                pieces.setdefault(row, []).append((kind, offset + start, offset + end, max(weight, 1e-3), *cut))
    return [reconcile(text, pieces[row]) if row in pieces else [] for row, text in enumerate(texts)]


def find_personal_data(docs: DataFrame, tagger: Tagger, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``spans`` of every row: ``kind``, ``start``, ``end`` and ``plain``, by kind and start.

    Places count code points, the end is exclusive. ``plain`` marks what the patterns find; the
    tagger adds only spans that touch none of these. Null and empty texts have no spans; further
    columns are ignored, and rows that repeat an id each give a row.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [value or "" for value in batch["text"]]
            found = []
            for value, added in zip(texts, tag_texts(tagger, texts)):
                plain = plain_spans(value)
                spans = [(*span, True) for span in plain]
                spans += [(*span, False) for span in added if not any(start < span[2] and span[1] < end for _, start, end in plain)]
                found.append([dict(zip(("kind", "start", "end", "plain"), span)) for span in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:3]))])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": found})

    table = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return table.mapInPandas(run, f"doc_id long, spans {_SPANS}")
