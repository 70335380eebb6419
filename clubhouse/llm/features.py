"""Counts over whole texts as Spark expressions: words, symbols, repeated lines and passages.

Words are runs of characters other than ASCII white space. Every expression reads a null text
as an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.llm.tables import let

_OTHER_SPACES = "\t\n\x0b\x0c\r"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8


def _whole(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _replaced(text: Column, characters: str, by: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def words(text: Column) -> Column:
    """The text's words in order."""
    return F.filter(F.split(_replaced(_whole(text), _OTHER_SPACES, " "), " "), lambda word: word != "")


def occurrences(text: Column, characters: str) -> Column:
    """How many of the text's characters are among the given ASCII ones."""
    return F.octet_length(_whole(text)) - F.octet_length(_replaced(_whole(text), characters, ""))


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""

    def counted(lines: Column) -> Column:
        filled = F.filter(lines, lambda line: line.rlike(_WORD_CHARACTER))
        repeats = let(filled, lambda found: F.size(found) - F.size(F.array_distinct(found)))
        return F.when(F.size(lines) == F.size(F.array_distinct(lines)), F.lit(0)).otherwise(repeats)

    return let(F.split(_whole(text), "\n"), counted)


def _window_hashes(text_words: Column) -> Column:
    """A hash of each window of eight words, doubled up from hashes of one, two and four."""

    def doubled(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    hashes = F.transform(text_words, lambda word: F.xxhash64(word))
    for step in (1, 2, 4):
        hashes = doubled(hashes, step)
    return F.slice(hashes, 1, F.size(text_words) - WINDOW_WORDS + 1)


def _repeated_words(text_words: Column) -> Column:
    """Words that lie in a window of eight words which the text holds twice or more."""

    def covered(hashes: Column) -> Column:
        # Equal windows stand next to each other once sorted.
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            placed,
            lambda p: F.filter(p, lambda x, i: (F.get(p, i - 1)["h"] == x["h"]) | (F.get(p, i + 1)["h"] == x["h"])),
        )
        # Each such window adds the words up to the start of the next one, eight at most.
        return let(
            F.sort_array(F.transform(twice, lambda x: x["i"])),
            lambda at: F.aggregate(
                F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))),
                F.lit(0),
                lambda total, gap: total + gap,
            ),
        )

    found = let(_window_hashes(text_words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(F.size(text_words) > WINDOW_WORDS, found).otherwise(F.lit(0))


def text_counts(text: Column) -> Column:
    """A struct of longs: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_exclamations."""

    def counts(found: Column) -> Column:
        values = {
            "n_words": F.size(found),
            "word_chars": F.length(_whole(text)) - occurrences(text, " " + _OTHER_SPACES),
            "n_symbols": occurrences(text, _SYMBOLS),
            "n_dup_lines": _repeated_lines(text),
            "n_repeat_words": _repeated_words(found),
            "n_exclamations": occurrences(text, "!"),
        }
        return F.struct(*(value.cast("long").alias(name) for name, value in values.items()))

    return let(words(text), counts)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text``, ``label`` of at most ``most`` labelled documents, picked by a hash of the id.

    Only this bounded pick of ids and labels is broadcast; rows without a label are left out.
    """
    picked = (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
        .where("_id is not null and label is not null")
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(most)
    )
    texts = docs.select(F.col("doc_id").alias("_id"), "text")
    return texts.join(F.broadcast(picked), "_id").select("text", "label")
