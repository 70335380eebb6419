"""Byte-level tokens of whole texts, however long their runs of white space are."""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken

# How this vocabulary splits a text before it merges bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The tokenizer's pattern engine gives up on runs of about a million; these are split off first.
_LONG_SPACES = re.compile(r"[^\S\x1c-\x1f]{100000,}")


def read_ranks(file: str) -> dict[bytes, int]:
    """A vocabulary with a token in base64 and its id per line."""
    with open(file, "rb") as lines:
        return {base64.b64decode(token): int(place) for token, place in map(bytes.split, lines)}


class ByteTokenizer:
    """Token ids by a byte-level vocabulary; the names of special tokens are ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        self._split = tiktoken.Encoding("split", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit numbers."""
        parts, done = [], 0
        for run in _LONG_SPACES.finditer(text) if len(text) >= 100_000 else ():
            # The last space of a run belongs to the word behind it.
            end = run.end() - (run.end() < len(text))
            parts += [self._split.encode_to_numpy(text[done : run.start()], disallowed_special=())]
            parts += [self._whole.encode_to_numpy(text[run.start() : end], disallowed_special=())]
            done = end
        parts.append(self._split.encode_to_numpy(text[done:], disallowed_special=()))
        return np.concatenate(parts).astype(np.uint32, copy=False)
