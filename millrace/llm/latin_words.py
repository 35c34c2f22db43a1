"""Vectorized BPE pre-tokenization of plain Latin words.

Without contractions, special tokens or internal whitespace, a split pattern only splits between
letters, numbers and other characters. A lookup table can therefore replace a regex match per word.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyarrow import compute

from millrace.llm.batches import changes, find_runs, flatten_to_bytes

# Code points below the combining marks are always in NFC and stable across Unicode versions.
FIRST_COMBINING_MARK = "\u0300"

_LATIN_CHARS = [chr(code_point) for code_point in range(ord(FIRST_COMBINING_MARK))]
# A character's class is the index of the capture group that matches it.
_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{N})|(\p{L})|(.)")
_SPACE, _NUMBER = 1, 2
_CHAR_CLASS_LOOKUP = np.array(
    [_CHAR_CLASS_PATTERN.match(char).lastindex for char in _LATIN_CHARS], np.uint8
)


class LatinSplitter:
    """Pre-tokenizer for plain words, for vocabularies with or without end-of-word markers."""

    def __init__(self, marks_word_ends: bool, special_tokens: Iterable[str]):
        self._marks_word_ends = marks_word_ends
        reserved = {"'", *(token[:1] for token in special_tokens)}
        alphabet = "".join(
            rf"\x{{{ord(char):x}}}"
            for char, char_class in zip(_LATIN_CHARS, _CHAR_CLASS_LOOKUP)
            if char_class != _SPACE
            and char not in reserved
            and _lowercase_preserves_length(char)
        )
        self._plain_word = rf"\A ?[{alphabet}]+\z"

    def accepts(self, words: pa.BinaryArray) -> np.ndarray:
        """Return a boolean mask of the plain Latin words. Invalid UTF-8 is never accepted."""
        matches = compute.match_substring_regex(
            words.view(pa.string()), self._plain_word
        )
        return matches.to_numpy(zero_copy_only=False)

    def split(self, words: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split plain words, returning the pieces and each word's offsets into them."""
        data, offsets = flatten_to_bytes(words)
        text = data.tobytes().decode()
        if self._marks_word_ends:
            text = text.lower()
            data = np.frombuffer(text.encode(), np.uint8)
        code_points = np.frombuffer(text.encode("utf-16-le"), "<u2")
        char_classes = np.repeat(
            _CHAR_CLASS_LOOKUP[code_points], 1 + (code_points >= 0x80)
        )

        is_boundary = changes(char_classes)
        keep_mask = np.ones(len(char_classes), bool)
        if self._marks_word_ends:
            # Split each digit into its own piece and drop the space.
            is_boundary |= (char_classes == _NUMBER) & (data & 0xC0 != 0x80)
            keep_mask = char_classes != _SPACE
        else:
            is_boundary[1:] &= char_classes[:-1] != _SPACE
        pieces = find_runs(keep_mask, np.append(offsets, np.flatnonzero(is_boundary)))
        return pieces.contents(data).cast(pa.binary()), pieces.firsts[: len(offsets)]


def _lowercase_preserves_length(char: str) -> bool:
    return len(char.lower().encode()) == len(char.encode())
