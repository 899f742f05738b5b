"""Convert text batches to flat NumPy arrays of lowercase code points for word and n-gram hashing."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from staylens.llm.batches import lengths_to_offsets

# No script has letters or digits beyond the fourth plane of Unicode.
_CODE_POINT_LIMIT = 0x40000


@cache
def _build_folding_table(categories: str) -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    matching_codes = [
        n
        for n in range(_CODE_POINT_LIMIT)
        if unicodedata.category(chr(n))[0] in categories
    ]
    table[matching_codes] = [ord(chr(n).lower()[0]) for n in matching_codes]
    return table


def in_categories(codes: np.ndarray, categories: str) -> np.ndarray:
    """Return a mask of the code points in the given one-letter Unicode major categories."""
    return _build_folding_table(categories).take(codes) > 0


def fold_code_points(texts: pa.Array, categories: str) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points (0 outside `categories` and around each text) and row offsets."""
    strings = texts.to_numpy(False).tolist()
    codes = np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32)
    return _build_folding_table(categories).take(codes), lengths_to_offsets(
        [len(text) + 1 for text in strings]
    )


def find_word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of non-zero code points."""
    is_word_char = codes > 0
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    return boundaries[::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
