"""Pre-tokenization: split texts into the words within which a byte-level tokenizer applies merges.

A word is a run of letters, of digits or of other visible characters, with one optional leading
space. Any preceding whitespace forms a separate word, as does each English contraction suffix.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from featurelab.llm.arrow_text import decode_code_points

_OTHER, _LETTER, _DIGIT, _SPACE = range(4)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SURROGATES = range(0xD800, 0xE000)


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class.

    Unicode versions vary between libraries, so use ``tokenizers``, which defines the file format.
    """
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    class_patterns = {_LETTER: r"\p{L}", _DIGIT: r"\p{N}", _SPACE: r"\s"}
    for plane_start in range(0, len(classes), 2**16):
        plane = "".join(
            chr(n)
            for n in range(plane_start, plane_start + 2**16)
            if n not in _SURROGATES
        )
        for class_id, pattern in class_patterns.items():
            matched_chars = Replace(Regex(f"[^{pattern}]+"), "").normalize_str(plane)
            classes[list(map(ord, matched_chars))] = class_id
    return classes


def find_word_starts(
    content: np.ndarray, boundaries: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a word. Words never cross ``boundaries``."""
    code_points, byte_offsets = decode_code_points(content)
    class_ids = classes.take(code_points)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[np.searchsorted(byte_offsets, boundaries)] = True

    is_start = is_boundary.copy()
    is_start[1:-1] |= class_ids[1:] != class_ids[:-1]
    last_spaces = np.flatnonzero(
        (class_ids[:-1] == _SPACE) & (class_ids[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    is_start[last_spaces] = True
    is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True

    byte_mask = np.zeros(len(content), bool)
    byte_mask[byte_offsets] = is_start[:-1]
    return byte_mask
