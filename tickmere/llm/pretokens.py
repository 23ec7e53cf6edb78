"""Vectorized pre-tokenization for byte-level BPE.

A pre-token is a run of letters, of digits or of other symbols, with an optional leading space; a run of whitespace;
an English contraction; or a special token. BPE merges never cross pre-token boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Collection

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tickmere.llm import arrays

_LETTER, _DIGIT, _SIGN, _BLANK, _UNSEEN = range(5)
# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Detecting a pre-token boundary needs at most three characters of lookahead.
CONTEXT_BYTES = 12

_char_class_cache = np.full(0x110000, _UNSEEN, np.uint8)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's character class, cached from ``tokenizers`` so both use the same Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for code_point in np.unique(
        code_points[_char_class_cache[code_points] == _UNSEEN]
    ).tolist():
        class_matches = [
            len(pre_tokenizer.pre_tokenize_str(prefix + chr(code_point))) == 1
            for prefix in "a1!"
        ]
        _char_class_cache[code_point] = (
            class_matches.index(True) if any(class_matches) else _BLANK
        )
    return _char_class_cache[code_points]


def _classify_bytes(text: bytes, padded: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    classes = np.frombuffer(
        bytearray(text + bytes(3)).translate(
            _classify_code_points(np.arange(256)).tobytes()
        ),
        np.uint8,
    )
    lead_offsets = np.flatnonzero(padded >= 0xC0)
    widths = (
        2
        + (padded[lead_offsets] >= 0xE0)
        + (padded[lead_offsets] >= 0xF0).astype(np.int8)
    )
    for width in (2, 3, 4):
        starts = lead_offsets[widths == width]
        code_points = padded[starts].astype(np.int32) & (0x7F >> width)
        for offset in range(1, width):
            code_points = code_points << 6 | padded[starts + offset] & 0x3F
        char_classes = _classify_code_points(code_points)
        for offset in range(width):
            classes[starts + offset] = char_classes
    # A stream may resume mid-character, but only within a run of a single character class.
    first_char_start = int(np.argmax(padded[:4] & 0xC0 != 0x80))
    classes[:first_char_start] = classes[first_char_start]
    return classes[: len(text)]


def split(
    text: bytes, text_offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the byte offsets of the pre-token boundaries in concatenated UTF-8 texts."""
    padded = np.frombuffer(text + bytes(4), np.uint8)
    classes = _classify_bytes(text, padded)
    special_starts, special_ends = _find_special_tokens(text, special_tokens)
    is_hard_boundary = np.zeros(len(padded), bool)
    is_hard_boundary[
        np.concatenate([[0, len(text)], text_offsets, special_starts, special_ends])
    ] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1 : len(text)] |= classes[1:] != classes[:-1]

    # Split the last whitespace character before a word from its run, and attach it to the word if it is a plain space.
    is_last_whitespace = np.zeros(len(padded), bool)
    is_last_whitespace[: len(classes[1:])] = (
        (classes[:-1] == _BLANK)
        & (classes[1:] != _BLANK)
        & ~is_hard_boundary[1 : len(text)]
    )
    is_boundary |= is_last_whitespace & (padded < 0x80)
    multibyte_ends = np.flatnonzero(is_last_whitespace & (padded >= 0x80))
    is_boundary[
        np.maximum(
            np.where(
                padded[multibyte_ends - 1] >= 0xC0,
                multibyte_ends - 1,
                multibyte_ends - 2,
            ),
            0,
        )
    ] = True
    is_boundary[1:] &= ~(is_last_whitespace & (padded == ord(" ")))[:-1]

    apostrophes = np.flatnonzero((padded == ord("'")) & is_boundary)
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (padded[matches + offset] == letter)
                & ~is_hard_boundary[matches + offset]
            ]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    is_boundary[
        arrays.concat_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False
    return np.flatnonzero(is_boundary)


def _find_special_tokens(text: bytes, special_tokens: Collection[bytes]) -> np.ndarray:
    pattern = b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    spans = (
        [match.span() for match in re.finditer(pattern, text)] if special_tokens else []
    )
    return np.array(spans, np.int64).reshape(-1, 2).T
