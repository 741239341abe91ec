"""Split texts into pre-tokens: the matches of ``SPLIT_PATTERN``, whose boundaries byte-pair merges never cross.

Whether a match starts at a character depends only on a few neighbouring characters, so all match starts in a chunk of
texts are found with vectorised array operations, about ten times as fast as running the regex.
"""

import sys

import numpy as np
import pyarrow as pa
import tiktoken

from spendloom.llm.arrays import binary_array, lengths_to_offsets, is_run_start

# The pattern used to train the public byte-level BPE vocabularies, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Unicode versions differ on what counts as a letter, so this uses the regex engine of tiktoken, the library behind
    the rank files. It relies on an encoding keeping only the characters that its pattern matches.
    """
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_BLANK, r"\s"),
    ):
        encoding = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[
            _code_points(encoding.decode(encoding.encode_ordinary(all_characters)))
        ] = char_class
    return classes


def split_pre_tokens(
    texts: pa.Array, classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of binary texts and each text's offsets into them. Invalid UTF-8 becomes U+FFFD."""
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    joined = "".join(decoded)
    offsets = lengths_to_offsets(np.fromiter(map(len, decoded), np.int64))
    starts = np.flatnonzero(_is_match_start(_code_points(joined), offsets, classes))
    data = np.frombuffer(joined.encode(), np.uint8)
    char_byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    return binary_array(
        data, np.append(char_byte_offsets[starts], len(data))
    ), np.searchsorted(starts, offsets)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _is_match_start(
    characters: np.ndarray, offsets: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    char_classes = classes[characters]
    is_whitespace = char_classes == _BLANK
    is_space = characters == ord(" ")
    is_text_start = np.zeros(len(characters) + 1, bool)
    is_text_start[offsets] = True

    is_token_start = np.append(is_run_start(char_classes), True)
    # Split off the last whitespace character before non-whitespace; if it is a space, attach it to the next token.
    is_token_start[:-2] |= (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    is_token_start[1:-1] &= ~is_space[:-1] | is_whitespace[1:]
    is_token_start |= is_text_start

    apostrophes = np.flatnonzero(is_token_start[:-1] & (characters == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + step]]
            matches = matches[characters[matches + step] == ord(letter)]
        is_token_start[matches + 1] = False
        is_token_start[matches + 1 + len(suffix)] = True
    return is_token_start[:-1]
