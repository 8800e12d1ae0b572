r"""Vectorized pre-tokenization for byte-level BPE, applied to a whole slice of texts at once.

Word boundaries match those of the standard pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

OTHER, LETTER, NUMBER, SPACE = range(4)

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# Unicode has no letters, numbers or whitespace at or above this code point.
_PLANES_END = 0x40000
_SURROGATES = range(0xD800, 0xE000)

# Tokenizer files map these bytes to the code points of the same value, and the remaining bytes
# to consecutive code points starting at 256.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)), 0x100)
)
_BYTE_TO_CODE_POINT = {
    byte: code_point for code_point, byte in _CODE_POINT_TO_BYTE.items()
}


def token_to_bytes(token: str) -> bytes:
    """Decode a token from a tokenizer file into raw bytes."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def bytes_to_token(data: bytes) -> str:
    """Encode raw bytes as a token in tokenizer file format."""
    return data.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


@cache
def character_classes() -> np.ndarray:
    """Return the character class of each code point according to the ``tokenizers`` library.

    Unicode versions differ between libraries, so the table is derived from ``tokenizers`` itself.
    Its pre-tokenizer splits consecutive code points into single-class runs, and each run takes
    the class of the sample character it forms a single pre-token with.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {"a": LETTER, "1": NUMBER, "\t": SPACE}

    def classify(char: str) -> int:
        matches = (
            char_class
            for sample, char_class in samples.items()
            if len(pre_tokenize(sample + char)) == 1
        )
        return next(matches, OTHER)

    classes = np.full(_PLANES_END + 1, OTHER, np.uint8)
    classes[:0x80] = [classify(chr(code_point)) for code_point in range(0x80)]
    for block_start in range(0x80, _PLANES_END, 0x1000):
        code_points = range(block_start, min(block_start + 0x1000, _PLANES_END))
        text = "".join(
            "!" if code_point in _SURROGATES else chr(code_point)
            for code_point in code_points
        )
        for _, (start, stop) in pre_tokenize(text):
            classes[block_start + start : block_start + stop] = classify(text[start])
    return classes


def mark_word_starts(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a word, plus the position after the last byte.

    ``offsets`` holds the boundaries between texts, including the start and end of the data.
    """
    byte_classes = _classify_bytes(data, classes)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    starts = is_boundary.copy()
    class_changes = (byte_classes[1:] != byte_classes[:-1]) & ~is_boundary[1:-1]
    starts[1:-1] |= class_changes & (data[:-1] != ord(" "))

    # Split off the last whitespace character before a word. A plain space becomes part of the word.
    last_spaces = np.flatnonzero(class_changes & (byte_classes[:-1] == SPACE))
    for _ in range(2):
        last_spaces -= data[last_spaces] >> 6 == 0b10
    starts[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for step, byte in enumerate(contraction[1:], 1):
            matches = matches[~is_boundary[matches + step]]
            matches = matches[data[matches + step] == byte]
        starts[matches + 1], starts[matches + len(contraction)] = False, True
    return starts


def _classify_bytes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    byte_classes = classes[:0x100].take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_lengths = 2 + (code_points >= 0x800).astype(int) + (code_points >= 0x10000)
    byte_classes[non_ascii] = np.repeat(
        classes[np.minimum(code_points, _PLANES_END)], byte_lengths
    )
    return byte_classes
