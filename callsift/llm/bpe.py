"""Byte-level BPE encoding that splits text with NumPy and merges each distinct piece once.

The tokenizers library spends most of its time on the regular expression
that cuts a text into pieces.  Here whole batches are cut by comparing the
character classes of neighbours; the library itself then merges each piece
that the process has not met yet.  The result equals the library's
``encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata

import numpy as np
from tokenizers import Tokenizer

OTHER, LETTER, NUMBER, SPACE, UNSURE = 0, 1, 2, 3, 4
#: Blocks with letters that only newer Unicode versions know; a text that uses one is cut by the library itself.
GROWING_BLOCKS = ((0x1C80, 0x1CFF), (0xA640, 0xA7FF), (0x10000, 0x1EFFF), (0x30000, 0x3FFFF))
#: Pieces remembered by a worker process; when full, the memory starts anew.
MAX_PIECES = 1_000_000
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
APOSTROPHE, BLANK = ord("'"), ord(" ")

#: Byte-level vocabularies write every byte as a printable character: itself where Latin-1 prints it, else the next from U+0100 on.
PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
PRINTABLE = dict(zip(PLAIN + [b for b in range(256) if b not in PLAIN], PLAIN + [*range(0x100, 0x200)], strict=False))


@functools.cache
def character_classes() -> np.ndarray:
    """Class of every code point: letter (L*), number (N*), white space or other."""
    found = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            found[code] = LETTER
        elif kind == "N":
            found[code] = NUMBER
    found[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
           0x3000]] = SPACE
    for first, last in GROWING_BLOCKS:
        found[first:last + 1] = UNSURE
    return found


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def piece_starts(text: str) -> np.ndarray | None:
    """None where classes are unsure, else where the pieces of ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+`` start."""
    codes = code_points(text)
    if not len(codes):
        return np.zeros(0, np.int64)
    kinds = character_classes()[codes]
    if codes.max() >= GROWING_BLOCKS[0][0] and (kinds == UNSURE).any():
        return None
    start = np.empty(len(codes), bool)
    start[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=start[1:])
    # The last character of white space before a word stands apart; a plain blank opens the word's piece.
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE))
    start[last] = True
    start[last[codes[last] == BLANK] + 1] = False
    quotes = np.flatnonzero((codes == APOSTROPHE) & start)
    for at in quotes.tolist():
        for ending in CONTRACTIONS:
            if text.startswith(ending, at + 1):
                start[at + 1] = False
                start[at + 1 + len(ending):at + 2 + len(ending)] = True
                break
    return np.flatnonzero(start)


class Encoder:
    """Encodes and decodes with a byte-level BPE vocabulary file of the tokenizers library."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._merge = Tokenizer.from_file(path)
        self._split = self._merge.pre_tokenizer
        with open(path, encoding="utf-8") as file:
            added = json.load(file)["added_tokens"]
        self.added = {token["content"]: token["id"] for token in added}
        self._cut = re.compile("(" + "|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True)) + ")")
        self._pieces: dict[str, bytes] = {}
        self.width = np.dtype("<u2" if self._merge.get_vocab_size() <= 0x10000 else "<u4")
        self._bytes: list[bytes] | None = None

    def pieces(self, text: str) -> list[str]:
        """The text cut as the vocabulary's splitting rule does, added tokens as pieces of their own."""
        found: list[str] = []
        for part in self.split_added(text):
            found += [part] if part in self.added else self._plain_pieces(part)
        return found

    def split_added(self, text: str) -> list[str]:
        """The text cut before and after each added token, such as an end-of-text mark."""
        return self._cut.split(text) if any(token in text for token in self.added) else [text]

    def _plain_pieces(self, text: str) -> list[str]:
        starts = piece_starts(text)
        if starts is None:
            return [text[a:b] for _, (a, b) in self._split.pre_tokenize_str(text)]
        ends = starts.tolist()
        ends.append(len(text))
        return [text[a:b] for a, b in zip(ends, ends[1:], strict=False)]

    def packed(self, pieces: list[str]) -> bytes:
        """The ids of the pieces as little-endian integers of ``width``."""
        known = self._pieces
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:
            new = [piece for piece in dict.fromkeys(pieces) if piece not in known]
        if len(known) + len(new) > MAX_PIECES:
            known.clear()
            new = list(dict.fromkeys(pieces))
        # The model alone merges a piece three times as fast as a whole encode call; it takes bytes as printable characters.
        merge, printable, size = self._merge.model.tokenize, PRINTABLE, self.width.itemsize
        for piece in new:
            found = [self.added[piece]] if piece in self.added else \
                [token.id for token in merge(piece.encode().decode("latin-1").translate(printable))]
            known[piece] = b"".join([number.to_bytes(size, "little") for number in found])
        return b"".join(map(known.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.packed(self.pieces(text)), self.width)

    def decode(self, ids: np.ndarray) -> str:
        """As the library's ``decode(ids, skip_special_tokens=False)``."""
        if self._bytes is None:
            self._bytes = token_bytes(self._merge)
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes that each id stands for; added tokens stand for their text."""
    back = {character: byte for byte, character in PRINTABLE.items()}
    words = [""] * tokenizer.get_vocab_size()
    for word, number in tokenizer.get_vocab(with_added_tokens=True).items():
        words[number] = word
    return [bytes(back[ord(c)] for c in word) if all(ord(c) in back for c in word) else word.encode() for word in words]


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary file."""
    return Encoder(path)


def default_vocabulary() -> str:
    """The 50,000-merge byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
