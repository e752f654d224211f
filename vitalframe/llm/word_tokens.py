"""Token ids of whole texts by a word-level BPE tokenizer, remembered word by word."""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache
from struct import pack

import regex
from tokenizers import Tokenizer

#: Words of one generation remembered by a task's process; there are two.
CACHED_WORDS = 400_000
#: What the tokenizer encodes by itself once a text is in composed form: contractions in either case, runs of letters,
#: runs of digits, runs of other signs.
PIECES = regex.compile(r"'[sStTmMdD]|'[rR][eE]|'[vV][eE]|'[lL][lL]|\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+")
#: The one letter whose lower case has a combining mark, which a sign after it would join.
DOTTED_I = "İ"


def byte_signs() -> dict[int, str]:
    """Signs by which byte-level vocabularies write bytes: printable ones stand for themselves, others follow from 256."""
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in kept]
    return {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_SIGNS = byte_signs()


class WordTokens(dict):
    """Encodes texts exactly as the tokenizer does, but asks it only for words it has not seen lately.

    Holds for byte-level tokenizers that compose characters, lower their case, drop white space and split at
    :data:`PIECES`.  Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.older: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _ids(self, piece: str) -> bytes:
        # The model takes a word in lower case as it is; other pieces go the whole way through the tokenizer.
        if piece.isalpha() and piece.islower() and piece.isprintable():
            ids = [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_SIGNS))]
        else:
            ids = self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            text = word.decode()
            # Characters newer than the tokenizer's tables are no letters to it; such words go to it whole.
            found = [text] if DOTTED_I in text or not text.isprintable() else PIECES.findall(text.lower() if text.isascii() else text)
            for piece in found:
                if piece not in self.pieces:
                    self.pieces[piece] = self._ids(piece)
            ids = b"".join([self.pieces[p] for p in found])
        self[word] = ids
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text (null as empty) as little-endian unsigned 32-bit integers."""
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        if len(self.pieces) > CACHED_WORDS:
            self.pieces.clear()
        get = self.__getitem__
        return [b"".join(map(get, unicodedata.normalize("NFC", t or "").encode("utf-8", "replace").split()))
                for t in texts]


@lru_cache(2)
def word_tokens(definition: str) -> WordTokens:
    """One encoder a process and tokenizer, so that remembered words serve all its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    return WordTokens(definition)
