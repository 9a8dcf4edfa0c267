"""Token ids of whole texts, with the tokenizer run once per distinct word.

Neither kind of vocabulary here merges across the start of a white-space run
that follows a word, so a text's ids are the ids of its words, one after the
other.  The ids of the first words met, mostly the frequent ones, are
remembered by each task, and for ``tokenizers`` files by each worker process.  Ids are little-endian unsigned 32-bit integers, and
the strings of special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

#: Words remembered at once.
REMEMBERED = 300_000
#: How byte-level vocabularies split a text.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Marks that may follow a word and are a piece of their own; an apostrophe can belong to letters behind it.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: How vocabularies write bytes: visible Latin-1 characters as they are, the others from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = [byte for byte in range(256) if byte not in _VISIBLE]
_WRITTEN = [chr(byte if byte in _VISIBLE else 0x100 + _HIDDEN.index(byte)) for byte in range(256)]
#: White space that can have ids of its own: three characters in a row, or two at the end of a text.
_LONG_RUN = re.compile(r"\s\s(?:\s|\Z)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens with their ids, from the content of a ``tiktoken`` rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Words(dict):
    """Ids by word, worked out when a word is first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        data = self.encode(word)
        if len(self) < REMEMBERED:
            self[word] = data
        return data


class ByteLevelEncoder:
    """Ids of a byte-level vocabulary, given as the content of a ``tiktoken`` rank file."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        self._words: _Words | None = None

    def __reduce__(self):
        return ByteLevelEncoder, (self.ranks,)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null is empty."""
        if self._words is None:
            whole = self._whole_encoder()
            # A word stands for itself with the space before it, unless it starts with a line feed, or with a
            # carriage return, which marks what has nothing before it.
            self._words = _Words(lambda w: _pack(whole(w[1:] if w[:1] == "\r" else w if w[:1] == "\n" else " " + w)))
        return [self._encode(text) if text else b"" for text in texts]

    def _whole_encoder(self) -> Callable[[str], list[int]]:
        """What encodes a text without cutting it at white space."""
        return tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=read_ranks(self.ranks), special_tokens={}).encode_ordinary

    def _encode(self, text: str) -> bytes:
        if " \r" in text or _LONG_RUN.search(text):  # behind a space, a carriage return would pass for the mark
            return self._words.encode("\r" + text)
        return b"".join(map(self._words.__getitem__, f"\r{text}".replace("\n", " \n").split(" ")))


@lru_cache(maxsize=1)
def _words_of(definition: str) -> _Words:
    """The memory that all tasks of a worker process share for one ``tokenizers`` file."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    def ids(word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        if stem != word and stem.isalpha():
            return words[stem] + words[word[len(stem):]]
        if word.isalpha() and word.islower() and max(word) < "\u0250":  # one piece, in its normal form
            written = "".join([_WRITTEN[byte] for byte in word.encode()])
            return _pack([token.id for token in tokenizer.model.tokenize(written)])
        return _pack(tokenizer.encode(word, add_special_tokens=False).ids)

    words = _Words(ids)
    return words


class WordEncoder:
    """Ids of a vocabulary that drops case and white space, given as the content of a ``tokenizers`` file."""

    def __init__(self, definition: str):
        self.definition = definition

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null is empty."""
        words = _words_of(self.definition)
        return [b"".join(map(words.__getitem__, self._split(text))) if text else b"" for text in texts]

    @staticmethod
    def _split(text: str) -> list[str]:
        """Words in lower case; where that depends on the neighbouring letters it is left to the tokenizer."""
        return (text if "Σ" in text or "İ" in text else text.lower()).replace("\n", " ").split(" ")


#: A word with the white space before it, where no letter or mark stands behind white space that a cut could part from it.
_SPACED_WORD = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
#: Stands for a word that the vocabulary doesn't give back byte for byte.
_CHANGED = b"\xff\xff\xff\xff"


class PieceEncoder:
    """Ids of a ``sentencepiece`` model with byte fallback, given as the content of its file.

    The library puts a space before each text.  No piece has a space behind
    another character, so words are encoded one by one.
    """

    def __init__(self, model: bytes):
        self.model = model
        self._pieces = SentencePieceProcessor(model_proto=model)
        self.tokens = [self._bytes(i) for i in range(self._pieces.get_piece_size())]
        self.lengths = np.array([*map(len, self.tokens)])
        self._words = _Words(self._word)

    def __reduce__(self):
        return PieceEncoder, (self.model,)

    def _bytes(self, token: int) -> bytes:
        piece = self._pieces.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(token) else piece.replace("\u2581", " ").encode()

    def _word(self, word: str) -> bytes:
        ids = self._pieces.encode("x" + word)[1:]  # with a letter before it, white space keeps its own pieces
        return _pack(ids) if b"".join([self.tokens[i] for i in ids]) == word.encode() else _CHANGED

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; none where the text is null or empty, or where the ids stand for other bytes."""
        found = [b"".join(map(self._words.__getitem__, _SPACED_WORD.findall(" " + text))) if text else b"" for text in texts]
        return [b"" if _CHANGED in ids else ids for ids in found]


def token_lengths(ranks: bytes) -> np.ndarray:
    """Number of bytes of each token of a rank file, by id."""
    tokens = read_ranks(ranks)
    lengths = np.zeros(max(tokens.values()) + 1, np.int64)
    lengths[[*tokens.values()]] = [*map(len, tokens)]
    return lengths
