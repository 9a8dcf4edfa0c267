"""Byte-level BPE that remembers the last token of every prefix.

In a valid encoding every two neighbouring tokens are also the encoding of
their own bytes, and each prefix of a piece of text has exactly one last
token.  ``last_tokens`` stores that token for each prefix, shortest first: a
token that ends there is the last one if it fits behind the last token of the
prefix before it.  Walking back from the end gives the ids.  Time and memory
grow with the length, also for pieces of any length without a break, and what
is stored for a prefix never changes, so an appended text goes on from there
and an edited one is encoded again near the edit only (``EditedText``).

Ids are those of the ``tiktoken`` library for the same ranks and split
pattern.  Null and empty texts have no ids.  Repeated rows are encoded each,
and columns other than ``doc_id`` and ``text`` are left out.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import documents, map_batches
from .tokens import BYTE_LEVEL_WORDS, REMEMBERED, ByteLevelEncoder, read_ranks, tokenizer_path

START = -1
SPACE = r"\s"
NO_MERGE = 1 << 32
#: Pairs of tokens whose fit is remembered at once.
REMEMBERED_PAIRS = 2_000_000


def _ranges(unicode_class: str) -> str:
    """A Unicode class as ``tiktoken`` knows it, as ranges for a set of ``re``; versions of Unicode differ."""
    one_byte = {bytes([byte]): byte for byte in range(256)}
    search = tiktoken.Encoding("class", pat_str=unicode_class, mergeable_ranks=one_byte, special_tokens={})
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    found = search.decode_bytes(search.encode_ordinary("".join(map(chr, points)))).decode()
    codes = np.array([*map(ord, found)])
    first = np.flatnonzero(np.diff(codes, prepend=-2) != 1)
    last = np.append(first[1:], len(codes)) - 1
    return "".join(f"\\U{codes[a]:08x}-\\U{codes[b]:08x}" for a, b in zip(first, last))


@lru_cache(maxsize=4)
def split_pattern(pattern: str = BYTE_LEVEL_WORDS) -> str:
    """The same split pattern for ``re``, with its Unicode classes spelt out."""
    ranges = {name: _ranges(name) for name in (r"\p{L}", r"\p{N}", SPACE)}
    pattern = pattern.replace(r"[^\s\p{L}\p{N}]", f"[^{''.join(ranges.values())}]").replace(r"\S", f"[^{ranges[SPACE]}]")
    for name, own in ranges.items():
        pattern = pattern.replace(name, f"[{own}]")
    return pattern


class PrefixEncoder(ByteLevelEncoder):
    """Encodes and decodes with the content of a rank file; ``pattern`` comes from ``split_pattern``."""

    def __init__(self, ranks: bytes, pattern: str):
        super().__init__(ranks)
        self.pattern = pattern
        self.split = re.compile(pattern)
        self.ids = read_ranks(ranks)
        self.tokens = {token: data for data, token in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self._pieces: dict[str, list[int]] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._merges: dict[int, tuple[list[tuple[int, bytes, bytes]], bool]] = {}
        self._endings = ahocorasick.Automaton()
        for data, token in self.ids.items():
            self._endings.add_word(data.decode("latin-1"), (len(data), token))
        self._endings.make_automaton()

    def __reduce__(self):
        return _shared_encoder, (self.ranks, self.pattern)

    def _whole_encoder(self) -> Callable[[str], list[int]]:
        return self.encode_pieces

    def merges(self, token: int) -> tuple[list[tuple[int, bytes, bytes]], bool]:
        """How merging builds a token from its bytes, and whether it gets there.

        Each step has the rank of the next merge, then the first and the last
        part before it.  Merging takes the lowest rank first, then the
        leftmost pair.
        """
        if token not in self._merges:
            data, steps = self.tokens[token], []
            parts = [data[i : i + 1] for i in range(len(data))]
            while True:
                rank, at = min(((self.ids.get(a + b, NO_MERGE), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))), default=(NO_MERGE, 0))
                steps.append((rank, parts[0], parts[-1]))
                if rank == NO_MERGE:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._merges[token] = steps, len(parts) == 1
        return self._merges[token]

    def fits(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before``, or stand first behind ``START``."""
        known = self._fits.get((before, token))
        if known is None:
            if len(self._fits) >= REMEMBERED_PAIRS:
                self._fits.clear()
            known = self._fits[before, token] = self._stay_apart(before, token)
        return known

    def _stay_apart(self, before: int, token: int) -> bool:
        """Whether both tokens get built side by side without a merge across their border."""
        right, built = self.merges(token)
        if before == START or not built:
            return built
        left, built = self.merges(before)
        i = j = 0
        while built:
            (next_left, _, end), (next_right, begin, _) = left[i], right[j]
            across = self.ids.get(end + begin, NO_MERGE)
            if across < next_left and across <= next_right:
                return False
            if next_left == next_right == NO_MERGE:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1
        return False

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``data``, the empty one first; ``known`` holds those of a shorter prefix."""
        last = list(known or [START])
        done = len(last) - 1
        last += [START] * (len(data) - done)
        seen = max(0, done - self.longest)
        known_fits = self._fits
        for end, (length, token) in self._endings.iter(data[seen:].decode("latin-1")):
            end += seen + 1
            if last[end] == START and end > done:
                pair = last[end - length], token
                if known_fits[pair] if pair in known_fits else self.fits(*pair):
                    last[end] = token
        return last

    def walk_back(self, data: bytes, last: list[int]) -> list[int]:
        """Ids of one piece from its last tokens; a piece that is a token has that id."""
        if data in self.ids:
            return [self.ids[data]]
        ids, end = [], len(data)
        while end:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def encode_pieces(self, text: str) -> list[int]:
        """Ids of a text, piece by piece as the pattern splits it."""
        ids: list[int] = []
        for piece in self.split.findall(text):
            own = self._pieces.get(piece)
            if own is None:
                data = piece.encode()
                own = self.walk_back(data, [] if data in self.ids else self.last_tokens(data))
                if len(self._pieces) < REMEMBERED:
                    self._pieces[piece] = own
            ids += own
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _shared_encoder(ranks: bytes, pattern: str) -> PrefixEncoder:
    """The encoder that all tasks of a worker process share."""
    return PrefixEncoder(ranks, pattern)


class EditedText:
    """A text that keeps its ids up to date while it is appended to and edited."""

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self.pieces: list[tuple[int, bytes, list[int]]] = []  # where a piece starts, its bytes and its last tokens
        self.append(text)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> int:
        """Put ``new`` in place of the characters from ``start`` to ``end``; returns how many prefixes were worked out.

        Where a piece ends depends on two characters behind it at most, so
        earlier pieces stay.  Behind the edit, pieces stay from the first
        one on that starts where one started before.
        """
        shift = len(new) - (end - start)
        self.text = self.text[:start] + new + self.text[end:]
        starts = [at for at, _, _ in self.pieces]
        kept = int(np.searchsorted(starts, start, side="right"))
        while kept and (starts[kept] if kept < len(starts) else len(self.text) - shift) > start - 2:
            kept -= 1
        old = {at + shift: i for i, at in enumerate(starts) if at >= end}
        fresh, behind, worked = [], len(self.pieces), 0
        for match in self.encoder.split.finditer(self.text, starts[kept] if kept < len(starts) else 0):
            if match.start() in old and match.start() >= start + len(new):
                behind = old[match.start()]
                break
            data = match[0].encode()
            known = None
            if not fresh and kept < len(self.pieces):  # the first piece may go on from what it was
                _, before, last = self.pieces[kept]
                same = next((i for i, (a, b) in enumerate(zip(before, data)) if a != b), min(len(before), len(data)))
                known = last[: same + 1]
            worked += len(data) + 1 - len(known or [START])
            fresh.append((match.start(), data, self.encoder.last_tokens(data, known)))
        else:
            behind = len(self.pieces)
        moved = [(at + shift, data, last) for at, data, last in self.pieces[behind:]]
        self.pieces[kept:] = fresh + moved
        return worked

    @property
    def ids(self) -> list[int]:
        return [i for _, data, last in self.pieces for i in self.encoder.walk_back(data, last)]


def encode_texts(docs: DataFrame, encoder: PrefixEncoder) -> DataFrame:
    """``doc_id, ids`` of each row of ``docs``; ids are 32-bit integers, packed as binary."""
    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids = encoder.encode(rows.column("text").to_pylist())
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, encoder: PrefixEncoder) -> DataFrame:
    """``doc_id, ids, data`` of each row, where ``data`` holds the bytes that the ids stand for."""
    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        data = [encoder.decode(ids) for ids in rows.column("ids").to_pylist()]
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(data, pa.binary())], ["doc_id", "ids", "data"])
    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, ids binary, data binary")


def encoder_from(path: str) -> PrefixEncoder:
    """An encoder for the rank file at ``path``."""
    with open(path, "rb") as file:
        return PrefixEncoder(file.read(), split_pattern())


def document_round_trips(spark: SparkSession, tables: str, ranks: str | None = None) -> DataFrame:
    """Encode and decode all documents; returns check sums of the ids and of the decoded bytes."""
    encoder = encoder_from(ranks or tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    texts = decode_ids(encode_texts(documents(spark, tables), encoder), encoder)
    return texts.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
