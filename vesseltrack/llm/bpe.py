"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a piece of text exactly one vocabulary token can end its encoding. The
encoder stores that token for each prefix length, so a piece can be extended without touching
what is there, and an edit is re-encoded only until the stored tokens agree again.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
from array import array

import regex
from pyspark.sql import DataFrame

from vesseltrack.llm.batches import add_columns

#: Split pattern of the public 50k byte-level vocabularies; every match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Entries a lookup table inside a task may hold before it starts afresh.
CACHE_ENTRIES = 300_000


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file (default: the one in $TOKENIZER_DIR)."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Remembered(dict):
    """A dictionary that computes missing values and empties itself when full."""

    def __init__(self, compute, entries: int = CACHE_ENTRIES):
        super().__init__()
        self.compute, self.entries = compute, entries

    def __missing__(self, key):
        if len(self) >= self.entries:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class Encoder:
    """Encodes texts with the merges that ``ranks`` implies; ids are the ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self.tails: dict[bytes, int] = {t[k:]: -1 for t in ranks for k in range(1, len(t))} | ranks
        self.split = regex.compile(pattern).findall
        self.left = _Remembered(lambda t: self._edge(t, 0), 1 << 20)
        self.right = _Remembered(lambda t: self._edge(t, 1), 1 << 20)
        self.parts: dict[int, tuple[int, int] | None] = {}
        self.fits = _Remembered(lambda ab: not self._merges(ab >> 32, ab & 0xFFFFFFFF))
        self.pieces = _Remembered(lambda piece: array("I", self.ids(piece.encode())).tobytes())
        self.first = _Remembered(self._pack)
        self.later = _Remembered(lambda word: self._pack(" " + word))

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        if token not in self.parts:
            s = self.tokens[token]
            pairs = ((self.ranks.get(s[:k]), self.ranks.get(s[k:])) for k in range(1, len(s)))
            self.parts[token] = next(((a, b) for a, b in pairs if a is not None and b is not None
                                      and max(a, b) < token and not self._merges(a, b, token)), None)
        return self.parts[token]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """Tokens that touch the token's left or right end while it is being built, each with
        the rank of the merge that uses it up."""
        out, until = [], math.inf
        while True:
            out.append((self.tokens[token], until))
            halves = self.halves(token)
            if halves is None:
                return out
            until, token = token, halves[side]

    def _merges(self, a: int, b: int, below: float = math.inf) -> bool:
        """Whether a merge of rank under ``below`` joins the end of a with the start of b. Of
        equal merges the leftmost goes first, so a tie on the left side blocks the joint one."""
        for x, x_until in self.right[a]:
            for y, y_until in self.left[b]:
                rank = self.ranks.get(x + y)
                if rank is not None and rank < below and rank < x_until and rank <= y_until:
                    return True
        return False

    def _last(self, piece: bytes, end: int, last: list[int]) -> int:
        """The token that ends the encoding of ``piece[:end]``, stored in ``last[end]``. Of the
        tokens that match there exactly one fits what precedes it, most often the longest."""
        tails, fits, found, start = self.tails, self.fits, [], end
        while start:
            start -= 1
            token = tails.get(piece[start:end])
            if token is None:
                break
            if token >= 0:
                found.append((start, token))
        while True:
            start, token = found.pop()
            if not start:
                break
            before = last[start]
            if fits[(before if before >= 0 else self._last(piece, start, last)) << 32 | token]:
                break
        last[end] = token
        return token

    def extend(self, piece: bytes, last: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``piece``, by length (nothing at length 0), given
        those of a shorter prefix: text appended to a piece leaves them as they are."""
        last = last or [-1]
        for end in range(len(last), len(piece) + 1):
            last.append(-1)
            self._last(piece, end, last)
        return last

    def edit(self, piece: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``piece[start:stop]`` by ``new`` and mend the stored tokens: those before the
        edit stay, and those after it are taken over once a longest token's length agrees."""
        made, shift, same = piece[:start] + new + piece[stop:], len(new) - (stop - start), 0
        mended = last[:start + 1]
        while len(mended) <= len(made) and same < self.longest:
            end = len(mended)
            self.extend(made[:end], mended)
            same = same + 1 if end > start + len(new) and last[end - shift] == mended[end] else 0
        return made, mended + last[len(mended) - shift:] if len(mended) <= len(made) else mended

    def ids(self, piece: bytes, last: list[int] | None = None) -> list[int]:
        """Token ids of a piece, read backwards. Without stored tokens, only the prefixes that
        the reading needs are worked out (in steps, so that long pieces nest little)."""
        if last is None:
            last = [-1] * (len(piece) + 1)
            for end in range(100, len(piece), 100):
                self._last(piece, end, last)
        out, end = [], len(piece)
        while end:
            token = last[end] if last[end] >= 0 else self._last(piece, end, last)
            out.append(token)
            end -= len(self.tokens[token])
        return out[::-1]

    def _pack(self, text: str) -> bytes:
        pieces = self.pieces
        return b"".join([pieces[piece] for piece in self.split(text)])

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers.

        No match of the split pattern crosses a single space or line feed between words, so
        words are encoded once each and looked up afterwards; lines with other white space are
        encoded as a whole."""
        lines = text.split("\n")
        words = [line.split() for line in lines]
        if not all(w and len(" ".join(w)) == len(line) and " ".join(w) == line for w, line in zip(words, lines)):
            return self._pack(text)
        first, later = self.first, self.later
        newline = first["\n"]
        return newline.join([first[w[0]] + b"".join([later[x] for x in w[1:]]) for w in words])

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", packed)))


_encoder: list[Encoder] = []  # of the vocabulary this worker process last used


def encode_documents(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                     ranks: dict[bytes, int] | None = None, ids: bool = False) -> DataFrame:
    """Token ids of every whole text, and their decoding.

    Returns the ``keep`` columns, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` (of the bytes the ids decode to), and with
    ``ids`` the packed ids themselves as binary column ``token_ids``. A null or empty text has
    no tokens. Repeated rows stay. The vocabulary (a fixed file) is broadcast."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks or read_ranks())

    def make(texts):
        if not _encoder or _encoder[0].ranks is not shared.value:
            _encoder[:] = [Encoder(shared.value)]
        encoder = _encoder[0]
        packed = [encoder.encode(t.as_py() or "") for t in texts]
        out = [[len(p) // 4 for p in packed], [hashlib.sha256(p).hexdigest() for p in packed],
               [hashlib.sha256(encoder.decode(p)).hexdigest() for p in packed]]
        return out + [packed] * ids

    fields = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", token_ids binary" * ids
    return add_columns(docs, text, fields, make, list(keep))
