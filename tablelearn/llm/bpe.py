"""Byte-level BPE: encoding by a lazily determinised transducer, decoding as a stream.

Merges define one token sequence per text. Reading left to right, a prefix is
either finished by a token that may follow the one before it, or lies inside a
longer token that is still open. A transducer state is the set of these
readings; tokens shared by all of them are final and emitted at once, so output
lags the input by a few bytes only. States are built when first reached and
dropped when they exceed ``max_states``, so memory is bounded for any input.

The decoder is a UTF-8 state machine that takes token by token and gives out
only finished characters; bytes that are not UTF-8 become U+FFFD.
"""

from __future__ import annotations

import base64
import json
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from .batches import bound_batches

#: Split pattern of the published byte-level vocabularies. The class of white space is spelled
#: out because regular-expression libraries differ on control characters.
WHITE = r"\t-\r \x85\xa0  -     　"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + WHITE + r"\p{L}\p{N}]+"
    r"|[" + WHITE + r"]+(?![^" + WHITE + r"])|[" + WHITE + r"]+"
)


def ranks_from_tiktoken(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` rank file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def ranks_from_tokenizer_json(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE ``tokenizer.json``, special tokens left out."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"] for t in spec.get("added_tokens", [])}
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
    vocab = spec["model"]["vocab"]
    return {bytes(byte_of[c] for c in t): i for t, i in vocab.items() if t not in special}


#: Readings and transitions are packed in whole numbers: a token or trie node in the low bits.
BITS = 24
NODE = (1 << BITS) - 1


class Transducer:
    """Byte-level BPE of one piece of text as a finite-state transducer.

    A state is a set of readings, each the token before the open one (plus 1) and the
    open one's node in the trie of tokens. For every byte the transducer tells
    which token ends there if the text does; a token is given out once all
    readings of the state have it on their way back.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 400_000):
        self.ranks = ranks
        self.token = {i: t for t, i in ranks.items()}
        self.length = {i: len(t) for t, i in ranks.items()}
        self.max_states = max_states
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._child: dict[int, int] = {}
        self._ends: list[int] = [-1]
        self._depth: list[int] = [0]
        self._inner: list[bool] = [True]
        for token, rank in ranks.items():
            node = 0
            for depth, byte in enumerate(token, 1):
                self._inner[node] = True
                if (node << 8 | byte) not in self._child:
                    self._child[node << 8 | byte] = len(self._ends)
                    self._ends.append(-1)
                    self._depth.append(depth)
                    self._inner.append(False)
                node = self._child[node << 8 | byte]
            self._ends[node] = rank
        self._next: dict[int, int] = {}
        self.lookahead = 8 * max(self._depth)
        self._reset()

    def _reset(self) -> None:
        self._number: dict[tuple[int, ...], int] = {}
        self._readings: list[tuple[int, ...]] = []
        self._next.clear()
        self._intern((0,))

    def _intern(self, readings: tuple[int, ...]) -> int:
        number = self._number.setdefault(readings, len(self._readings))
        if number == len(self._readings):
            self._readings.append(readings)
        return number

    def merge(self, piece: bytes, down_to: int = 1) -> list[bytes]:
        """The definition: join the adjacent pair of lowest rank, until none or few parts are left."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > down_to:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _split(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge gives ``token``; itself twice for a byte, None if no merge gives it."""
        if token not in self._halves:
            parts = self.merge(self.token[token], 2)
            self._halves[token] = (self.ranks[parts[0]], self.ranks[parts[-1]]) if len(parts) < 3 else None
        return self._halves[token]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two adjacent tokens standing.

        Merges are undone from the newest: the pair then at the border must not
        have a merge that comes before the one undone.
        """
        if self._split(right) is None:
            return False
        before = 1 << 60
        while left >= 0:
            if self.ranks.get(self.token[left] + self.token[right], 1 << 60) < before:
                return False
            if left > right:
                before, part = left, self._split(left)[1]
                if part == left:
                    return True
                left = part
            else:
                before, part = right + 1, self._split(right)[0]
                if part == right:
                    return True
                right = part
        return True

    def _build(self, state: int, byte: int) -> int:
        """The transition of one state on one byte, with the token that ends with this byte."""
        readings, ending = [], -1
        for reading in self._readings[state]:
            node = self._child.get((reading & NODE) << 8 | byte)
            if node is None:
                continue
            if self._inner[node]:
                readings.append(reading & ~NODE | node)
            token = self._ends[node]
            if ending < 0 <= token and self._may_follow((reading >> BITS) - 1, token):
                ending = token
        readings.append(ending + 1 << BITS)
        if len(self._readings) >= self.max_states:
            self._reset()
            return self._intern(tuple(readings)) << BITS | ending
        step = self._next[state << 8 | byte] = self._intern(tuple(readings)) << BITS | ending
        return step

    def _back(self, ending: list[int], at: int) -> list[int]:
        """The tokens before the border ``at``."""
        ids = []
        while at:
            ids.append(ending[at - 1])
            at -= self.length[ids[-1]]
        return ids[::-1]

    def _settled(self, ending: list[int], state: int) -> int:
        """The last border that all readings of the state share."""
        borders = {len(ending) - self._depth[node] for node in (reading & NODE for reading in self._readings[state])}
        while len(borders) > 1:
            last = max(borders)
            borders.remove(last)
            borders.add(last - self.length[ending[last - 1]])
        return borders.pop()

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        state, ids, ending, steps = 0, [], [], self._next
        for start in range(0, len(piece), self.lookahead):
            if start:
                border = self._settled(ending, state)
                ids += self._back(ending, border)
                del ending[:border]
            for byte in piece[start : start + self.lookahead]:
                step = steps.get(state << 8 | byte) or self._build(state, byte)
                state = step >> BITS
                ending.append(step & NODE)
        return ids + self._back(ending, len(ending))


def transducing(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Callable[[str], list[int]]:
    """Encodes each match of ``pattern`` by a transducer."""
    split, encode = regex.compile(pattern).findall, Transducer(ranks).encode
    return lambda text: [token for piece in split(text) for token in encode(piece.encode())]


class _Irregular(Exception):
    """A word that cannot be encoded apart from the white space before it."""


class _Words(dict):
    """Little-endian ids of words that follow one space; ``\\n`` opens the first word of a line."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        line = word[:1] == "\n"
        if word[line : line + 1].isspace() or len(word) == line:
            raise _Irregular
        ids = self.encoder.pieces("\n", word[1:]) if line else self.encoder.pieces(" " + word)
        if len(self) >= self.encoder.max_words:
            self.clear()
        self[word] = ids
        return ids


class Encoder:
    """Encodes whole texts; remembers up to ``max_words`` words.

    The split pattern always starts a new piece at a single space or newline
    between two other characters. Such texts are cut there and each word is
    encoded once; texts with other white space are encoded as a whole.
    ``encode_part`` gives the ids of a text that starts where a piece starts.
    """

    def __init__(self, encode_part: Callable[[str], list[int]], max_words: int = 400_000):
        self.encode_part = encode_part
        self.max_words = max_words
        self.words = _Words(self)

    def pieces(self, *texts: str) -> bytes:
        ids = array("I")
        for text in texts:
            ids.extend(self.encode_part(text))
        return ids.tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit numbers; none for null or empty text."""
        if not text:
            return b""
        first, *rest = text.replace("\n", " \n").split(" ")
        if not first or first[0].isspace():
            return self.pieces(text)
        try:
            return self.pieces(first) + b"".join(map(self.words.__getitem__, rest))
        except _Irregular:
            return self.pieces(text)


class Decoder:
    """Incremental UTF-8 decoding of token ids.

    A state is the bytes of a character still open. ``feed`` returns the text
    finished so far and keeps the rest for the next call.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.token = {i: t for t, i in ranks.items()}
        self.steps: dict[bytes, dict[int, tuple[str, bytes]]] = {b"": {}}
        self.state = b""

    @staticmethod
    def _follows(held: bytes, byte: int) -> bool:
        """Whether ``byte`` may continue the open character, which excludes long forms and surrogates."""
        if len(held) > 1:
            return 0x80 <= byte <= 0xBF
        low, high = {0xE0: (0xA0, 0xBF), 0xED: (0x80, 0x9F), 0xF0: (0x90, 0xBF), 0xF4: (0x80, 0x8F)}.get(held[0], (0x80, 0xBF))
        return low <= byte <= high

    def _advance(self, held: bytes, token: int) -> tuple[str, bytes]:
        out, start = [], held
        for byte in self.token[token]:
            if held and self._follows(held, byte):
                held += bytes((byte,))
                if len(held) == (2 if held[0] < 0xE0 else 3 if held[0] < 0xF0 else 4):
                    out.append(held.decode())
                    held = b""
                continue
            if held:
                out.append("�")
                held = b""
            if byte < 0x80:
                out.append(chr(byte))
            elif 0xC2 <= byte <= 0xF4:
                held = bytes((byte,))
            else:
                out.append("�")
        step = self.steps.setdefault(start, {})[token] = ("".join(out), held)
        return step

    def feed(self, ids: list[int]) -> str:
        state, out, steps = self.state, [], self.steps
        for i in ids:
            text, state = steps.get(state, {}).get(i) or self._advance(state, i)
            out.append(text)
        self.state = state
        return "".join(out)

    def finish(self) -> str:
        """What an unfinished last character gives."""
        held, self.state = self.state, b""
        return "�" if held else ""


@lru_cache(maxsize=2)
def worker_encoder(vocabulary) -> Encoder:
    """One encoder per Python worker and broadcast vocabulary."""
    return Encoder(transducing(vocabulary.value))


@lru_cache(maxsize=2)
def worker_decoder(vocabulary) -> Decoder:
    return Decoder(vocabulary.value)


def encode_texts(texts: pa.Array, encoder: Encoder) -> pa.Array:
    ids = [encoder.encode(t.as_py()) for t in texts]
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encoder_udf(spark, ranks_path: str):
    """Column function: text to its token ids; null and empty text give an empty array.

    ``ranks_path`` is a ``.tiktoken`` file that the driver can open; a vocabulary has a fixed
    size and is sent to the executors once.
    """
    bound_batches(spark)
    vocabulary = spark.sparkContext.broadcast(ranks_from_tiktoken(ranks_path))

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(text: pa.Array) -> pa.Array:
        return encode_texts(text, worker_encoder(vocabulary))

    return encode


def decoder_udf(spark, ranks_path: str):
    """Column function: token ids to text; a null array gives empty text."""
    vocabulary = spark.sparkContext.broadcast(ranks_from_tiktoken(ranks_path))

    @F.arrow_udf(StringType())
    def decode(ids: pa.Array) -> pa.Array:
        decoder = worker_decoder(vocabulary)
        return pa.array([decoder.feed(x.values.to_pylist() if x.is_valid else []) + decoder.finish() for x in ids], pa.string())

    return decode
