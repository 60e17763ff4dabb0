"""Byte-level BPE as a transducer: bytes go in, tokens come out after a short lookahead.

A series of tokens is what BPE makes of its bytes if and only if no merge could have crossed a border
between two neighbours. So each beginning of a text has one last token, the one that may follow the last
token of what is before it. `Encoder` follows all borders from which a longer token may yet come.
Once these have all their earlier tokens in common, they are put out. A state is the bytes since
then with the token before them; states and steps are made when first met.

`Decoder` is the way back: a machine over tokens that puts out characters as soon as they are whole.
"""

from __future__ import annotations

import base64
import functools
import gc
import itertools
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from taskpulse.llm.packing import Units
from taskpulse.llm.text import WHITE_SPACE, Texts, documents, text_slices

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_PIECES = 1_000_000
CACHED_IDS = 10_000_000
CACHED_STATES = 100_000
DECODED_ROWS = 500
NEVER = 1 << 62

_SPACE = np.zeros(256, bool)
_SPACE[list(WHITE_SPACE)] = True
_SOLID = ~_SPACE
_SOLID[128:] = False


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a token in base 64 and a rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Merges:
    """Which two tokens each token is merged from, found when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.parts: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.sides: dict[bytes, tuple[list, list]] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The last two parts before BPE has merged all of the token; None for a single byte."""
        if len(token) == 1:
            return None
        if token not in self.parts:
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    raise ValueError(f"no merges lead to the token {token!r}")
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.parts[token] = parts[0], parts[1]
        return self.parts[token]

    def edges(self, token: bytes) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
        """The parts that stood at the left and at the right edge of the token while it grew, each with
        the rank of the merge that ended it."""
        if token not in self.sides:
            sides = []
            for side in (0, 1):
                part, ended, found = token, NEVER, []
                while part:
                    found.append((part, ended))
                    halves = self.halves(part)
                    ended, part = (self.ranks[part], halves[side]) if halves else (0, b"")
                sides.append(found)
            self.sides[token] = sides[0], sides[1]
        return self.sides[token]

    def may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether BPE leaves the two tokens apart: no merge across their border comes before the
        merges that hide its parts. Of equal merges the leftmost comes first."""
        for a, a_ended in self.edges(left)[1]:
            for b, b_ended in self.edges(right)[0]:
                rank = self.ranks.get(a + b)
                if rank is not None and rank < a_ended and rank <= b_ended and self.halves(a + b) == (a, b):
                    return False
        return True


class State:
    """Bytes that tokens are not put out for yet, and for each place among them the last token before it."""

    __slots__ = ("text", "last", "steps", "end")

    def __init__(self, text: bytes, last: list[bytes]):
        self.text, self.last = text, tuple(last)
        self.steps: dict[int, tuple[State, tuple[int, ...]]] = {}
        self.end: tuple[int, ...] | None = None


class Encoder:
    """Token ids of texts, by the ranks of a vocabulary. Each match of the split pattern is encoded apart."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.merges = Merges(ranks)
        self.begun = {token[:i] for token in ranks for i in range(1, len(token))}
        self.units = Units()
        self._forget()

    def _forget(self) -> None:
        self.start = State(b"", [b""])
        self.states: dict[tuple[bytes, bytes], State] = {}
        gc.unfreeze()
        gc.collect()

    def _ids(self, last: Sequence[bytes], end: int) -> tuple[int, ...]:
        """The tokens up to a place, found from the last one backwards."""
        ids = []
        while end:
            ids.append(self.ranks[last[end]])
            end -= len(last[end])
        return tuple(ids[::-1])

    def _step(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        """Where a byte leads, and which tokens are certain then."""
        text, last = state.text + bytes((byte,)), list(state.last)
        open_, own = {len(text)}, None
        for at, before in enumerate(state.last):
            part = text[at:]
            if part in self.begun:
                open_.add(at)
            if own is None and part in self.ranks and (not before or self.merges.may_follow(before, part)):
                own = part
        last.append(own)
        while len(open_) > 1:
            at = max(open_)
            open_.remove(at)
            open_.add(at - len(last[at]))
        border = open_.pop()
        rest = text[border:]
        # The token before matters only to one that begins right after it.
        key = last[border] if not rest or rest in self.begun else b"", rest
        if key not in self.states:
            self.states[key] = State(rest, [key[0], *last[border + 1:]])
        state.steps[byte] = found = self.states[key], self._ids(last, border)
        return found

    def encode_bytes(self, data: bytes) -> list[int]:
        """Ids of bytes that the split pattern doesn't part."""
        state, out = self.start, []
        for byte in data:
            state, new = state.steps.get(byte) or self._step(state, byte)
            if new:
                out += new
        if state.end is None:
            state.end = self._ids(state.last, len(state.text))
        out += state.end
        return out

    def encode(self, text: str) -> list[int]:
        return [i for part in self.split(text) for i in self.encode_bytes(part.encode())]

    def encode_all(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text begin (and the last end).

        The pattern never joins what a solid sign and white space after it part. So texts are cut
        there, and each distinct piece is encoded once.
        """
        data = texts.data
        solid = _SOLID[data]
        solid[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        start, end = texts.spans(np.ones(len(data), bool), np.flatnonzero(solid[:-1] & _SPACE[data[1:]]) + 1)
        pieces, at, place = np.unique(texts.span_hash(start, end), return_index=True, return_inverse=True)
        if len(self.units.hashes) > CACHED_PIECES or len(self.units.ids) > CACHED_IDS:
            self.units = Units()
        if len(self.states) > CACHED_STATES:
            self._forget()
        new = ~self.units.find(pieces)[1]
        raw = data.tobytes()
        ids = [self.encode(raw[i:j].decode()) for i, j in zip(start[at[new]].tolist(), end[at[new]].tolist())]
        gc.freeze()  # States are many and stay: don't search them for garbage again and again.
        self.units.add(pieces[new], np.fromiter(itertools.chain.from_iterable(ids), np.uint32),
                       np.array([len(x) for x in ids], np.int64))
        found, size = self.units.take(self.units.find(pieces)[0][place])
        return found, np.concatenate([[0], np.cumsum(size)])[np.searchsorted(start, texts.offsets)]


class Decoder:
    """Text of token ids that arrive bit by bit.

    The state is the bytes of a character begun but not ended. Bytes that can't belong to any
    character become U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.steps: dict[tuple[bytes, int], tuple[str, bytes]] = {}
        self.rest = b""

    @staticmethod
    def _begun(data: bytes) -> int:
        """How many bytes at the end may begin a character that is yet to end."""
        for n in range(1, min(3, len(data)) + 1):
            lead = data[-n]
            if lead >= 0xC0:
                size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
                second = {0xE0: (0xA0, 0xBF), 0xED: (0x80, 0x9F), 0xF0: (0x90, 0xBF), 0xF4: (0x80, 0x8F)}.get(lead, (0x80, 0xBF))
                fits = 0xC2 <= lead <= 0xF4 and (n == 1 or second[0] <= data[1 - n] <= second[1])
                return n if fits and n < size else 0
            if lead < 0x80:
                return 0
        return 0

    def feed(self, ids: Iterator[int]) -> str:
        """The characters that these ids complete."""
        out, rest, steps = [], self.rest, self.steps
        for i in ids:
            step = steps.get((rest, i))
            if step is None:
                data = rest + self.tokens[i]
                end = len(data) - self._begun(data)
                steps[rest, i] = step = data[:end].decode("utf-8", "replace"), data[end:]
            text, rest = step
            out.append(text)
        self.rest = rest
        return "".join(out)

    def end(self) -> str:
        """What is left when no more ids come."""
        rest, self.rest = self.rest, b""
        return rest.decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def _encoder(ranks) -> Encoder:
    """One encoder for all tasks of a Python worker, so that they share its states."""
    return Encoder(ranks.value)


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, ids array<int>) for each row of `docs` (doc_id, text), by the file of ranks.

    A null or empty text has no ids. Repeated rows are encoded each; other columns don't matter.
    """
    known = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(known)
        for batch in text_slices(batches):
            ids, ends = encoder.encode_all(Texts(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """`encoded` (with a column ids) with the text that each row's ids stand for; null ids: empty."""
    known = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in read_ranks(ranks).items()})
    kept = [field for field in encoded.schema.fields if field.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(known.value)
        for batch in (whole.slice(i, DECODED_ROWS) for whole in batches for i in range(0, len(whole), DECODED_ROWS)):
            texts = [decoder.feed(ids.values.to_numpy().tolist() if ids.is_valid else []) + decoder.end()
                     for ids in batch["ids"]]
            names = [field.name for field in kept]
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in names), pa.array(texts, pa.string())], [*names, "text"])

    return encoded.mapInArrow(run, StructType([*kept, StructField("text", StringType())]))


def document_tokens(spark: SparkSession, source: str) -> DataFrame:
    """All `documents` encoded and decoded again: number and digest of the ids, digest of the text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return decode(encode(documents(spark, source), ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
