"""Packing of tokenized documents into training sequences of one length.

Each partition keeps a fixed number of open sequences. What is left of a document after its
full sequences goes where it fits best. If it fits nowhere, the fullest sequence takes what it
has room for and is emitted. At the end the open sequences of a partition are merged, then
those of many partitions, so that only one in some hundred partitions needs padding.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.llm.text import Texts, documents, stored, text_slices

LENGTH = 4096
OPEN = 32
MERGED_PARTITIONS = 256
CACHED_WORDS = 400_000
ENCODED_TOGETHER = 20_000
END = 2


# For the units of `WordTokenizer`: white space 0, ASCII letters 1, other ASCII 2. Bytes of other
# letters, apostrophes (don't) and bars (<|endoftext|>) are 5: nothing is parted next to them.
_KIND = np.full(256, 5, np.uint8)
_KIND[:128] = 2
_KIND[list(b" \t\n\v\f\r")] = 0
_KIND[65:91] = _KIND[97:123] = 1
_KIND[list(b"'|")] = 5


class Units:
    """Token ids of encoded units in flat arrays, found by the units' sorted hashes."""

    def __init__(self):
        self.hashes = np.zeros(0, np.uint64)
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash, and whether it is there."""
        at = np.searchsorted(self.hashes, hashes)
        there = at < len(self.hashes)
        there[there] = self.hashes[at[there]] == hashes[there]
        return at, there

    def take(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the units at these places in a row, and how many each has."""
        size = self.size[at]
        ends = np.cumsum(size)
        return self.ids[np.arange(size.sum()) + np.repeat(self.begin[at] - ends + size, size)], size

    def add(self, hashes: np.ndarray, ids: np.ndarray, size: np.ndarray) -> None:
        """Add units in the order of their hashes, none of which may be there yet."""
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.ids = np.concatenate([self.ids, ids])


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that ignore case and join neither what white space
    parts nor letters with other signs.

    Encoded units are remembered in two generations. When the younger one is full the older one
    goes, without the units that were used since.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.encoder = Tokenizer.from_str(vocabulary)
        self.units, self.older = Units(), Units()

    def encode(self, texts: Texts) -> list[np.ndarray]:
        data = texts.data.tobytes()
        if b"<|" not in data:  # else case could tell a special token
            texts = texts.lowered()
            data = texts.data.tobytes()
        kind = _KIND[texts.data]
        start, end = texts.spans(kind > 0, np.flatnonzero(kind[1:] * kind[:-1] == 2) + 1)
        first = np.searchsorted(start, texts.offsets)
        words, at, place = np.unique(texts.span_hash(start, end), return_index=True, return_inverse=True)
        if len(self.units.hashes) > CACHED_WORDS:
            self.units, self.older = Units(), self.units
        missing = ~self.units.find(words)[1]
        words_missing, at = words[missing], at[missing]
        known_at, known = self.older.find(words_missing)
        self.units.add(words_missing[known], *self.older.take(known_at[known]))
        words_new, at = words_missing[~known], at[~known]
        for i in range(0, len(at), ENCODED_TOGETHER):
            part = at[i:i + ENCODED_TOGETHER]
            found = [x.ids for x in self.encoder.encode_batch_fast(
                [data[start[j]:end[j]].decode("utf-8", "replace") for j in part], add_special_tokens=False)]
            size = np.array([len(x) for x in found], np.int64)
            ids = np.fromiter(itertools.chain.from_iterable(found), np.uint32, size.sum())
            self.units.add(words_new[i:i + ENCODED_TOGETHER], ids, size)
        ids, size = self.units.take(self.units.find(words)[0][place])
        ends = np.concatenate([[0], np.cumsum(size)])
        return [ids[i:j] for i, j in zip(ends[first[:-1]], ends[first[1:]])]


@functools.lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that they share what it remembers."""
    return WordTokenizer(vocabulary)


class Packer:
    """Places pieces of documents, each (doc_id, start, ids, doc_tokens), into sequences."""

    def __init__(self, first_sequence: int, length: int = LENGTH, slots: int = OPEN):
        self.sequence, self.length, self.slots = first_sequence, length, slots
        self.open: list[list[tuple]] = []
        self.room: list[int] = []

    def emit(self, pieces: list[tuple]) -> list[tuple]:
        self.sequence += 1
        ends = np.cumsum([len(piece[2]) for piece in pieces]).tolist()
        return [(*piece, self.sequence, end - len(piece[2])) for piece, end in zip(pieces, ends)]

    def add(self, doc_id, start: int, ids: np.ndarray, total: int) -> Iterator[tuple]:
        while len(ids) >= self.length:
            yield from self.emit([(doc_id, start, ids[:self.length], total)])
            start, ids = start + self.length, ids[self.length:]
        if not len(ids):
            return
        fits = [(room, i) for i, room in enumerate(self.room) if room >= len(ids)]
        if fits:
            at = min(fits)[1]
        elif len(self.open) < self.slots:
            at = len(self.open)
            self.open.append([])
            self.room.append(self.length)
        else:
            at = self.room.index(min(self.room))
            cut = self.room.pop(at)
            yield from self.emit(self.open.pop(at) + [(doc_id, start, ids[:cut], total)])
            yield from self.add(doc_id, start + cut, ids[cut:], total)
            return
        self.open[at].append((doc_id, start, ids, total))
        self.room[at] -= len(ids)
        if not self.room[at]:
            self.room.pop(at)
            yield from self.emit(self.open.pop(at))

    def merge(self) -> Iterator[tuple]:
        """Merge the open sequences, the fullest first; at most one stays open."""
        pieces = [piece for _, held in sorted(zip(self.room, self.open), key=lambda x: x[0]) for piece in held]
        self.open, self.room, self.slots = [], [], 1
        for piece in pieces:
            yield from self.add(*piece)


def _batch(rows: list[tuple], keep_ids: bool, closed: bool, kind: pa.DataType, group: int) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * 6
    ids = [x.astype("<u4") for x in columns[2]]
    sizes = [len(x) for x in ids]
    held = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                    pa.array(np.concatenate([*ids, np.zeros(0, np.uint32)]).view(np.int32))) \
        if keep_ids or not closed else pa.nulls(len(rows), pa.list_(pa.int32()))
    return pa.RecordBatch.from_arrays([
        pa.array(columns[0], kind), pa.array(columns[1], pa.int64()), pa.array(sizes, pa.int64()),
        pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64()), pa.array(columns[3], pa.int64()),
        pa.array(columns[4], pa.int64()), pa.array(columns[5], pa.int64()), held,
        pa.array([None if closed else group] * len(rows), pa.int64())],
        ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids", "merge"])


def pack(docs: DataFrame, tokenizer: str, keep_ids: bool = True, length: int = LENGTH) -> DataFrame:
    """Tokenize `docs` (doc_id, text) with the tokenizer file and pack all tokens.

    Each document ends with token 2; a null or empty text has that token alone. One row for each
    piece: doc_id, start (tokens of its document before it), length, ids_crc32, doc_tokens,
    sequence_id, offset (its place in the sequence) and, if wanted, the ids. Repeated rows are
    packed each. The tokenizer must be one that no word's tokens depend on the next word.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "offset long, ids array<int>, merge long")
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        packer, words, id_type = Packer(part << 33, length), _tokenizer(vocabulary.value), None
        for batch in text_slices(batches):
            id_type, rows = batch["doc_id"].type, []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.encode(Texts(batch["text"]))):
                ids = np.append(ids, np.uint32(END))
                rows += packer.add(doc_id, 0, ids, len(ids))
            yield _batch(rows, keep_ids, True, id_type, part)
        if id_type is not None:
            yield _batch(list(packer.merge()), keep_ids, True, id_type, part)
            yield _batch([row for held in packer.open for row in packer.emit(held)], True, False, id_type,
                         part // MERGED_PARTITIONS)

    def merge(table: pa.Table) -> pa.Table:
        group = table["merge"][0].as_py()
        packer, rows = Packer(1 << 62 | group << 33, length), []
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        for row in table.to_pylist():
            rows += packer.add(row["doc_id"], row["start"], np.array(row["ids"], np.uint32), row["doc_tokens"])
        rows += packer.merge()
        rows += [row for held in packer.open for row in packer.emit(held)]
        return pa.Table.from_batches([_batch(rows, keep_ids, True, table["doc_id"].type, group)])

    pieces = stored(docs.select("doc_id", "text").mapInArrow(place, schema), "pieces")
    return pieces.where("merge is null").union(
        pieces.where("merge is not null").groupBy("merge").applyInArrow(merge, schema)) \
        .drop("merge", *([] if keep_ids else ["ids"]))


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """All `documents` in sequences of 4096 tokens, without the ids themselves."""
    return pack(documents(spark, source), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                keep_ids=False)
