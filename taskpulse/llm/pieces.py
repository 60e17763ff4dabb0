"""Subword encoding with seeded merge dropout, and lossless decoding.

A SentencePiece BPE vocabulary joins neighbouring pieces, best merge first, from an agenda. Here
each candidate is skipped with a given chance, decided anew for every occurrence of a word by a hash
of the seed, the text, the place in it and the candidate, so that a rerun gives the same ids. What
is remembered is how a word splits after given skips, never which skips an occurrence gets.
Without dropout the ids are those of the SentencePiece library.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from taskpulse.llm.text import Texts, documents, mix, text_slices

SPACE = "▁"
CACHED = 500_000
LONG = 64  # bytes from which a unit is split for each occurrence, as its skips hardly recur


class PieceVocabulary:
    """Pieces of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(pieces)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.order = {pieces[i]: -model.get_score(i) for i in plain}
        # Which ASCII characters stand side by side in some piece; others never join.
        self.joined = np.zeros((128, 128), bool)
        for piece in self.ids:
            spelled = piece.replace(SPACE, " ")
            for a, b in zip(spelled, spelled[1:]):
                if a.isascii() and b.isascii():
                    self.joined[ord(a), ord(b)] = True
        self.bytes = [model.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        spelled = [b""] * len(pieces)
        for i in plain:
            spelled[i] = pieces[i].replace(SPACE, " ").encode()
        for i, piece in enumerate(self.bytes):
            spelled[piece] = bytes([i])
        self.sizes = np.array([len(x) for x in spelled])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)

    def encode_unit(self, text: str, skipped: Iterable[int] = ()) -> tuple[list[int], int]:
        """Ids of a text that is split on its own, and how many merges were candidates. `skipped`
        has the numbers of those to leave out, in order."""
        # A real U+2581 must not turn into a space, so it gets a mark that no piece has.
        parts = list(text.replace(" ", SPACE))
        if SPACE in text:
            parts = ["\0" + SPACE if own == SPACE else part for part, own in zip(parts, text)]
        find, end = self.order.get, len(parts)
        skips, step = iter(skipped), -1
        skip = next(skips, -1)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(rank, i, joined) for i, joined in enumerate(map(add, parts, parts[1:])) if (rank := find(joined)) is not None]
        heapify(agenda)
        while agenda:
            _, i, joined = heappop(agenda)
            j = after[i]
            if j >= end or not parts[i] or parts[i] + parts[j] != joined:
                continue
            step += 1
            if step == skip:
                skip = next(skips, -1)
                continue
            parts[i], parts[j] = joined, ""
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := find(new := joined + parts[k])) is not None:
                    heappush(agenda, (rank, i, new))
            k = before[i]
            if k >= 0 and (rank := find(new := parts[k] + joined)) is not None:
                heappush(agenda, (rank, k, new))
        out = []
        for part in parts:
            if part:
                found = self.ids.get(part)
                out += [found] if found is not None else [self.bytes[b] for b in part.lstrip("\0").encode() or b"\0"]
        return out, step + 1

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids stand for, one after another."""
        size = self.sizes[ids]
        ends = np.cumsum(size)
        return self.spelled[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - (ends - size), size)]


class PieceEncoder:
    """Encodes batches of texts. Each distinct unit is split once for each series of skips it meets."""

    def __init__(self, vocabulary: PieceVocabulary, dropout: float, seed: int):
        self.vocabulary, self.dropout, self.seed = vocabulary, dropout, seed
        self.known: dict[int, tuple[np.ndarray, int]] = {}

    def _gaps(self, draws: np.ndarray, turn: np.ndarray | int) -> np.ndarray:
        """How many candidates are taken before the next skip, if each is skipped with the same chance."""
        chance = ((mix(draws + mix(np.atleast_1d(turn))) >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)
        if self.dropout >= 1:
            return np.zeros(len(chance), np.int64)
        return np.minimum(np.log(chance) / np.log1p(-self.dropout), 1 << 40).astype(np.int64)

    def _split(self, raw: bytes, start: np.ndarray, end: np.ndarray, units: np.ndarray,
               draws: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Some series of ids, and which of them each occurrence of a unit gets.

        All occurrences begin with the split without skips. Those whose next skip lies among its
        candidates go on to the split with that skip, and so on.
        """
        each: list[np.ndarray] = []
        where, after = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        left, skipped = np.arange(len(start)), []
        if self.dropout:
            long = end - start >= LONG
            for i in np.flatnonzero(long).tolist():
                # Each merge makes two candidates at most, so there are fewer than three for each byte.
                skips = np.cumsum(self._gaps(draws[i:i + 1], np.arange(3 * (end[i] - start[i]))) + 1) - 1
                where[i] = len(each)
                each.append(np.array(self.vocabulary.encode_unit(raw[start[i]:end[i]].decode(), skips.tolist())[0], np.int32))
            left = left[~long]
        units = units.copy()
        while len(left):
            keys, at, turn = np.unique(units[left], return_index=True, return_inverse=True)
            if len(self.known) + len(keys) > CACHED:
                self.known = {}
            steps = np.zeros(len(keys), np.int64)
            where[left] = len(each) + turn
            for k, (key, i) in enumerate(zip(keys.tolist(), left[at].tolist())):
                if key not in self.known:
                    ids, n = self.vocabulary.encode_unit(raw[start[i]:end[i]].decode(), [x[i] for x in skipped])
                    self.known[key] = np.array(ids, np.int32), n
                ids, steps[k] = self.known[key]
                each.append(ids)
            if not self.dropout:
                break
            skip = after[left] + self._gaps(draws[left], len(skipped))
            more = skip < steps[turn]
            left, skip = left[more], skip[more]
            after[left] = skip + 1
            units[left] = mix(units[left] + mix(skip + 1))
            skipped.append(after - 1)
        return each, where

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Ids of each text, led by a space as in the library; an empty text has none."""
        texts = Texts(pa.array([" " + x if x else "" for x in column.to_pylist()], pa.large_string()))
        data = texts.data
        cut = np.zeros(len(data) + 1, bool)
        left, right = data[:-1], data[1:]
        cut[1:-1] = (left < 128) & (right < 128) & ~self.vocabulary.joined[left & 127, right & 127]
        cut[texts.offsets] = True
        edges = np.flatnonzero(cut)
        start, end = edges[:-1], edges[1:]
        first = np.searchsorted(start, texts.offsets)
        own = texts.span_hash(texts.offsets[:-1], texts.offsets[1:])
        place = np.arange(len(start)) - np.repeat(first[:-1], np.diff(first))
        draws = mix(mix(np.repeat(own, np.diff(first)) + np.uint64(self.seed)) + place.astype(np.uint64))
        each, where = self._split(data.tobytes(), start, end, texts.span_hash(start, end), draws)
        size = np.array([len(x) for x in each], np.int64)
        flat = np.concatenate([*each, np.zeros(0, np.int32)])
        begin, sizes = (np.cumsum(size) - size)[where], size[where]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = flat[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], sizes)]
        return [ids[i:j] for i, j in zip(ends[first[:-1]], ends[first[1:]])]


def encode(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """(doc_id, ids array<int>) for each row of `docs` (doc_id, text), by the model file.

    A null or empty text has no ids. Equal texts get equal ids.
    """
    known = docs.sparkSession.sparkContext.broadcast(PieceVocabulary(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(known.value, dropout, seed)
        for batch in text_slices(batches):
            ids = encoder.encode(batch["text"])
            ends = np.cumsum([0] + [len(x) for x in ids])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """`encoded` (with a column ids) with the text that each row's ids stand for."""
    known = encoded.sparkSession.sparkContext.broadcast(PieceVocabulary(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [known.value.decode(ids.values.to_numpy())[1:].tobytes().decode() if ids.is_valid else ""
                     for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("text", StringType())]))


def document_pieces(spark: SparkSession, source: str) -> DataFrame:
    """All `documents` encoded with dropout and decoded again: ids, their number, and the
    SHA-256 of the decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode(encode(documents(spark, source), model), model).select(
        "doc_id", F.size("ids").alias("n_pieces"), "ids", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
