"""Vectorised views of Arrow text columns: words, lines, byte n-grams and 64-bit hashes.

Python workers get texts in Arrow batches. These helpers work on the UTF-8 bytes of a whole
batch at once, so that no operator handles words one by one. `text_slices` bounds the bytes
handled together; only a single text larger than the limit goes beyond it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.session import output_path

SLICE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15 | 1

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a one-to-one mapping."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


@functools.lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Texts:
    """The UTF-8 bytes of some texts (null: empty), with the offset where each begins."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        self.n = len(column)
        if self.n:
            span = np.frombuffer(offsets, np.int64, self.n + 1, column.offset * 8)
        else:
            span = np.zeros(1, np.int64)
        size = int(span[-1] - span[0])
        self.offsets = span - span[0]
        self.data = np.frombuffer(data, np.uint8, size, int(span[0])) if size else np.zeros(0, np.uint8)

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        out = object.__new__(Texts)
        out.n, out.offsets, out.data = self.n, self.offsets, _LOWER[self.data]
        return out

    @functools.cached_property
    def _sums(self) -> np.ndarray:
        values = _BYTE_VALUE[self.data]
        values *= _powers(_room(len(self.data)), _BASE)[:len(values)]
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal bytes have equal hashes wherever they stand."""
        inverse = _powers(_room(len(self.data)), pow(_BASE, -1, 1 << 64))
        found = self._sums[end] - self._sums[start]
        found *= inverse[start]
        return mix(found)

    def spans(self, inside: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each longest run of marked bytes within one text, parted before the
        places `cuts`."""
        before = np.empty_like(inside)
        before[1:] = inside[:-1]
        before[:1] = False
        begins = self.offsets[:-1]
        before[begins[begins < len(inside)]] = False
        if cuts is not None:
            before[cuts] = False
        start = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        after[:-1] = inside[1:]
        after[-1:] = False
        ends = self.offsets[1:]
        after[ends[ends > 0] - 1] = False
        if cuts is not None:
            after[cuts - 1] = False
        return start, np.flatnonzero(inside & ~after) + 1

    @functools.cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each run without ASCII white space; first word of each text
        (one more at the end: the number of words)."""
        start, end = self.spans(~_IS_SPACE[self.data])
        return start, end, np.searchsorted(start, self.offsets)

    @functools.cached_property
    def word_hashes(self) -> np.ndarray:
        return self.span_hash(*self.words[:2])


def _room(size: int) -> int:
    return max(SLICE_BYTES, 1 << max(0, int(size).bit_length())) + 1


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece have about `limit` bytes at most."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False),
                          dtype=np.int64)
        start = 0
        while start < len(batch):
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def group_of(first: np.ndarray) -> np.ndarray:
    """For items laid out group after group: the group of each item, from group starts."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document belongs to the part kept from learning (remainder 2 of its id's
    CRC-32); a null id counts as the text of an empty id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == 2


def documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared folder and read it back, so that a lost executor costs
    only the reading of files."""
    path = output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exchange_parts(spark: SparkSession) -> int:
    """Number of hash ranges that tables of packed hashes are dealt into: a few for each
    shuffle partition, so that ranges shrink as the session is sized for more data."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
