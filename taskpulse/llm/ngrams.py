"""Modified Kneser-Ney models over small alphabets, counted by Spark.

An n-gram is the number its symbols form, the newest in the lowest bits. An alphabet of 2^b
symbols has at most 2^(b n) n-grams however large the corpus is, which bounds what reaches the
driver and what is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.text import mix, text_slices


def windows(symbols: np.ndarray, first: np.ndarray, order: int, bits: int) -> np.ndarray:
    """The n-gram ending at each symbol. Before each sequence stand zeros; `first` has where the
    sequences begin, and the end of the last."""
    place = np.arange(len(symbols)) - np.repeat(first[:-1], np.diff(first))
    out = symbols.astype(np.int64)
    for back in range(1, order):
        out[back:] += np.where(place[back:] >= back, symbols[:len(symbols) - back], 0).astype(np.int64) << bits * back
    return out


def count_ngrams(docs: DataFrame, codes: Callable[[pa.RecordBatch], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of `docs` in order, with their numbers; `codes` gives those of a batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, total = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in text_slices(batches):
            new, seen = np.unique(codes(batch), return_counts=True)
            both, place = np.unique(np.concatenate([code, new]), return_inverse=True)
            code, total = both, np.bincount(place, np.concatenate([total, seen]), len(both)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(total)], ["code", "n"])

    found = docs.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    code, n = found["code"].to_numpy(), found["n"].to_numpy()
    order = np.argsort(code)
    return code[order], n[order]


def distinct(codes: np.ndarray, low: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, and the place of each code among them.

    Does the same as `np.unique` without sorting: codes of few kinds are numbered by small tables,
    first their upper bits, then the `low` lowest ones after each of these.
    """
    upper = codes >> low
    seen = np.zeros(int(upper.max(initial=0)) + 1, bool)
    seen[upper] = True
    heads = np.flatnonzero(seen)
    inner = (np.cumsum(seen) - 1)[upper] << low | codes & (1 << low) - 1
    seen = np.zeros(len(heads) << low, bool)
    seen[inner] = True
    once = np.flatnonzero(seen)
    return heads[once >> low] << low | once & (1 << low) - 1, (np.cumsum(seen) - 1)[inner]


@dataclass
class Level:
    """N-grams of one length in order with their log10 probabilities, and their contexts in
    order with the log10 weight of backing off to the next shorter one."""

    codes: np.ndarray
    logs: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


def kneser_ney(codes: np.ndarray, counts: np.ndarray, order: int, bits: int) -> list[Level]:
    """Levels of length 1 to `order`. Each level's discounts come from how many of its n-grams
    were seen once to four times; shorter n-grams count by the symbols seen before them."""
    by_length = [(codes, counts)]
    for length in range(order - 1, 0, -1):
        by_length.append(np.unique(by_length[-1][0] & (1 << bits * length) - 1, return_counts=True))
    levels: list[Level] = []
    for length, (code, count) in enumerate(reversed(by_length), 1):
        often = [max(1, int((count == i).sum())) for i in range(1, 5)]
        share = often[0] / (often[0] + 2 * often[1])
        cut = np.array([0.0] + [min(i - 0.05, max(0.05, i - (i + 1) * share * often[i] / often[i - 1])) for i in (1, 2, 3)])
        taken = cut[np.minimum(count, 3)]
        context, place = np.unique(code >> bits, return_inverse=True)
        total = np.bincount(place, count, len(context))
        weight = np.bincount(place, taken, len(context)) / np.maximum(total, 1)
        if length == 1:
            # Every symbol has a share, also one never seen.
            seen = np.zeros(1 << bits)
            seen[code] = count - taken
            code = np.arange(1 << bits)
            chance = (seen + (taken.sum() if len(taken) else 1) / len(code)) / max(1, count.sum())
        else:
            shorter = levels[-1]
            at = np.searchsorted(shorter.codes, code & (1 << bits * (length - 1)) - 1)
            chance = (count - taken) / total[place] + weight[place] * 10 ** shorter.logs[at]
        levels.append(Level(code, np.log10(chance), context, np.log10(np.maximum(weight, 1e-30))))
    return levels


class HashedModel:
    """Levels kept as sorted arrays of hashes."""

    def __init__(self, levels: list[Level], bits: int):
        self.bits, self.tables = bits, []
        for level in levels:
            self.tables.append([self._sorted(level.codes, level.logs), self._sorted(level.contexts, level.weights)])

    @staticmethod
    def _sorted(codes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = mix(codes)
        order = np.argsort(keys)
        return keys[order], values[order].astype(np.float32)

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, values = table
        if not len(keys):
            return np.zeros(len(codes), bool), np.zeros(len(codes), np.float32)
        wanted = mix(codes)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return keys[at] == wanted, values[at]

    def logs(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of the last symbol of each n-gram after the others."""
        once, place = distinct(codes, self.bits)
        return self._searched(once)[place]

    def _searched(self, codes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(codes), np.float32)
        left = np.arange(len(codes))
        for length in range(len(self.tables), 0, -1):
            own = codes[left] & (1 << self.bits * length) - 1
            found, value = self._find(self.tables[length - 1][0], own)
            out[left[found]] += value[found]
            left, own = left[~found], own[~found]
            if not len(left):
                break
            found, value = self._find(self.tables[length - 1][1], own >> self.bits)
            out[left[found]] += value[found]
        return out
