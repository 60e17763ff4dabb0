"""Stretches of words that repeat with a period, found in whole texts.

A run is a stretch with a smallest period that no neighbouring word extends. Every run holds a
Lyndon word as long as its period: one smaller than all that follow in it, in one of the two orders
of the words. So the longest Lyndon words at each place name all candidates, two for each word,
and each is extended in both directions as far as it repeats. How far two places agree is told by
the lowest common ancestor of two leaves of a suffix tree: that of the words to the right, that of
the reversed words to the left.

Only words in stretches that occur twice can lie in a run, so trees are built for these alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.text import Texts, group_of, mix, text_slices

RUN = "struct<start: long, length: long, period: long>"


class SuffixTree:
    """Ukkonen's suffix tree of whole numbers below `size`, of which the last occurs once."""

    def __init__(self, words: np.ndarray, size: int):
        words = words.tolist()
        self.n = len(words)
        begin, end, link, child = [0], [0], [0], {}
        self.leaves: list[int] = []
        node = edge = length = left = 0
        for i, word in enumerate(words):
            left, inner = left + 1, 0
            while left:
                if not length:
                    edge = i
                key = node * size + words[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(begin)
                    self.leaves.append(len(begin))
                    begin.append(i)
                    end.append(self.n)
                    link.append(0)
                    if inner:
                        link[inner] = node
                        inner = 0
                else:
                    reach = end[below] - begin[below]
                    if length >= reach:
                        edge, length, node = edge + reach, length - reach, below
                        continue
                    middle = begin[below] + length
                    if words[middle] == word:
                        if inner:
                            link[inner] = node
                        length += 1
                        break
                    split = child[key] = len(begin)
                    child[split * size + words[middle]] = below
                    child[split * size + word] = split + 1
                    self.leaves.append(split + 1)
                    begin += begin[below], i
                    end += middle, self.n
                    link += 0, 0
                    begin[below] = middle
                    if inner:
                        link[inner] = split
                    inner = split
                left -= 1
                if node:
                    node = link[node]
                elif length:
                    length, edge = length - 1, i - left + 1
        self._tour(np.fromiter(child, np.int64, len(child)), np.fromiter(child.values(), np.int64, len(child)),
                   np.array(end) - np.array(begin), size)

    def _tour(self, keys: np.ndarray, below: np.ndarray, reach: np.ndarray, size: int) -> None:
        """Walk around the tree. Between two leaves that follow each other the tour turns at their lowest
        common ancestor, so those depths are all that a query has to search."""
        order = np.argsort(keys)
        kids, parents = below[order].tolist(), keys[order] // size
        first = np.searchsorted(parents, np.arange(len(reach) + 1)).tolist()
        reach, leaves, turns, turn = reach.tolist(), [], [], 0
        stack = [(0, 0, 0)]
        while stack:
            node, above, turned = stack.pop()
            turn = min(turn, turned)
            depth = above + reach[node]
            own = kids[first[node]:first[node + 1]]
            if own:
                stack += [(kid, depth, depth) for kid in own[:0:-1]]
                stack.append((own[0], depth, self.n))
            else:
                leaves.append(node)
                turns.append(turn)
                turn = self.n
        place = np.zeros(len(reach), np.int64)
        place[leaves] = np.arange(len(leaves))
        #: Rank of each suffix among all.
        self.rank = place[self.leaves]
        self.lowest = [np.array(turns, np.int32)]
        while 2 << len(self.lowest) - 1 <= self.n:
            last, half = self.lowest[-1], 1 << len(self.lowest) - 1
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words agree from places `a` and from other places `b` on."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.zeros(len(a), np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << k)])
        return out


def next_smaller(rank: list[int]) -> np.ndarray:
    """For each place the next one with a smaller rank, or the end."""
    out, open_ = [len(rank)] * len(rank), []
    for i, own in enumerate(rank):
        while open_ and rank[open_[-1]] > own:
            out[open_.pop()] = i
        open_.append(i)
    return np.array(out, np.int64)


def runs_of(words: np.ndarray, shortest: int) -> np.ndarray:
    """All runs of at least `shortest` words and two periods, as rows (start, length, period)."""
    values, words = np.unique(words, return_inverse=True)
    n, size = len(words), len(values) + 1
    forward = SuffixTree(np.append(words + 1, 0), size)
    rank = forward.rank[:-1]
    here, there = np.tile(np.arange(n), 2), np.concatenate([next_smaller(x.tolist()) for x in (rank, -rank)])
    here, there = here[there < n], there[there < n]
    right = forward.common(here, there)
    del forward
    back = SuffixTree(np.append(words[::-1] + 1, 0), size)
    # What stands before place i of the words follows from place n - i on in the reversed ones.
    start = here - back.common(n - here, n - there)
    found = np.stack([start, there + right - start, there - here], 1)
    return np.unique(found[found[:, 1] >= np.maximum(shortest, 2 * found[:, 2])], axis=0)


def _stretches(words: np.ndarray, group: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of words that lie in `size` words which occur again in their group, and the groups that
    they form: stretches without a gap."""
    at = np.arange(len(words))
    while len(at) >= size:
        code = group[at].astype(np.uint64)
        for back in range(size):
            code = mix(code[:len(at) - size + 1] + words[at[back:len(at) - size + 1 + back]])
        whole = (at[size - 1:] - at[:len(code)] == size - 1) & (group[at[size - 1:]] == group[at[:len(code)]])
        _, same, times = np.unique(code, return_inverse=True, return_counts=True)
        again = np.flatnonzero(whole & (times[same] > 1))
        inside = np.zeros(len(at) + 1, np.int64)
        np.add.at(inside, again, 1)
        np.add.at(inside, again + size, -1)
        kept = at[np.cumsum(inside[:-1]) > 0]
        gaps = np.diff(kept, prepend=-1) != 1
        gaps[1:] |= group[kept[1:]] != group[kept[:-1]]
        group = group.copy()
        group[kept] = np.cumsum(gaps)
        if len(kept) == len(at):
            return at, group[at]
        at = kept
    return at[:0], group[:0]


def text_runs(texts: Texts, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of some texts as rows (first word in all texts, length, period), and which words repeat
    what came a period before in their run."""
    words, group = texts.word_hashes, group_of(texts.words[2])
    repeated = np.zeros(len(words) + 1, np.int64)
    at, stretch = _stretches(words, group, -(-shortest // 2))
    if not len(at):
        return np.zeros((0, 3), np.int64), repeated[:-1] > 0
    # One tree for all stretches, each followed by a word of its own that no run can contain.
    ends = np.flatnonzero(np.diff(stretch, append=-1)) + 1
    _, plain = np.unique(words[at], return_inverse=True)
    joined = np.insert(plain, ends, len(at) + np.arange(len(ends)))
    runs = runs_of(joined, shortest)
    runs[:, 0] = np.insert(at, ends, 0)[runs[:, 0]]
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))], np.cumsum(repeated[:-1]) > 0


def _joined(texts: Texts, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between."""
    start, end, first = texts.words
    start, end, owner = start[kept], end[kept], group_of(first)[kept]
    more = np.diff(owner, append=-1) == 0
    edge = np.zeros(len(texts.data) + 2, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, end + more, -1)
    inside = np.cumsum(edge[:-2]) > 0
    data = texts.data.copy()
    data[end[more]] = 32
    offsets = np.concatenate([[0], np.cumsum(inside)])[texts.offsets]
    return pa.LargeStringArray.from_buffers(texts.n, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside])) \
        .cast(pa.string())


def find_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Find periodic runs of words in `docs` (doc_id, text) and drop their repetitions.

    A run has at least `shortest` words and two periods. Words are parted by ASCII white space.
    Returns a row for each row of `docs`: doc_id, runs (start, length and period in words, ordered by start,
    then period) and collapsed: the words that don't repeat what came a period before in a run,
    joined by one space. A null or empty text has no runs and an empty `collapsed`.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = Texts(batch["text"])
            runs, repeated = text_runs(texts, shortest)
            first = texts.words[2]
            owner = np.searchsorted(first, runs[:, 0], "right") - 1
            columns = [runs[:, 0] - first[owner], runs[:, 1], runs[:, 2]]
            found = pa.StructArray.from_arrays([pa.array(x) for x in columns], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(texts.n + 1)), pa.int32()), found),
                _joined(texts, ~repeated)], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, runs array<{RUN}>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """The number of runs in each text, its longest one and digests of all of them and of the text
    without repetitions."""
    longest = F.array_max(F.transform("runs", lambda x: F.struct(
        x["length"], (-x["start"]).alias("start"), (-x["period"]).alias("period"))))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", *(x[c].cast("string") for c in (
        "start", "length", "period"))), F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return find_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.period")).alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
