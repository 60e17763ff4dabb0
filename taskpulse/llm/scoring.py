"""Language-model scores of texts from a weighted backoff automaton of words.

An automaton's state is the recent history, an arc a word with its log-probability, and where a
state lacks an arc a failure arc leads to the state of the shorter history at a price. A text is
one walk from left to right. Histories have up to two words. The chance of a word after one is
its share there, blended with its chance after the shorter history; that one counts like a fixed
number of occurrences.

States and arcs follow from the counts of all words, pairs and triples, which grow with the
corpus, so no task holds them all. Documents are dealt into chunks; each chunk asks for the counts
of its distinct n-grams, a range of hashes at a time, gets them back in the order in which it
asked, and builds the part of the automaton that its texts can reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.llm.ngrams import Level, windows
from taskpulse.llm.text import Texts, documents, exchange_parts, held_out, mix, stored

ORDER = 3
BITS = 21  # for a word's number among those of a walk
WALKED = 1 << 20
# The occurrences for which the chance after the shorter history counts, by length of the history.
PRIOR = {1: 1000.0, 2: 5.0}
CHUNK_BYTES = 4 << 20
SEGMENT = 256
END = np.uint64(0x2545F4914F6CDD1D)


class Automaton:
    """States number the histories that n-grams continue; 0 is the empty one."""

    def __init__(self, levels: list[Level], bits: int):
        self.bits = bits
        self.histories = histories = [np.zeros(1, np.int64), *(level.contexts for level in levels[1:])]
        self.base = base = np.cumsum([0] + [len(x) for x in histories])
        self.fail, self.price = np.zeros(base[-1], np.int64), np.zeros(base[-1])
        keys, logs, targets = [], [], []

        for n, level in enumerate(levels):
            if n:
                own = slice(base[n], base[n + 1])
                self.fail[own], self.price[own] = self.state(level.contexts, n - 1), level.weights
            source = base[n] + (np.searchsorted(histories[n], level.codes >> bits) if n else 0)
            keys.append(source << bits | level.codes & (1 << bits) - 1)
            logs.append(level.logs)
            targets.append(self.state(level.codes, n + 1))
        self.keys, self.logs, self.targets = (np.concatenate(x) for x in (keys, logs, targets))
        order = np.argsort(self.keys)
        self.keys, self.logs, self.targets = self.keys[order], self.logs[order], self.targets[order]

    def state(self, codes: np.ndarray, length: int) -> np.ndarray:
        """The state of the longest known end of each history of up to `length` symbols."""
        out = np.zeros(len(codes), np.int64)
        for n, known in enumerate(self.histories[1:length + 1], 1):
            if len(known):
                own = codes & (1 << self.bits * n) - 1
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                out = np.where(known[at] == own, self.base[n] + at, out)
        return out

    def step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow one arc from each state, over failure arcs where needed: states and logs."""
        states, out, logs = states.copy(), np.zeros_like(states), np.zeros(len(states))
        left = np.arange(len(states))
        while len(left):
            wanted = states[left] << self.bits | symbols[left]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[at] == wanted
            out[left[found]] = self.targets[at[found]]
            logs[left[found]] += self.logs[at[found]]
            left = left[~found]
            logs[left] += self.price[states[left]]
            states[left] = self.fail[states[left]]
        return out, logs

    def walk(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 probability of each symbol of sequences that begin at `first`.

        Long sequences are walked in segments side by side, each from the state to which the
        symbols before it lead.
        """
        sizes = np.diff(first)
        pieces = -(-sizes // SEGMENT)
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.repeat(first[:-1], pieces) + number * SEGMENT
        length = np.minimum(np.repeat(first[1:], pieces) - start, SEGMENT)
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        before = windows(symbols, first, ORDER, self.bits)[start] >> self.bits
        out, states = np.zeros(len(symbols)), self.state(before, ORDER - 1)
        for t in range(length[0] if len(length) else 0):
            alive = np.searchsorted(-length, -t)
            states, out[start[:alive] + t] = self.step(states[:alive], symbols[start[:alive] + t])
        return out


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values in order, where one of each stands, and the place of every value among them.

    Unlike `np.unique` it doesn't look for the first of each, which takes a slower sort.
    """
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty_like(order)
    place[order] = np.cumsum(new) - 1
    return ordered[new], order[new], place


class Ngrams:
    """The words of some texts, each text's end a word too, and hashes of the n-grams that end there."""

    def __init__(self, column: pa.ChunkedArray):
        texts = Texts(column).lowered()
        first = texts.words[2]
        words = np.insert(texts.word_hashes, first[1:], END)
        self.first = first + np.arange(len(first))
        self.size = len(words)
        keys = [words]
        for length in range(2, ORDER + 1):
            keys.append(mix(words + mix(self.before(keys[-1], length))))
        self.asked, at, place = _distinct(np.concatenate(keys))
        self.single, self.place = at < self.size, place.reshape(ORDER, -1)

    def before(self, values: np.ndarray, start: int) -> np.ndarray:
        """The value of the word before each one, `start` at the beginning of a text."""
        out = np.empty_like(values)
        out[1:] = values[:-1]
        out[self.first[:-1]] = start
        return out

    def cuts(self, parts: int) -> np.ndarray:
        """Where each range of hashes begins among the n-grams asked for, and the end of the last."""
        part = (self.asked >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        return np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))


def _ask(table: pa.Table, parts: int) -> pa.Table:
    """The n-grams of a chunk, packed by range: hashes, and twice the learned occurrences, plus one
    for single words."""
    ngrams = Ngrams(table["text"])
    learned = np.repeat(table["learn"].to_numpy(), np.diff(ngrams.first))
    seen = np.bincount(ngrams.place.ravel(), np.tile(learned, ORDER), len(ngrams.asked)).astype(np.int64) * 2 + ngrams.single
    cut = ngrams.cuts(parts)
    held = np.flatnonzero(np.diff(cut))
    packed = [pa.array([x[cut[i]:cut[i + 1]].tobytes() for i in held], pa.binary()) for x in (ngrams.asked, seen)]
    return pa.table({"chunk": pa.array([table["chunk"][0].as_py()] * len(held), pa.int64()), "part": held,
                     "ngrams": packed[0], "seen": packed[1]})


def _answer(table: pa.Table) -> pa.Table:
    """Add up the occurrences of each n-gram of a range. Rows with a chunk hold its answer; the one
    without has the tokens and distinct words learned."""
    ngrams, seen = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in
                    (("ngrams", np.uint64), ("seen", np.int64)))
    distinct, at, place = _distinct(ngrams)
    total = np.bincount(place, seen >> 1, len(distinct)).astype(np.int64)
    words = total[(seen[at] & 1) > 0]
    cut = np.cumsum([0] + [len(x) // 8 for x in table["ngrams"].to_pylist()])
    answers, none = total[place], [None] * len(table)
    return pa.table({
        "chunk": pa.array([*table["chunk"].to_pylist(), None], pa.int64()),
        "part": pa.array([*table["part"].to_pylist(), None], pa.int64()),
        "counts": pa.array([*(answers[i:j].tobytes() for i, j in zip(cut, cut[1:])), None], pa.binary()),
        "tokens": pa.array([*none, int(words.sum())], pa.int64()),
        "words": pa.array([*none, int((words > 0).sum())], pa.int64())})


def _walked(ngrams: Ngrams, counts: np.ndarray, single: np.ndarray, ends: int) -> np.ndarray:
    """log10 probability of each word after those before it. `counts` has the learned occurrences of
    the n-grams asked for, `single` the chance of each word without a history."""
    seen = counts[ngrams.place]
    after = [ngrams.before(x, ends) for x in seen[:-1]]  # occurrences of each history
    chances = [single]
    for length, (own, history) in enumerate(zip(seen[1:], after), 1):
        chances.append((own + PRIOR[length] * chances[-1]) / (history + PRIOR[length]))
    out = np.empty(ngrams.size)
    for start in range(0, ngrams.size, WALKED):
        # The words before lead the walk into the state from which it goes on.
        begin, end = max(0, start - 2 * (ORDER - 1)), min(ngrams.size, start + WALKED)
        symbols = _distinct(ngrams.place[0, begin:end])[2] + 1
        first = np.unique(np.clip(ngrams.first, begin, end)) - begin
        levels = []
        for length in range(1, ORDER + 1):
            codes, chance = windows(symbols, first, length, BITS), chances[length - 1][begin:end]
            contexts, weights = np.zeros(1, np.int64), np.zeros(1)
            if length > 1:
                whole = np.arange(len(codes)) >= (ORDER - 1 if begin else 0)
                history = after[length - 2][begin:end]
                known = whole & (history > 0)
                contexts, at, _ = _distinct(codes[known] >> BITS)
                weights = np.log10(PRIOR[length - 1] / (history[known][at] + PRIOR[length - 1]))
                known = whole & (seen[length - 1, begin:end] > 0)
                codes, chance = codes[known], chance[known]
            codes, at, _ = _distinct(codes)
            levels.append(Level(codes, np.log10(chance[at]), contexts, weights))
        out[start:end] = Automaton(levels, BITS).walk(symbols, first)[start - begin:]
    return out


def score_texts(docs: DataFrame) -> DataFrame:
    """Score each row of `docs` (doc_id, text, learn) by a model of the texts marked to learn.

    Words are what white space parts, with A-Z in lower case; after them comes one end, a token
    too. Returns doc_id, n_tokens, n_known (tokens seen in learning), train_tokens, base_score (log10
    under add-one counts of single tokens) and score (log10 under the model). A null or empty text
    is an end alone. Without texts to learn from, all words are equally likely.
    """
    parts = exchange_parts(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("learn", F.lit(False)).alias("learn"))
    size, ends = docs.agg(F.sum(F.octet_length("text")), F.sum(F.col("learn").cast("long"))).first()
    chunks, ends = 1 + (size or 0) // CHUNK_BYTES, ends or 0
    dealt = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))
    told = stored(
        dealt.select("chunk", "text", "learn").groupBy("chunk").applyInArrow(
            lambda table: _ask(table, parts), "chunk long, part long, ngrams binary, seen binary")
        .groupBy("part").applyInArrow(_answer, "chunk long, part long, counts binary, tokens long, words long"), "counts")
    n, v = (x or 0 for x in told.where("chunk is null").agg(F.sum("tokens"), F.sum("words")).first())

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        ngrams = Ngrams(texts["text"])
        counts = np.frombuffer(b"".join(answers.sort_by("part")["counts"].to_pylist()), np.int64)
        seen = counts[ngrams.place[0]]
        single, begin = (seen + 1) / (n + v + 1), ngrams.first
        return pa.table({"doc_id": texts["doc_id"], "n_tokens": np.diff(begin),
                         "n_known": np.add.reduceat((seen > 0).astype(np.int64), begin[:-1]),
                         "train_tokens": np.full(len(texts), n),
                         "base_score": np.add.reduceat(np.log10(single), begin[:-1]),
                         "score": np.add.reduceat(_walked(ngrams, counts, single, ends), begin[:-1])})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.select("chunk", "doc_id", "text").groupBy("chunk").cogroup(
        told.where("chunk is not null").select("chunk", "part", "counts").groupBy("chunk")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """Scores of all `documents` by a model of those that aren't held out."""
    held = held_out(F.col("doc_id"), 7)
    return score_texts(documents(spark, source).select("doc_id", "text", (~held).alias("learn"))).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
