"""Quality rules for texts: counts of words, symbols and repetitions, and perplexity bands.

A Kneser-Ney model of characters for each language tells how usual a text's spelling is. Texts of
one language have similar perplexities; each language has an upper and a lower bound, from the
quartiles of all its texts, beyond which a text is rejected: above lies noise, below lies endless
repetition. A model must not learn noise as usual. So a first one, of all texts that pass the
other rules, only finds the middle half of a language, from which the second one learns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.llm.ngrams import HashedModel, count_ngrams, kneser_ney, windows
from taskpulse.llm.text import Texts, documents, group_of, mix, stored, text_slices

ORDER, BITS = 4, 6
BAND = 6.0
LEAST_WORDS = 50
LEAST_WIDTH = 0.005

# Symbols for the model: 0 stands before a text, 1 to 26 are letters in either case, 27 digits,
# 28 white space, 29 to 31 other ASCII; bytes of other letters fall into 32 classes.
_SYMBOL = np.full(256, 31, np.int64)
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[48:58] = 27
_SYMBOL[[9, 10, 11, 12, 13, 32]] = 28
_SYMBOL[[ord(c) for c in ".,;:!?"]] = 29
_SYMBOL[[ord(c) for c in "'\"()-"]] = 30
_SYMBOL[128:] = 32 + np.arange(128) % 32
_SIGNS = np.zeros(256, bool)
_SIGNS[list(b"#*$%&|<>")] = True


def _ngrams(texts: Texts) -> np.ndarray:
    return windows(_SYMBOL[texts.data], texts.offsets, ORDER, BITS)


def _sums(texts: Texts, values: np.ndarray) -> np.ndarray:
    """Sum of the values of each text's bytes."""
    total = np.concatenate([[0], np.cumsum(values, dtype=float if values.dtype.kind == "f" else np.int64)])
    return total[texts.offsets[1:]] - total[texts.offsets[:-1]]


def measures(texts: Texts) -> dict[str, np.ndarray]:
    """For each text: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    start, end, first = texts.words
    text, words = group_of(first), texts.word_hashes
    inside = np.zeros(len(texts.data) + 1, np.int64)
    inside[start], inside[-1] = 1, 0
    np.subtract.at(inside, end, 1)
    in_word = np.cumsum(inside[:-1]) > 0
    in_word[start] = True

    lines_from, lines_to = texts.spans(texts.data != 10)
    held = np.concatenate([[0], np.cumsum(in_word)])
    filled = held[lines_to] > held[lines_from]
    lines_from, lines_to = lines_from[filled], lines_to[filled]
    line_text = np.searchsorted(texts.offsets, lines_from, "right") - 1
    once = np.unique(texts.span_hash(lines_from, lines_to) ^ mix(line_text), return_index=True)[1]

    n = max(0, len(words) - 2)
    whole = text[:n] == text[2:]
    triple = mix(words[:n] + mix(words[1:n + 1] + mix(words[2:]))) ^ mix(text[:n])
    _, place, seen = np.unique(triple[whole], return_inverse=True, return_counts=True)
    at = np.flatnonzero(whole)[seen[place] > 1]
    repeated = np.zeros(len(words), bool)
    for i in range(3):
        repeated[at + i] = True
    count = lambda x: np.bincount(x, minlength=texts.n)
    return {"n_words": np.diff(first), "word_chars": _sums(texts, in_word & ((texts.data & 0xC0) != 0x80)),
            "n_symbols": _sums(texts, _SIGNS[texts.data]), "n_dup_lines": count(line_text) - count(line_text[once]),
            "n_repeat_words": count(text[repeated])}


def _failed(n_words: np.ndarray | Column, n_repeat_words: np.ndarray | Column) -> np.ndarray | Column:
    return (n_words < LEAST_WORDS) | (n_repeat_words * 100 > n_words * 50)


def _language(batch: pa.RecordBatch, languages: list[str]) -> np.ndarray:
    """The place of each text's language among `languages`."""
    return pc.index_in(pc.fill_null(batch["lang"], ""), pa.array(languages, batch["lang"].type)).to_numpy(
        zero_copy_only=False).astype(np.int64)


def _surprise(texts: Texts, language: np.ndarray, models: list[HashedModel]) -> np.ndarray:
    """log10 perplexity of a character of each text under the model of its language."""
    codes, size = _ngrams(texts), np.diff(texts.offsets)
    own, logs = np.repeat(language, size), np.zeros(len(codes))
    for i in np.unique(language):
        logs[own == i] = models[i].logs(codes[own == i])
    return -_sums(texts, logs) / np.maximum(size, 1)


def _learned(docs: DataFrame, languages: list[str],
             chosen: Callable[[Texts, np.ndarray], np.ndarray]) -> list[HashedModel]:
    """A model for each language, of those texts that pass the base rules and are `chosen`."""

    def codes(batch: pa.RecordBatch) -> np.ndarray:
        texts, language = Texts(batch["text"]), _language(batch, languages)
        found, size = measures(texts), np.diff(texts.offsets)
        good = ~_failed(found["n_words"], found["n_repeat_words"]) & chosen(texts, language)
        return (_ngrams(texts) + (np.repeat(language, size) << ORDER * BITS))[np.repeat(good, size)]

    code, count = count_ngrams(docs.select("text", "lang"), codes)
    cut = np.searchsorted(code >> ORDER * BITS, np.arange(len(languages) + 1))
    code &= (1 << ORDER * BITS) - 1
    return [HashedModel(kneser_ney(code[i:j], count[i:j], ORDER, BITS), BITS) for i, j in zip(cut, cut[1:])]


def _quartiles(found: DataFrame) -> DataFrame:
    return found.where(~_failed(F.col("n_words"), F.col("n_repeat_words"))).groupBy("lang").agg(
        F.percentile_approx("surprise", [0.25, 0.75], 10_000).alias("quartiles"))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the measures and `surprise` (log10 perplexity of a character) of each text.

    A null or empty text has no words and no surprise. A null lang becomes an empty one.
    """
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    languages = sorted(row["lang"] for row in docs.select("lang").distinct().collect())
    share = docs.sparkSession.sparkContext.broadcast
    first = share(_learned(docs, languages, lambda texts, language: np.ones(texts.n, bool)))
    middle = {row["lang"]: row["quartiles"] for row in _quartiles(_measured(docs, languages, first)).collect()}
    low, high = np.array([middle.get(x) or (0.0, 0.0) for x in languages]).reshape(-1, 2).T

    def central(texts: Texts, language: np.ndarray) -> np.ndarray:
        surprise = _surprise(texts, language, first.value)
        return (surprise >= low[language] - 1e-6) & (surprise <= high[language] + 1e-6)

    return _measured(docs, languages, share(_learned(docs, languages, central)))


def _measured(docs: DataFrame, languages: list[str], known: Broadcast) -> DataFrame:
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = Texts(batch["text"])
            found = measures(texts)
            surprise = _surprise(texts, _language(batch, languages), known.value)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lang"], *(pa.array(found[name].astype(np.int64)) for name in names),
                 pa.array(surprise, mask=np.diff(texts.offsets) == 0)], ["doc_id", "lang", *names, "surprise"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        score, f"doc_id {kind}, lang string, {', '.join(f'{name} long' for name in names)}, surprise double")


def apply_rules(docs: DataFrame, band: float = BAND) -> DataFrame:
    """The measures of each row of `docs` (doc_id, text, lang), with base_failed and kept.

    A text fails the base rules with fewer than 50 words, or if over half its words lie in
    repeated windows of three. Others stay if their surprise is within `band` times the distance
    of their language's quartiles from these. Texts without a lang are a language of their own.
    """
    found = stored(measure(docs), "measures")
    bands = _quartiles(found)
    found = found.withColumn("base_failed", _failed(F.col("n_words"), F.col("n_repeat_words")))
    low, high = F.col("quartiles")[0], F.col("quartiles")[1]
    width = F.greatest(high - low, F.lit(LEAST_WIDTH)) * band
    return found.join(F.broadcast(bands), "lang", "left").withColumn(
        "kept", ~F.col("base_failed") & F.col("surprise").between(low - width, high + width)) \
        .withColumn("kept", F.coalesce("kept", F.lit(False)))


def document_rules(spark: SparkSession, source: str) -> DataFrame:
    """The quality rules' measures and verdict for each of `documents`."""
    return apply_rules(documents(spark, source)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "surprise")
