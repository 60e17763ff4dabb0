"""Language identification with a convolutional network over bytes.

Filters of several widths run over the UTF-8 bytes of fixed windows. The strongest response of
each filter in a window feeds a softmax over the languages. A filter's weights for one byte of
its span are looked up rather than multiplied, as a byte has only 256 values. Every window of a
text is scored, and the text gets the mean of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskpulse.llm.text import Texts, documents, held_out, text_slices

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256, FILTERS)
    bias: np.ndarray
    weights: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Response of the filters of each width at each place: (window, place, filter)."""
        for table in self.filters:
            reach = WINDOW - len(table) + 1
            response = table[0][windows[:, :reach]]
            for k in range(1, len(table)):
                response += table[k][windows[:, k:k + reach]]
            yield response

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        out = [np.zeros((0, len(self.languages)), np.float32)]
        for i in range(0, len(windows), 512):
            best = np.concatenate([x.max(1) for x in self.responses(windows[i:i + 512])], 1)
            logits = np.maximum(best + self.bias, 0) @ self.weights
            logits = np.exp(logits - logits.max(1, keepdims=True))
            out.append(logits / logits.sum(1, keepdims=True))
        return np.concatenate(out)


def windows_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, the last of each filled up with zeros; first window of each
    text (one more at the end). An empty text has one empty window."""
    sizes = np.diff(texts.offsets)
    counts = np.maximum(1, -(-sizes // WINDOW))
    first = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(first[-1] * WINDOW, np.uint8)
    shift = np.repeat(first[:-1] * WINDOW - texts.offsets[:-1], sizes)
    out[np.arange(len(texts.data)) + shift] = texts.data
    return out.reshape(-1, WINDOW), first


def train_language_model(labelled: DataFrame, texts_per_language: int = 500, steps: int = 2500,
                         seed: int = 1) -> LanguageModel:
    """Learn from the columns text and lang, by gradient descent on batches of windows.

    At most `texts_per_language` texts of each language are used, chosen by their hash; rows
    without a text or lang are left out. Without any, the model knows no language.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"))
    rows = labelled.where("text is not null and lang is not null").select("text", "lang") \
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts_per_language) \
        .select("text", "lang").toPandas().sort_values(["lang", "text"])
    languages = sorted(set(rows["lang"]))
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    size = FILTERS * len(WIDTHS)
    model = LanguageModel(languages, filters, np.zeros(size, np.float32),
                          rng.normal(0, 0.1, (size, len(languages))).astype(np.float32))
    if not languages:
        return model
    windows, first = windows_of(Texts(pa.array(rows["text"].tolist(), pa.large_string())).lowered())
    label = np.repeat(np.searchsorted(languages, rows["lang"].tolist()), np.diff(first))
    by_language = [np.flatnonzero(label == i) for i in range(len(languages))]
    for step in range(steps):
        rate = 0.3 * (1 - step / steps)
        target = rng.integers(0, len(languages), 32)
        batch = windows[[rng.choice(by_language[i]) for i in target]].copy()
        for row in batch[::3]:  # short texts occur too
            row[rng.integers(8, WINDOW):] = 0
        responses = list(model.responses(batch))
        hidden = np.maximum(np.concatenate([x.max(1) for x in responses], 1) + model.bias, 0)
        logits = hidden @ model.weights
        error = np.exp(logits - logits.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[np.arange(len(target)), target] -= 1
        error /= len(target)
        back = (error @ model.weights.T) * (hidden > 0)
        model.weights -= rate * hidden.T @ error
        model.bias -= rate * back.sum(0)
        for i, (table, at) in enumerate(zip(model.filters, [x.argmax(1) for x in responses])):
            own = rate * back[:, i * FILTERS:(i + 1) * FILTERS]
            for k in range(len(table)):
                byte = np.take_along_axis(batch, at + k, 1)
                np.subtract.at(table[k], (byte, np.arange(FILTERS)[None, :]), own)
    return model


def identify(docs: DataFrame, model: LanguageModel, carry: list[str] | None = None) -> DataFrame:
    """`row` (the columns of `docs`, or those to `carry`), lang_pred and score for each row of `docs`.

    A text that is null or has no letter is `und` with score 0, as are all texts if the model
    knows no language. Of languages with equal scores the first by name is taken.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in carry or docs.columns)).alias("row"), F.col("text").alias("text"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        for batch in text_slices(batches):
            letters = batch["letters"].to_numpy(zero_copy_only=False)
            if not model.languages:
                letters = np.zeros(len(batch), bool)
            windows, first = windows_of(Texts(batch["text"]).lowered())
            name, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            if letters.any():
                mean = np.add.reduceat(model.scores(windows).astype(float), first[:-1]) / np.diff(first)[:, None]
                name[letters] = np.array(model.languages, object)[mean.argmax(1)][letters]
                score[letters] = mean.max(1)[letters]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(name, pa.string()), pa.array(score.clip(0, 1))], ["row", "lang_pred", "score"])

    return rows.mapInArrow(predict, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Language of each of `documents`, learned from those that aren't held out."""
    docs = documents(spark, source)
    model = train_language_model(docs.where(~held_out(F.col("doc_id"), 4)))
    return identify(docs, model, ["doc_id"]).select(
        "row.doc_id", held_out(F.col("row.doc_id"), 4).alias("held_out"), "lang_pred", "score")
