"""Quality classifier on supervised subword embeddings.

Words and their character n-grams are hashed into a table of learned vectors; so is whether a
word repeats the one before it, which no single word shows. A document is the
mean of its vectors, and a softmax over two classes reads it. Training is gradient descent in
numpy on a bounded sample. Both steps after the mean are linear, so a trained model needs one
number for each table row, and scoring a text is a sum of looked-up numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskpulse.llm.text import Texts, documents, group_of, held_out, text_slices

ROWS = 1 << 18
SIZE = 16
GRAMS = (2, 4)
TEXTS_PER_LABEL = 3000


@dataclass
class QualityModel:
    weights: np.ndarray  # what each table row adds to the score
    bias: float

    def scores(self, texts: Texts) -> np.ndarray:
        """Probability of good quality of each text."""
        total, count = np.zeros(texts.n), np.zeros(texts.n)
        for rows, text in features(texts):
            total += np.bincount(text, self.weights[rows], texts.n)
            count += np.bincount(text, minlength=texts.n)
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias).clip(-50, 50)))


def features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Table rows and text numbers: of all words, of a repeated or new word after another, then
    of the n-grams of each length that lie within a word. Case counts, as it tells shouting from
    prose."""
    start, end, first = texts.words
    text, words = group_of(first), texts.word_hashes
    yield (words & np.uint64(ROWS - 1)).astype(np.int64), text
    follows = text[1:] == text[:-1]
    yield (words[1:] == words[:-1])[follows].astype(np.int64), text[1:][follows]
    size = end - start
    for n in GRAMS:
        grams = np.maximum(size - n + 1, 0)
        ends = np.cumsum(grams)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - grams), grams)
        yield (texts.span_hash(at, at + n) & np.uint64(ROWS - 1)).astype(np.int64), np.repeat(text, grams)


def train_quality_model(labelled: DataFrame, texts_per_label: int = TEXTS_PER_LABEL, epochs: int = 6, seed: int = 1) -> QualityModel:
    """Learn from the columns text and quality (1 good, 0 bad).

    At most `texts_per_label` texts of each label are used, chosen by their hash. Rows without a
    label are left out, a null text is an empty one. With one label only, that is always the answer;
    with none, every score is one half.
    """
    order = Window.partitionBy("quality").orderBy(F.xxhash64("text"), "text")
    rows = labelled.where("quality in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), "quality") \
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts_per_label) \
        .select("text", "quality").toPandas().sort_values(["quality", "text"])
    label = rows["quality"].to_numpy(np.float32)
    if len(set(label.tolist())) < 2:
        return QualityModel(np.zeros(ROWS, np.float32), 0.0 if not len(label) else float(20 * label[0] - 10))
    held = []
    for i in range(0, len(rows), 200):
        texts = Texts(pa.array(rows["text"].tolist()[i:i + 200], pa.large_string()))
        found = [np.concatenate(x) for x in zip(*features(texts))]
        order = np.argsort(found[1], kind="stable")
        cut = np.searchsorted(found[1][order], np.arange(texts.n + 1))
        held += [np.unique(found[0][order][a:b], return_counts=True) for a, b in zip(cut[:-1], cut[1:])]
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / SIZE, 1 / SIZE, (ROWS, SIZE)).astype(np.float32)
    reader, bias = np.zeros((SIZE, 2), np.float32), np.zeros(2, np.float32)
    balance = np.array([len(label) / 2 / max(1, (label == x).sum()) for x in (0, 1)])
    steps, step = epochs * len(held), 0
    for _ in range(epochs):
        for i in rng.permutation(len(held)):
            own, counts = held[i]
            rate, step = 0.5 * (1 - step / steps), step + 1
            share = (counts / max(1, counts.sum())).astype(np.float32)[:, None]
            mean = (table[own] * share).sum(0)
            odds = mean @ reader + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[int(label[i])] -= 1
            error *= balance[int(label[i])]
            table[own] -= rate * 20 * share * (reader @ error)
            reader -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
    return QualityModel(table @ (reader[:, 1] - reader[:, 0]), float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for each row of `docs`; a null or empty text scores by the bias alone."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(known.value.scores(Texts(batch["text"])))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def sampled_labels(labels: DataFrame, per_label: int) -> DataFrame:
    """About `per_label` rows of each label from `labels` (doc_id, quality), chosen by the hash of
    doc_id, so that only the texts of these need to be fetched."""
    counts = labels.where("quality in (0, 1)").groupBy("quality").count().collect()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) / F.lit(1 << 31)
    chosen = F.lit(False)
    for quality, n in counts:
        chosen |= (F.col("quality") == quality) & (place < per_label / n)
    return labels.where(chosen)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality of each of `documents`, learned from the labels of those that aren't held out.

    Rows that repeat a doc_id are scored each, and may each be learned from.
    """
    docs = documents(spark, source).select("doc_id", "text")
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "quality") \
        .where(~held_out(F.col("doc_id"), 4)).distinct()
    # The sample has about 3000 rows a label, whatever the size of the tables.
    learned = docs.join(F.broadcast(sampled_labels(labels, TEXTS_PER_LABEL)), "doc_id")
    return score_quality(docs, train_quality_model(learned)).select(
        "doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
