"""Byte-level BPE, periodic runs and Merkle trees on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from taskpulse.llm import merkle, periodic, transducer
from taskpulse.llm.text import Texts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, source string, row int, ids string, proof string"
#: Odd texts: nothing, white space of all kinds, very long words, broken-off contractions, many scripts.
TEXTS = [None, "", " ", "\n\n", "a", "It's they'll ''s  don't", "x" * 9000, "=" * 300 + " " * 70 + "end \t\n",
         "né  　 là  \u0085 b", "日本語のテキスト。 안녕 🙂🙃 ‍", "12345 67,8.9 <|endoftext|>", "a b c " * 3000,
         "The quick brown fox, twice: the quick brown fox."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "s", 1, "own", "own") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None, None, None)], SCHEMA).repartition(3)


def library():
    return tiktoken.Encoding("own", pat_str=transducer.SPLIT.replace(r"\P{White_Space}", r"\S").replace(
        r"\p{White_Space}", r"\s"), mergeable_ranks=transducer.read_ranks(RANKS), special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(docs):
    known = library()
    encoded = transducer.encode(docs, RANKS)
    rows = transducer.decode(encoded.withColumn("text", F.lit(7)), RANKS).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        assert row["ids"] == known.encode_ordinary(text) and row["text"] == text


def test_transducer_equals_the_library_on_random_bytes_between_letters():
    rng, known, encoder = np.random.default_rng(3), library(), transducer.Encoder(transducer.read_ranks(RANKS))
    signs = np.array(list("aaaabcdeinorst=-_0 1é本"))
    texts = ["".join(rng.choice(signs[:rng.integers(2, len(signs))], rng.integers(1, 80))) for _ in range(3000)]
    ids, ends = encoder.encode_all(Texts(pa.array(texts)))
    for i, text in enumerate(texts):
        assert ids[ends[i]:ends[i + 1]].tolist() == known.encode_ordinary(text) == encoder.encode(text)


def test_decoder_takes_ids_one_by_one_and_replaces_what_is_no_text():
    rng, known = np.random.default_rng(4), library()
    decoder = transducer.Decoder({rank: token for token, rank in transducer.read_ranks(RANKS).items()})
    for _ in range(2000):
        ids = np.where(rng.random(9) < 0.7, rng.integers(0, 256, 9), rng.integers(0, 50_000, 9)).tolist()
        assert "".join(decoder.feed([i]) for i in ids) + decoder.end() == known.decode_bytes(ids).decode("utf-8", "replace")


def brute_runs(words, shortest):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                if i + p - start >= 2 * p:
                    found.setdefault((start, i + p), p)
                start = i + 1
    return sorted([(s, e - s, p) for (s, e), p in found.items() if e - s >= shortest], key=lambda x: (x[0], x[2]))


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_equal_brute_force(spark, shortest):
    rng, texts = np.random.default_rng(shortest), [None, "", " \n", "one", "a " * 500, "\ta b " * 12]
    for _ in range(300):
        words = rng.choice(list("abcdefgh")[:rng.integers(2, 9)], rng.integers(0, 70))
        if len(words):
            at, p = rng.integers(len(words)), rng.integers(1, 10)
            words[at:] = np.resize(words[at:at + p], len(words) - at)
        texts.append(str(rng.choice([" ", "  ", " \n"])).join(words) + str(rng.choice(["", " "])))
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id int, text string, runs string")
    rows = periodic.find_runs(docs.repartition(2), shortest).collect()
    assert len(rows) == len(texts)
    for doc_id, runs, collapsed in rows:
        words = (texts[doc_id] or "").split()
        assert [tuple(run) for run in runs] == brute_runs(words, shortest)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert collapsed == " ".join(word for i, word in enumerate(words) if i not in gone)


def sha(nodes):
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def tree(nodes):
    while len(nodes) > 1:
        nodes = [sha(nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def test_every_row_climbs_to_the_root(spark):
    """One source of 18 blocks, which takes two rounds; 39 of a few rows; null and empty sources, null and repeated ids."""
    sizes = {"hot": 4400, None: 3, "": 1, **{f"s{i}é": i % 5 + 1 for i in range(37)}, "exact": 256, "more": 257}
    rows = [(i if i % 50 else None, source, f"text {i}", "clash") for source, n in sizes.items() for i in range(n)]
    rows += [rows[5], rows[5]]
    leaf = merkle.row_hash("doc_id", "source", "text")
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, block string").withColumn("leaf", leaf)
    found = merkle.manifest(docs.drop("text").repartition(5)).withColumns({
        "top": merkle.climb("proof", "leaf"), "other": merkle.climb("proof", F.sha2(F.lit("x"), 256))}).collect()
    part = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    trees = {}
    for doc_id, source, text, _ in rows:
        key = (doc_id is not None, doc_id or 0, sha([part(doc_id), part(source), part(text)]))
        trees.setdefault(source, []).append(key)
    subroots = {s: tree([leaf for *_, leaf in sorted(held)]) for s, held in trees.items()}
    root = tree([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    assert sorted(row["leaf"] for row in found) == sorted(leaf for held in trees.values() for *_, leaf in held)
    for row in found:
        assert row["subroot"] == subroots[row["row"]["source"]]
        assert row["root"] == row["top"] == root != row["other"] and row["row"]["block"] == "clash"


def test_a_lone_row_is_the_root(spark):
    rows = spark.createDataFrame([(None, None, "ab")], "doc_id long, source string, leaf string")
    assert [tuple(r)[1:] for r in merkle.manifest(rows).collect()] == [("ab", "ab", "ab", [])]


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert transducer.decode(transducer.encode(empty, RANKS), RANKS).isEmpty()
    assert periodic.find_runs(empty).isEmpty()
    assert merkle.manifest(empty.withColumn("leaf", merkle.row_hash("doc_id"))).isEmpty()
