"""Corpus operators on small texts made up for these tests, odd rows included."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from taskpulse.llm import jaccard, language, lines, neighbours, packing, personal, pieces, quality, rules, scoring
from taskpulse.llm.components import connected_components
from taskpulse.llm.ngrams import HashedModel, distinct, kneser_ney, windows
from taskpulse.llm.tagger import Tagger
from taskpulse.llm.text import Texts

SCHEMA = "doc_id long, text string, lang string, node long, dropped string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SHARED = "This line stands in several of the texts."


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    vocabulary = ["".join(rng.choice(list("abcdeé"), rng.integers(2, 8))) for _ in range(400)]
    texts = [None, "", " \n\t ", "one", "two words", "Two  WORDS", "x" * 5000, "\n".join([SHARED] * 3)]
    for group in range(12):
        base = list(rng.choice(vocabulary, 150))
        for copy in range(group + 1):
            own = list(base)
            for at in rng.integers(0, len(own), copy % 4):
                own[at] = "changed" + str(rng.integers(1000))
            texts.append(" ".join(own[:75]) + "\n" + " ".join(own[75:]) + ("\n " + SHARED.upper() if group % 2 else ""))
    out = [(i, text, ["en", "fr", None][i % 3], 7, "kept") for i, text in enumerate(texts)]
    return [*out, out[9], (None, texts[9], "en", 7, "kept")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def components(rows, size, percent):
    sets = []
    for _, text, *_ in rows:
        own = words(text)
        sets.append({tuple(own[i:i + size]) for i in range(len(own) - size + 1)} or ({tuple(own)} if own else set()))
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if x == old else x for x in root]
    least = defaultdict(list)
    for i, row in enumerate(rows):
        if row[0] is not None:
            least[root[i]].append(row[0])
    return sorted((row[0] if row[0] is not None else -1, len(sets[i]), min(least[root[i]], default=-1))
                  for i, row in enumerate(rows))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (2, 50)])
def test_similar_groups_equal_all_pairs(docs, rows, size, percent, monkeypatch):
    monkeypatch.setattr(jaccard, "SMALL_KEY", 3)
    found = jaccard.similar_groups(docs, size, percent).collect()
    assert sorted(tuple(-1 if x is None else x for x in row) for row in found) == components(rows, size, percent)


@pytest.mark.parametrize("percent", [50, 80, 90, 97, 100])
def test_similar_sets_agree_on_a_range(percent):
    rng = np.random.default_rng(percent)
    for n in [*range(1, 40), *rng.integers(40, 900, 60)]:
        a = np.unique(rng.integers(0, 1 << 64, n, np.uint64))
        most = len(a) * (100 - percent) // 100
        dropped = int(rng.integers(0, most + 1))
        # As many strangers in the other set as the similarity still allows.
        added = (100 * (len(a) - dropped) - percent * len(a)) // percent
        b = np.union1d(rng.permutation(a)[dropped:], rng.integers(0, 1 << 64, added, np.uint64))
        assert 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
        assert set(jaccard.range_keys(a, percent)[0].tolist()) & set(jaccard.range_keys(b, percent)[0].tolist())


def test_texts_with_a_common_passage_are_not_all_compared(spark, monkeypatch):
    rng = np.random.default_rng(3)
    passage = " ".join(f"common{i}" for i in range(60))
    texts = [passage + " " + " ".join(f"own{x}" for x in rng.integers(0, 1 << 40, 140)) for _ in range(300)]
    compared, close = [], jaccard._close
    monkeypatch.setattr(jaccard, "FREQUENT", 0)
    monkeypatch.setattr(jaccard, "_close", lambda pairs, *rest: compared.append(pairs.count()) or close(pairs, *rest))
    docs = spark.createDataFrame([*enumerate(texts), (300, texts[299] + " end")], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard.similar_groups(docs, 3, 90).collect()}
    assert found == {i: min(i, 299) for i in range(301)}
    assert sum(compared) < 10 * len(found)


def test_keys_with_the_same_holders_stay_if_their_bounds_differ():
    nodes = np.arange(1, 10)
    packed = {"keys": np.repeat(np.array([5, 6, 7], np.uint64), 9), "nodes": np.tile(nodes, 3),
              "sizes": np.full(27, 60, np.int32), "commons": np.repeat(np.array([56, 60, 60], np.int32), 9)}
    met = jaccard._meet(pa.table({name: [x.tobytes()] for name, x in packed.items()}), 90).to_pandas()
    assert sorted(zip(met["key"], met["common"])) == [(5, 56)] * 9 + [(6, 60)] * 9


def test_one_document_of_each_group_stays(docs, rows):
    kept = jaccard.one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [row[0] for row in kept.collect()]
    assert sorted(x for x in ids if x is not None) == sorted({c for d, _, c in components(rows, 5, 80) if d == c and d >= 0})


def test_connected_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_repeated_lines_go_except_from_last_document(docs, rows):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    held = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                held[key(line)].add(-1 if doc_id is None else doc_id)
    expected = []
    for doc_id, text, *_ in rows:
        own = (text or "").split("\n")
        doc = -1 if doc_id is None else doc_id
        kept = [x for x in own if len(held.get(key(x), ())) < 3 or max(held[key(x)]) == doc]
        expected.append((doc, "\n".join(kept), len(own), len(own) - len(kept)))
    found = lines.drop_repeated_lines(docs).select("row.doc_id", "kept", "n_lines", "n_dropped").collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in found) == sorted(expected)


def test_packing_keeps_every_token_once(docs, rows):
    from tokenizers import Tokenizer
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    found = packing.pack(docs.where("doc_id is not null and doc_id <> 9"), path, length=256).toPandas()
    encoder = Tokenizer.from_file(path)
    for doc_id, text, *_ in rows:
        if doc_id is not None and doc_id != 9:
            own = found[found["doc_id"] == doc_id].sort_values("start")
            ids = np.concatenate(own["ids"].tolist())
            assert ids.tolist() == encoder.encode(text or "", add_special_tokens=False).ids + [2]
            assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
            assert own["ids_crc32"].iloc[0] == zlib.crc32(np.array(own["ids"].iloc[0], "<u4").tobytes())
    filled = found.groupby("sequence_id")["length"].sum()
    assert (filled <= 256).all() and (filled < 256).sum() <= 1
    assert all((g["offset"] == g["length"].cumsum() - g["length"]).all()
               for _, g in found.sort_values("offset").groupby("sequence_id"))


@pytest.mark.parametrize("texts", [["Don't STOP's it.x é.— a|b <b 12ab3 é. Ünï''s x we'll.", "", "x"],
                                   ["a <|endoftext|> B<|ENDOFTEXT|>c"]])
def test_units_encode_like_whole_texts(texts):
    from tokenizers import Tokenizer
    with open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8") as file:
        vocabulary = file.read()
    found = packing.WordTokenizer(vocabulary).encode(Texts(pa.array(texts)))
    expected = Tokenizer.from_str(vocabulary).encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in found] == [x.ids for x in expected]


def test_remembered_units_give_the_same_ids(monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(packing, "CACHED_WORDS", 4)
    monkeypatch.setattr(packing, "ENCODED_TOGETHER", 2)
    with open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8") as file:
        vocabulary = file.read()
    words, plain = packing.WordTokenizer(vocabulary), Tokenizer.from_str(vocabulary)
    for text in ["one two three", "", "three unbelievably four", "one five six seven", "three one eight", "two two one"]:
        assert words.encode(Texts(pa.array([text])))[0].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_pieces_decode_losslessly_and_match_the_library():
    from sentencepiece import SentencePieceProcessor
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    vocabulary = pieces.PieceVocabulary(path)
    texts = ["Hello  world, it's\n\n a test (really).", " ", "\n", "", "漢字 \t é<s><0x0A>"]
    plain = pieces.PieceEncoder(vocabulary, 0.0, 1).encode(pa.array(texts))
    assert [x.tolist() for x in plain] == SentencePieceProcessor(model_file=path).encode(texts)
    texts = [*texts, "▁ real ▁▁ \0"] * 2
    varied = pieces.PieceEncoder(vocabulary, 0.5, 1).encode(pa.array(texts))
    assert [vocabulary.decode(x)[1:].tobytes().decode() for x in varied] == texts
    assert sum(map(len, varied[:5])) > sum(map(len, plain))
    assert [x.tolist() for x in varied[:6]] == [x.tolist() for x in varied[6:]]


def test_every_occurrence_of_a_word_drops_merges_anew():
    vocabulary = pieces.PieceVocabulary(f"{TOKENIZERS}/piece_bpe_32k.model")
    ids = pieces.PieceEncoder(vocabulary, 0.1, 1).encode(pa.array(["unbelievable " * 5000]))[0]
    begins = np.flatnonzero(vocabulary.spelled[vocabulary.starts[ids]] == 32)[:5000]
    seen = Counter(tuple(x.tolist()) for x in np.split(ids, begins[1:]))
    plain, candidates = vocabulary.encode_unit(" unbelievable")
    assert len(seen) > 20
    assert seen[tuple(plain)] / 5000 >= 0.9 ** candidates - 0.03


# Personal data invented for this test; the card number is a public test number.
PERSONAL = ("mail a.b+c@example.org, not @x or a@b; 10.0.0.255 and 1.2.3.256, 4111 1111 1111 1111 but "
            "not 4111 1111 1111 1112, call +1 (555) 010-9999.")


def test_patterns_and_redaction(spark):
    spans = personal.pattern_spans(PERSONAL)
    assert [PERSONAL[a:b] for a, _, b in spans] == ["a.b+c@example.org", "10.0.0.255", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert personal.written(spans[:1]) == "email:5:22"
    docs = spark.createDataFrame([(1, PERSONAL, 3), (2, None, 3), (3, "", 3)], "doc_id long, text string, spans int")
    out = {r["doc_id"]: r["text"] for r in personal.redact(docs, None).collect()}
    assert "[EMAIL]" in out[1] and "example.org" not in out[1] and out[2] is None and out[3] == ""
    assert personal.pattern_spans("1" * 200_000 + "." + "a" * 200_000) == []


def test_tagger_gradients_and_learning():
    rng = np.random.default_rng(2)
    tagger = Tagger(3, hidden=4)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    codes, tags = rng.integers(48, 58, (3, 6)), rng.integers(0, 3, (3, 6))
    slopes = tagger.gradients(codes, tags)

    def loss():
        scores, moves = tagger._run(codes), tagger.weights["moves"]
        total = 0.0
        for s, y in zip(scores, tags):
            every = [sum(s[t, z[t]] for t in range(6)) + sum(moves[z[t], z[t + 1]] for t in range(5))
                     for z in np.ndindex(*(3,) * 6)]
            own = sum(s[t, y[t]] for t in range(6)) + sum(moves[y[t], y[t + 1]] for t in range(5))
            total += np.log(np.exp(every).sum()) - own
        return total / 3

    for name, at in (("moves", (0, 1)), ("bias", (2,)), ("recurrent", (1, 2, 5)), ("inputs", (0, codes[0, 2], 3)), ("out", (1, 1, 0))):
        old = tagger.weights[name][at]
        tagger.weights[name][at] = old + 1e-4
        high = loss()
        tagger.weights[name][at] = old - 1e-4
        assert slopes[name][at] == pytest.approx((high - loss()) / 2e-4, abs=1e-3)
        tagger.weights[name][at] = old


def test_nearest_finds_all_in_a_small_table(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(12)]
    vectors += [(12, vectors[3][1]), (13, None), (14, [0.0] * 4), (15, [1.0, None, 0.0, 0.0]), (16, [float("nan")] * 4)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id in (0, 3, 14)"), k=20).toPandas()
    good = {i: np.array(v, np.float32).astype(float) for i, v in vectors[:13]}
    for query in (0, 3):
        own = found[found["query_id"] == query].sort_values("rank")
        expected = sorted((-good[query] @ v, i) for i, v in good.items() if i != query)
        assert own["vec_id"].tolist() == [i for _, i in expected]
        assert own["score"].tolist() == pytest.approx([-s for s, _ in expected])
    assert set(found["query_id"]) == {0, 3}
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_neighbours_do_not_depend_on_turns(spark, monkeypatch):
    values = np.random.default_rng(2).normal(size=(3000, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 20 = 0")
    at_once = sorted(map(tuple, neighbours.nearest(table, queries, k=5).collect()))
    monkeypatch.setattr(neighbours, "QUERIES", 40)
    assert sorted(map(tuple, neighbours.nearest(table, queries, k=5).collect())) == at_once
    scores = values[::20] @ values.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    true = {(20 * i, int(j)) for i, row in enumerate(scores) for j in np.argsort(-row)[:5]}
    assert len(at_once) == 750 and len({(r[0], r[2]) for r in at_once} & true) >= 0.9 * len(true)


def test_word_scores(docs, rows):
    found = scoring.score_texts(docs.withColumn("learn", F.lit(True))).toPandas()
    total = sum(len(words(row[1])) + 1 for row in rows)
    assert len(found) == len(rows) and (found["train_tokens"] == total).all()
    assert (found["n_known"] == found["n_tokens"]).all()
    assert found["score"].sum() > found["base_score"].sum() and np.isfinite(found["score"]).all()


def test_scores_know_the_order_of_rare_words(spark):
    # Made-up words, none of them frequent; the two texts asked for hold the same ones in two orders.
    texts = [" ".join(f"w{i}x{j}" for j in range(9)) for i in range(300) for _ in range(2)]
    asked = ["w5x0 w5x1 w5x2 w5x3 new w5x4", "w5x3 w5x1 w5x0 w5x2 new w5x4"]
    docs = spark.createDataFrame([(i, text, i < 600) for i, text in enumerate(texts + asked)], "doc_id long, text string, learn boolean")
    found = {r["doc_id"]: r["score"] for r in scoring.score_texts(docs).collect()}
    assert found[600] > found[601] + 5

    counts = [defaultdict(int) for _ in range(4)]
    for text in texts:
        own = ["<", "<", *text.split(), ">"]
        for i in range(2, len(own)):
            for n in range(4):
                counts[n][tuple(own[i - n + 1:i + 1])] += 1
                counts[n]["after", *own[i - n + 1:i]] += n > 0
    size = counts[0][()] + len([x for x in counts[1] if x[0] != "after"]) + 1
    for doc_id, text in enumerate(asked, 600):
        own, total = ["<", "<", *text.split(), ">"], 0.0
        for i in range(2, len(own)):
            chance = (counts[1][(own[i],)] + 1) / size
            for n, prior in scoring.PRIOR.items():
                chance = (counts[n + 1][tuple(own[i - n:i + 1])] + prior * chance) / (counts[n + 1]["after", *own[i - n:i]] + prior)
            total += np.log10(chance)
        assert found[doc_id] == pytest.approx(total)


def test_long_walks_go_on_where_they_were_cut(rows, monkeypatch):
    ngrams = scoring.Ngrams(pa.chunked_array([[row[1] for row in rows]], pa.string()))
    counts = np.bincount(ngrams.place.ravel())
    single = (counts[ngrams.place[0]] + 1) / (2 * ngrams.size)
    whole = scoring._walked(ngrams, counts, single, len(rows))
    monkeypatch.setattr(scoring, "WALKED", 7)
    assert scoring._walked(ngrams, counts, single, len(rows)) == pytest.approx(whole)


def test_smoothed_model_and_automaton_agree():
    rng = np.random.default_rng(3)
    first = np.array([0, 0, 600, 700, 3000])
    sequence = np.minimum(rng.geometric(0.3, 3000), 6)
    levels = kneser_ney(*np.unique(windows(sequence, first, 3, 3), return_counts=True), 3, 3)
    model = HashedModel(levels, 3)
    for history in np.unique(windows(sequence, first, 2, 3)):
        assert (10.0 ** model.logs(np.arange(8) + history * 8)).sum() == pytest.approx(1, abs=1e-3)
    other, cuts = rng.integers(1, 8, 700), np.array([0, 0, 600, 700])
    walked = scoring.Automaton(levels, 3).walk(other, cuts)
    assert walked == pytest.approx(model.logs(windows(other, cuts, 3, 3)), abs=1e-4)


def test_rules_measure_odd_texts(docs, rows):
    found = rules.apply_rules(docs).toPandas()
    assert len(found) == len(rows)
    short = found[found["n_words"] < 50]
    assert short["base_failed"].all() and not short["kept"].any()


def test_rules_reject_noise_that_a_language_has_much_of(spark):
    # Made-up words; one text in nine parts them by bars.
    rng = np.random.default_rng(6)
    vocabulary = ["".join(rng.choice(list("aeioulnrst"), rng.integers(3, 9))) for _ in range(300)]
    texts = [(" | " if i % 9 == 0 else " ").join(rng.choice(vocabulary, 200)) for i in range(180)]
    docs = spark.createDataFrame([(i, text, "es") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in rules.apply_rules(docs).where("kept").collect()}
    assert kept == {i for i in range(180) if i % 9}


def test_language_and_quality_learn(spark):
    rng = np.random.default_rng(4)
    make = lambda letters: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(60))
    docs = spark.createDataFrame([(i, make("abcde" if i % 2 else "vwxyz"), "ab" if i % 2 else "vw", i % 2) for i in range(80)]
                                 + [(80, None, "ab", None), (81, "123 !", None, None)], "doc_id long, text string, lang string, quality int")
    model = language.train_language_model(docs, steps=300)
    found = {r["row"]["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert all(found[i]["lang_pred"] == ("ab" if i % 2 else "vw") for i in range(80))
    assert found[80]["lang_pred"] == found[81]["lang_pred"] == "und"
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.train_quality_model(docs)).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(80)) and 0 <= scores[80] <= 1


def test_empty_tables(empty):
    assert jaccard.similar_groups(empty).count() == 0
    assert lines.drop_repeated_lines(empty).count() == 0
    assert packing.pack(empty, f"{TOKENIZERS}/word_bpe_49k.json").count() == 0
    assert pieces.encode(empty, f"{TOKENIZERS}/piece_bpe_32k.model").count() == 0
    assert personal.find_personal_data(empty, personal.train_tagger(empty)).count() == 0
    assert language.identify(empty, language.train_language_model(empty)).count() == 0
    assert rules.apply_rules(empty).count() == 0
    assert scoring.score_texts(empty.withColumn("learn", F.lit(True))).count() == 0
    labelled = empty.withColumn("quality", F.lit(1))
    assert quality.score_quality(empty, quality.train_quality_model(labelled)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 5000])
def test_distinct_codes_and_their_places(n):
    codes = np.random.default_rng(1).integers(0, 1 << 12, n) ** 2
    for found, expected in zip(distinct(codes, 6), np.unique(codes, return_inverse=True)):
        assert found.tolist() == expected.tolist()
