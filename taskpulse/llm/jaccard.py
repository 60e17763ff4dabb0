"""Exact join of texts by the Jaccard similarity of their word shingles.

Shingles are put in one order for all texts: rare ones first, then frequent ones. Let m be the
most shingles by which a text can differ from a similar one. Two similar texts then share

- a rare shingle among their first m + 1, or, where they have fewer rare ones than that,
- a run of k neighbouring shingles among their first k * (m + 1), as m strangers can't break
  up more than that.

So single tokens index the rare class, and combinations of k neighbours the frequent class,
for those texts only that consist of frequent shingles. Texts that share an index key are
compared, first by marks of a few bits for each shingle, which exclude most that aren't similar,
then exactly. The frequent class has a bounded number of shingles, those that most texts hold;
which they are changes the work and never the result.

Keys shared by many texts aren't expanded into all pairs: every text is compared with the
key's smallest. Where that leaves a key's texts in several components, they may just share a
passage. Such texts get other keys, which hardly any but similar texts have in common: with the
hashes cut into more ranges than two similar texts can differ in shingles, they agree on all
shingles of some range. Only under these keys do further rounds compare more texts, until each
has met every text outside its component.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskpulse.llm.components import connected_components
from taskpulse.llm.text import Texts, documents, exchange_parts, mix, stored, text_slices

COMBINED = 3
FREQUENT = 1_000_000
REPEATED = 3
SMALL_KEY = 8
PACKED_KEYS = 1 << 20
BROADCAST_ROWS = 1_000_000


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words than `size`
    has its whole sequence as one shingle, one without words has none."""
    first = texts.words[2]
    hashes = texts.word_hashes
    factors = mix(np.arange(101, 101 + size, dtype=np.uint64)) | np.uint64(1)
    whole = max(0, len(hashes) - size + 1)
    joined = np.zeros(whole, np.uint64)
    for i in range(size):
        joined += hashes[i:i + whole] * factors[i]
    joined = mix(joined)
    out = []
    for begin, end in zip(first[:-1], first[1:]):
        if end - begin >= size:
            out.append(np.unique(joined[begin:end - size + 1]))
        else:
            short = hashes[begin:end] * factors[:end - begin]
            out.append(mix(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(end - begin))
                       if end > begin else short)
    return out


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit id of a shingle set."""
    return int(mix(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64, keepdims=True)
                   + np.uint64(len(shingles))).view(np.int64)[0])


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar texts.

    `docs` needs doc_id and text; other columns are ignored. Two texts link when 100 times
    their common shingles reach `percent` times all their shingles. Returns one row for each
    row of `docs`: doc_id, n_shingles (size of the text's set), component_id (smallest doc_id
    reachable over links, its own included). A null or empty text has no shingles and no
    links. Rows that repeat a doc_id are grouped each by its own text; a null id is never the
    smallest unless its group has no other. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sets, frequent = _describe(docs, size)
    known = docs.sparkSession.sparkContext.broadcast(frequent)
    found = stored(_shared_keys(docs, size, percent, lambda x: index_keys(x, known.value, percent)), "keys")
    pairs, wide = _met(found)
    nodes = found.select("a").union(found.select("b")).distinct()
    marks = stored(sets.join(nodes.toDF("node"), "node", "left_semi").dropDuplicates(["node"]), "marks")
    roots = None
    width = 4
    split = False
    # Texts too far from all others under their key need no comparison there.
    least = wide.groupBy("key").agg(F.min("n").alias("least"))
    wide = wide.join(least, "key").where(
        F.col("common") * (100 + percent) >= (F.col("n") + F.col("least")) * percent).drop("least") \
        .withColumn("keys", F.lit(None).cast("array<long>"))
    while True:
        # The first few texts of each wide key meet all its texts outside their component.
        order = Window.partitionBy("key").orderBy("node")
        hubs = wide.withColumn("place", F.row_number().over(order)).where(F.col("place") <= width) \
            .select("key", F.col("node").alias("hub"), F.col("n").alias("hub_n"), F.col("common").alias("hub_common"),
                    F.col("keys").alias("hub_keys"))
        met = _rooted(wide, roots).join(
            _rooted(hubs.withColumnRenamed("hub", "node"), roots).withColumnsRenamed(
                {"node": "hub", "root": "hub_root"}), "key") \
            .where((F.col("root") != F.col("hub_root"))
                   & F.coalesce(F.array_min(F.array_intersect("keys", "hub_keys")) == F.col("key"), F.lit(True))
                   & (F.least("n", "hub_n") * 100 >= F.greatest("n", "hub_n") * percent)
                   & (F.least("common", "hub_common") * (100 + percent) >= (F.col("n") + F.col("hub_n")) * percent))
        pairs = pairs.union(met.select(F.least("node", "hub"), F.greatest("node", "hub"))).distinct()
        close = stored(_close(pairs, marks, percent), "close")
        links = _verified(close, _texts_of(docs, marks, close), size, percent)
        if roots is not None:
            links = links.union(roots.select("node", "root"))
        roots = stored(connected_components(links), "roots")
        rest = wide.join(hubs.select("key", F.col("hub").alias("node")), ["key", "node"], "left_anti")
        mixed = _rooted(rest, roots).groupBy("key").agg(
            F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        wide = stored(rest.join(mixed.select("key"), "key", "left_semi"), "open")
        if wide.isEmpty():
            break
        if split:
            pairs = pairs.limit(0)
            width *= 8
            continue
        texts = _chosen(docs, marks, wide.select("node").distinct())
        pairs, wide = _met(stored(_shared_keys(texts, size, percent, lambda x: range_keys(x, percent)), "ranges"))
        pairs = _rooted(_rooted(pairs.withColumnRenamed("a", "node"), roots).withColumnsRenamed(
            {"node": "a", "root": "root_a", "b": "node"}), roots).where("root <> root_a").select("a", F.col("node").alias("b"))
        # Near copies share many of these keys; two of them meet only under the least.
        wide = wide.dropDuplicates(["key", "node"])
        wide = wide.join(wide.groupBy("node").agg(F.collect_set("key").alias("keys")), "node")
        split = True
    grouped = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.where("root is not null").join(smallest, "root").select(
        "doc_id", "n_shingles", "component_id").union(
        grouped.where("root is null").select("doc_id", "n_shingles", "doc_id"))


def _met(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs (a, b) under keys held by few, and the holders (key, node, n, common) of all others."""
    return (found.where("b is not null").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")),
            found.where("b is null").select("key", F.col("a").alias("node"), "n", "common"))


def _rooted(nodes: DataFrame, roots: DataFrame | None) -> DataFrame:
    """`nodes` with the root of each one's component so far, at first itself."""
    if roots is None:
        return nodes.withColumn("root", F.col("node"))
    return nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def parity_mark(shingles: np.ndarray) -> bytes:
    """A bit for each hash bucket: whether it holds an odd number of the shingles.

    Two marks differ in at most as many bits as the sets differ in shingles. There are at least
    two buckets for each shingle, and 64 at least.
    """
    buckets = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    held = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits(held.astype(np.uint8) & 1).tobytes()


def _describe(docs: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """Size, id and parity mark of the set of each text, and the sorted frequent shingles.

    Blocks of texts report the shingles that several of their sets hold; frequent are the
    `FREQUENT` that most sets hold by these reports.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = {}, 0
        names = ["doc_id", "text_id", "n_shingles", "node", "mark", "token", "seen"]

        def report() -> pa.RecordBatch:
            token, seen = np.unique(np.concatenate(list(held.values())), return_counts=True)
            often = seen >= REPEATED
            token, seen = token[often].view(np.int64), seen[often]
            none = pa.nulls(len(token))
            return pa.RecordBatch.from_arrays(
                [none.cast(id_type), none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.int64()),
                 none.cast(pa.binary()), pa.array(token), pa.array(seen, pa.int64())], names)

        for batch in text_slices(batches):
            id_type = batch["doc_id"].type
            sets = shingle_sets(Texts(batch["text"]).lowered(), size)
            nodes = [_set_id(x) if len(x) else None for x in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_id"], pa.array([len(x) for x in sets], pa.int64()),
                 pa.array(nodes, pa.int64()),
                 pa.array([parity_mark(x) if len(x) else None for x in sets], pa.binary()),
                 pa.nulls(len(sets), pa.int64()), pa.nulls(len(sets), pa.int64())], names)
            held |= dict(zip(nodes, sets))
            total += sum(map(len, sets))
            if total >= 2 * PACKED_KEYS:
                yield report()
                held, total = {}, 0
        if held:
            yield report()

    told = stored(docs.withColumn("text_id", F.xxhash64("text")).mapInArrow(
        describe, f"doc_id {kind}, text_id long, n_shingles long, node long, mark binary, token long, seen long"), "sets")
    sets = told.where("token is null").select("doc_id", "text_id", "n_shingles", "node", "mark")
    frequent = told.where("token is not null").groupBy("token").agg(F.sum("seen").alias("seen")) \
        .orderBy(F.desc("seen"), "token").limit(FREQUENT).select("token").toPandas()["token"]
    return sets, np.sort(frequent.to_numpy(np.int64).view(np.uint64))


def index_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which a set meets every similar set (see the module's text).

    With each key comes how many shingles the set can share with another at most, if they share
    no key before: all of them for a rare shingle, the frequent ones for a combination.
    """
    n = len(shingles)
    k = max(1, min(COMBINED, -(-percent // (2 * (100 - percent))) if percent < 100 else COMBINED))
    common = np.zeros(n, bool)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        common = frequent[at] == shingles
    rare, often = shingles[~common], shingles[common]
    strangers = n - -(-n * percent // 100)
    keys = rare[:strangers + 1]
    if len(rare) > strangers:
        return keys, np.full(len(keys), n, np.int32)
    run = often[:max(0, k * (n * (100 - percent) // percent + 1) - len(rare))]
    joined = np.zeros(max(0, len(run) - k + 1), np.uint64)
    for i in range(k):
        joined = mix(joined + run[i:i + len(joined)])
    return np.concatenate([keys, joined]), np.repeat(np.array([n, n - len(rare)], np.int32), [len(keys), len(joined)])


def range_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of whole hash ranges, at least one of which a set shares with every similar set.

    Sets of about the same size have the same ranges, more than two similar ones can differ in
    shingles. A set that can differ in d shingles gives the keys of its d + 1 fullest ranges. Of two
    sets' choices, the one that ends at the fuller range has a range without a difference, and the
    other choice has it too. With each key comes the size of the set.
    """
    n = len(shingles)
    largest = n * 100 // percent
    step = 2 * math.log(100 / percent) if percent < 100 else math.inf
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x2127599BF4325C37)), dtype=np.uint64)])
    keys = []
    for group in range(int(math.log(n) / step), int(math.log(largest) / step) + 1):
        top = int(math.exp((group + 1) * step)) + 1 if percent < 100 else n
        ranges = 2 * top * (100 - percent) // (100 + percent)
        ranges += ranges // 4 + 1
        differing = (n + min(top, largest)) * (100 - percent) // (100 + percent)
        place = ((shingles >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        ends = np.searchsorted(place, np.arange(ranges + 1))
        number = np.arange(ranges, dtype=np.uint64) + np.uint64(group << 32)
        own = mix(sums[ends[1:]] - sums[ends[:-1]] + mix(number))
        keys.append(own[np.lexsort((own, np.diff(ends)))[-differing - 1:]])
    joined = np.concatenate(keys)
    return joined, np.full(len(joined), n, np.int32)


def _shared_keys(docs: DataFrame, size: int, percent: int,
                 keys_of: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Rows (null, a, n, common, b): sets that share a key held by few; rows (key, a, n, common, null): the
    holders of every other key. Keys travel packed, a range of hashes to each group."""
    parts = exchange_parts(docs.sparkSession)
    packed = "part int, keys binary, nodes binary, sizes binary, commons binary, key long, a long, n int, common int"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}
        total = 0
        for batch in text_slices(batches):
            for shingles in shingle_sets(Texts(batch["text"]).lowered(), size):
                if len(shingles) and (node := _set_id(shingles)) not in held:
                    held[node] = *keys_of(shingles), len(shingles)
                    total += len(held[node][0])
            if total >= PACKED_KEYS:
                yield _packed(held, parts)
                held, total = {}, 0
        if held:
            yield _packed(held, parts)

    told = stored(docs.select("text").mapInArrow(pack, packed), "packed")
    met = told.where("part is not null").select("part", "keys", "nodes", "sizes", "commons").groupBy("part").applyInArrow(
        lambda table: _meet(table, percent), "key long, a long, n int, common int, b long")
    return met.union(told.where("part is null").select("key", "a", "n", "common", F.lit(None).cast("long")))


def _packed(held: dict[int, tuple[np.ndarray, np.ndarray, int]], parts: int) -> pa.RecordBatch:
    """One row for each hash range with the keys of a block of sets.

    A key that many sets of the block hold goes out in rows of its own, and only one holder,
    its size negative as a sign, into the range.
    """
    counts = np.array([len(keys) for keys, _, _ in held.values()])
    keys = np.concatenate([keys for keys, _, _ in held.values()])
    nodes = np.repeat(np.fromiter(held, np.int64, len(held)), counts)
    sizes = np.repeat(np.array([n for _, _, n in held.values()], np.int32), counts)
    commons = np.concatenate([common for _, common, _ in held.values()])
    order = np.argsort(keys, kind="stable")
    keys, nodes, sizes, commons = keys[order], nodes[order], sizes[order], commons[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    many = (np.diff(first) > SMALL_KEY)
    out = np.repeat(many, np.diff(first))
    lead = first[:-1][many]
    wide = keys[out].view(np.int64), nodes[out], sizes[out], commons[out]
    sizes = sizes.copy()
    sizes[lead] *= -1
    out[lead] = False
    keys, nodes, sizes, commons = keys[~out], nodes[~out], sizes[~out], commons[~out]
    part = (keys >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    keys, nodes, sizes, commons = keys[order], nodes[order], sizes[order], commons[order]
    part = part[order].astype(np.int32)
    cut = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
    pieces = list(zip(cut[:-1], cut[1:]))
    n, m = len(pieces), len(wide[0])
    return pa.RecordBatch.from_arrays([
        pa.array(part[cut[:-1]].tolist() + [None] * m, pa.int32()),
        *(pa.array([x[i:j].tobytes() for i, j in pieces] + [None] * m, pa.binary())
          for x in (keys, nodes, sizes, commons)),
        *(pa.concat_arrays([pa.nulls(n, kind), pa.array(x, kind)])
          for x, kind in zip(wide, (pa.int64(), pa.int64(), pa.int32(), pa.int32())))],
        ["part", "keys", "nodes", "sizes", "commons", "key", "a", "n", "common"])


def _meet(table: pa.Table, percent: int) -> pa.Table:
    """Bring together the sets under each key of one hash range."""
    keys, nodes, sizes, commons = (
        np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in
        (("keys", np.uint64), ("nodes", np.int64), ("sizes", np.int32), ("commons", np.int32)))
    order = np.lexsort((sizes, nodes, keys))
    keys, nodes, sizes, commons = keys[order], nodes[order], sizes[order], commons[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])
    keys, nodes, sizes, commons = keys[new], nodes[new], sizes[new], commons[new]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    count = np.diff(first)
    signed = np.minimum.reduceat(sizes, first[:-1]) < 0
    n = np.abs(sizes)
    pairs = []
    for held in range(2, SMALL_KEY + 1):
        start = first[:-1][(count == held) & ~signed]
        for i in range(held):
            for j in range(i + 1, held):
                low, high = n[start + i], n[start + j]
                near = np.minimum(low, high).astype(np.int64) * 100 >= np.maximum(low, high).astype(np.int64) * percent
                pairs.append(np.stack([nodes[start + i][near], nodes[start + j][near]], 1))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    # Keys with the same holders need one mention, if these can share as many shingles under each.
    marks = np.add.reduceat(mix(mix(nodes) + commons.astype(np.uint64)), first[:-1])
    once = np.zeros(len(marks), bool)
    once[np.unique(marks, return_index=True)[1]] = True
    wide = np.repeat(signed | (count > SMALL_KEY) & once, count)
    a = np.concatenate([pairs[:, 0], nodes[wide]])
    return pa.table({
        "key": pa.concat_arrays([pa.nulls(len(pairs), pa.int64()), pa.array(keys[wide].view(np.int64))]),
        "a": a, "n": pa.concat_arrays([pa.nulls(len(pairs), pa.int32()), pa.array(n[wide], pa.int32())]),
        "common": pa.concat_arrays([pa.nulls(len(pairs), pa.int32()), pa.array(commons[wide], pa.int32())]),
        "b": pa.concat_arrays([pa.array(pairs[:, 1]), pa.nulls(int(wide.sum()), pa.int64())])})


def _close(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets can be similar by their sizes and parity marks."""
    held = marks.select("node", F.col("n_shingles").alias("n"), "mark")

    def near(n_a: int, n_b: int, mark_a: np.ndarray, mark_b: np.ndarray) -> bool:
        if len(mark_a) > len(mark_b):
            mark_a, mark_b = mark_b, mark_a
        while len(mark_b) > len(mark_a):
            mark_b = mark_b[:len(mark_b) // 2] ^ mark_b[len(mark_b) // 2:]
        return int(np.bitwise_count(mark_a ^ mark_b).sum()) * (100 + percent) <= (n_a + n_b) * (100 - percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [[np.frombuffer(x.as_buffer(), np.uint8) for x in batch[name]] for name in ("mark_a", "mark_b")]
            kept = pa.array([near(*x) for x in zip(batch["n_a"].to_pylist(), batch["n_b"].to_pylist(), *bits)], pa.bool_())
            yield batch.select(["a", "b"]).filter(kept)

    return pairs.join(held.toDF("a", "n_a", "mark_a"), "a").join(held.toDF("b", "n_b", "mark_b"), "b") \
        .mapInArrow(compare, "a long, b long")


def _texts_of(docs: DataFrame, marks: DataFrame, pairs: DataFrame) -> DataFrame:
    """(node, text) for each set of the pairs."""
    nodes = pairs.select("a").union(pairs.select("b")).distinct().toDF("node")
    return stored(_chosen(docs, marks, nodes).dropDuplicates(["node"]), "texts")


def _chosen(docs: DataFrame, marks: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, text) for the sets `nodes`, repeated where a text is."""
    chosen = stored(marks.join(nodes, "node", "left_semi").select("text_id", "node"), "chosen")
    if chosen.count() <= BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    return docs.select(F.xxhash64("text").alias("text_id"), "text").join(chosen, "text_id").select("node", "text")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar, by exact counts."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict[int, np.ndarray] = {}
        for batch in text_slices(text_slices(batches, "text_a"), "text_b"):
            a, b = batch["a"].to_numpy(), batch["b"].to_numpy()
            unique, at = np.unique(a, return_index=True)
            new = [i for x, i in zip(unique.tolist(), at.tolist()) if x not in last]
            last = {x: last[x] for x in unique.tolist() if x in last}
            last |= zip(a[new].tolist(), shingle_sets(Texts(batch["text_a"].take(pa.array(new, pa.int64()))).lowered(), size))
            near = []
            for x, other in zip(a.tolist(), shingle_sets(Texts(batch["text_b"]).lowered(), size)):
                common = len(np.intersect1d(last[x], other, assume_unique=True))
                near.append(100 * common >= percent * (len(last[x]) + len(other) - common))
            yield pa.RecordBatch.from_arrays([pa.array(a[near]), pa.array(b[near])], ["a", "b"])

    return pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a") \
        .select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest doc_id.

    Rows equal in doc_id and text count as one. Rows without a doc_id stay.
    """
    kept = similar_groups(docs, size, percent).where("doc_id = component_id").select("doc_id").distinct()
    return docs.where("doc_id is not null").join(kept, "doc_id", "left_semi") \
        .dropDuplicates(["doc_id", "text"]).select(docs.columns).union(docs.where("doc_id is null"))


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of `documents`: three-word shingles, similarity of 0.9 or more."""
    return similar_groups(documents(spark, source), size=3, percent=90)
