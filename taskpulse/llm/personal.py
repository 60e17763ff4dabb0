"""Personal data in texts: fixed patterns, and a character tagger that learns from them.

The patterns find e-mail and IP addresses, payment cards and international phone numbers. The
tagger is trained on the spans they find in a bounded sample, also rewritten in other common
notations, and so adds spans that no pattern covers. Its windows overlap by half; each
character's tag comes from the window that has it nearest the middle, and spans are read from
the tags of the whole text. All four kinds have a digit or an @, so windows without either
can't hold any and are passed over.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.llm.tagger import Tagger
from taskpulse.llm.text import documents, text_slices

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
SAMPLE = 3000
Span = tuple[int, int, int]  # start, kind, end

# Quantifiers are possessive, or start only where a run starts, so that long runs of one
# character take linear time; what they match stays the same.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-1][::2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[::-1][1::2])
    return total % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    return 12 <= len(digits := _digits(text)) <= 19 and _luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then kind."""
    found = []
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (match := _DOMAIN.match(text, at)):
            end = match.end()
            found.append((start, 0, end))
        at = text.find("@", max(end, at + 1))
    if _SIGN.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(m[0])]
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _plausible(text: str, span: Span) -> bool:
    """Whether a span of the tagger is a whole token of its kind."""
    start, kind, end = span
    inside = text[start:end]
    if text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum():
        return False
    if kind == 0:
        return bool(re.fullmatch(r"[^\s@]+ ?@ ?[^\s@]+\.[^\s@]+", inside))
    if kind == 1:
        return bool(_IP.fullmatch(inside)) and _is_ip(inside)
    return _is_card(inside) if kind == 2 else 9 <= len(_digits(inside)) <= 15


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def tagger_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Plausible spans of the tagger in each text."""
    half, edge = WINDOW // 2, WINDOW // 4
    windows, places, tags = [], [], {}
    for i, text in enumerate(texts):
        if not _SIGN.search(text):
            continue
        codes = _codes(text)
        signs = np.flatnonzero((codes == 64) | (codes - 48 < 10))
        starts = np.unique(np.concatenate([signs // half, np.maximum(signs // half - 1, 0)])) * half
        padded = np.concatenate([codes, np.zeros(WINDOW, np.uint32)])
        windows.append(padded[starts[:, None] + np.arange(WINDOW)])
        places += [(i, start) for start in starts.tolist()]
        tags[i] = np.zeros(len(padded) + WINDOW, np.int8)
    found: list[list[Span]] = [[] for _ in texts]
    if not windows:
        return found
    codes = np.concatenate(windows)
    for at in range(0, len(codes), 2048):
        for (i, start), row in zip(places[at:at + 2048], tagger.decode(codes[at:at + 2048])):
            first = edge if start else 0
            tags[i][start + first:start + WINDOW - edge] = row[first:WINDOW - edge]
    for i, row in tags.items():
        cut = np.flatnonzero(np.diff(row, prepend=0, append=0))
        text = texts[i]
        for start, end in zip(cut[:-1].tolist(), cut[1:].tolist()):
            if row[start]:
                inside = text[start:end]
                start, end = start + len(inside) - len(inside.lstrip()), start + len(inside.rstrip())
                if end > start and _plausible(text, span := (start, int(row[start]) - 1, end)):
                    found[i].append(span)
    return found


def _rewritten(text: str, span: Span, rng: random.Random) -> tuple[str, Span]:
    """The text with a card or phone number in another common notation."""
    start, kind, end = span
    inside = text[start:end]
    if kind == 3:
        inside = rng.choice([inside, inside, re.sub(r"^\+[0-9]+[ -]?", "", inside), inside.replace(" ", "."),
                             "00" + inside[1:]])
    elif kind == 2:
        digits, sign = _digits(inside), rng.choice(["", "-", " ", "."])
        inside = sign.join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return text[:start] + inside + text[end:], (start, kind, start + len(inside))


def train_tagger(docs: DataFrame, sample: int = SAMPLE, seed: int = 1) -> Tagger | None:
    """Train on the patterns' spans in at most `sample` texts, chosen by their hash among those
    with a digit or an @. Without any span there is nothing to learn, and no tagger."""
    texts = [row[0] for row in docs.where(F.col("text").rlike("[0-9@]")).select("text").distinct()
             .orderBy(F.xxhash64("text"), "text").limit(sample).toLocalIterator()]
    rng = random.Random(seed)
    windows, labels = [], []

    def add(text: str, middle: int, spans: list[Span]) -> None:
        start = max(0, middle - rng.randrange(WINDOW))
        label = np.zeros(WINDOW, np.int8)
        for s, kind, e in spans:
            label[max(0, s - start):max(0, e - start)] = kind + 1
        windows.append(np.resize(np.append(_codes(text[start:start + WINDOW]), np.zeros(WINDOW, np.uint32)), WINDOW))
        labels.append(label)

    for text in texts:
        spans = pattern_spans(text)
        for span in spans[:20]:
            near = text[max(0, span[0] - WINDOW):span[2] + WINDOW]
            shift = max(0, span[0] - WINDOW)
            for _ in range(3):
                own, moved = _rewritten(near, (span[0] - shift, span[1], span[2] - shift), rng)
                rest = [s for s in pattern_spans(own) if s[2] <= moved[0] or s[0] >= moved[2]]
                add(own, rng.randrange(moved[0], moved[2]), [*rest, moved])
        for match in list(_SIGN.finditer(text))[:200:20]:
            add(text, match.start(), spans)
    if not any(label.any() for label in labels):
        return None
    tagger = Tagger(len(KINDS) + 1)
    tagger.fit(np.array(windows), np.array(labels))
    return tagger


def all_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and these with the tagger's that touch none of them."""
    out = []
    more = tagger_spans(texts, tagger) if tagger else [[] for _ in texts]
    for text, extra in zip(texts, more):
        base = pattern_spans(text)
        out.append((base, sorted(base + [s for s in extra if all(s[2] <= b[0] or s[0] >= b[2] for b in base)])
                    if extra else base))
    return out


def written(spans: list[Span]) -> str:
    """kind:start:end of each span, joined by commas; code points, the end exclusive."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """For each row of `docs`: doc_id, the patterns' spans and all spans, as `written`.

    A null or empty text has none. Repeated rows are handled each.
    """
    known = docs.sparkSession.sparkContext.broadcast(tagger)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            spans = all_spans([x or "" for x in batch["text"].to_pylist()], known.value)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([written(x[i]) for x in spans], pa.string()) for i in (0, 1))],
                ["doc_id", "pattern_spans", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, pattern_spans string, spans string")


def redact(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """`docs` with every span of personal data replaced by its kind in brackets, as in [EMAIL].

    Overlapping spans are replaced as one. Null texts stay null; other columns are unchanged.
    """
    known = docs.sparkSession.sparkContext.broadcast(tagger)

    def clean(text: str, spans: list[Span]) -> str:
        out, done = [], 0
        for start, kind, end in spans:
            if start >= done:
                out += [text[done:start], f"[{KINDS[kind].upper()}]"]
            done = max(done, end)
        return "".join([*out, text[done:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch["text"].to_pylist()
            spans = all_spans([x or "" for x in texts], known.value)
            new = [x if x is None else clean(x, found) for x, (_, found) in zip(texts, spans)]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(new, batch["text"].type))

    return docs.mapInArrow(replace, docs.schema)


def document_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in each of `documents`: number of the patterns' spans of each kind, their
    SHA-256, and all spans."""
    docs = documents(spark, source)
    found = find_personal_data(docs, train_tagger(docs))
    return found.select(
        "doc_id", *(F.regexp_count("pattern_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.col("pattern_spans").cast("binary"), 256).alias("base_sha256"), "spans")
