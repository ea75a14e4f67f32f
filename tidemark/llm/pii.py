"""Personal data in texts: fixed patterns, and a conditional random field that carries them on.

The field labels the words that hold a digit or an at sign. What a pattern found counts as one
word, and so do groups of digits that together repeat a number it found. Neighbouring words share a
potential, and so do distant words of one document that are equal or have the same digits
(skip edges). Loopy message passing spreads labels along both, so that a number found once
by its pattern is also found where it is written in another way.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ship_package

KINDS = ("email", "ip", "card", "phone")
#: Documents that the potentials are learned from, chosen by a hash of their id.
TRAINING_DOCUMENTS = 2_000
#: Longer documents are not learned from, which bounds what the driver reads.
TRAINING_CHARACTERS = 20_000
#: Rounds of message passing at most, and the least probability of an added label.
ROUNDS, SURE = 12, 0.95
#: Pairs of similar words with equal labels that are taken as seen before learning.
ALIKE = 100

LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+").match
#: A run of digits is tried once, from its first digit, as a later start could not match either.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++").finditer
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+").finditer
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]").finditer
MARKED_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*").finditer
NO_DIGIT = re.compile(r"[^0-9]+")
DIGITS = re.compile(r"[0-9]+").finditer
#: What may stand between the groups of a number.
BETWEEN = re.compile(r"[\s().,/-]{1,4}").fullmatch
#: Digits that tell a number from others, and the most that a country code has.
TELLING, COUNTRY_CODE = 7, 3
AROUND = ".,;:!?()[]<>{}\"'"

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others: every second one from the right counts double."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their at signs so that long words cost no more."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def pattern_spans(text: str) -> list[Span]:
    """Spans of all kinds, sorted by kind and start, in code points."""
    spans = [(0, *span) for span in emails(text)]
    spans += [(1, *m.span()) for m in IP(text) if all(map(is_byte, m[0].split(".")))]
    for m in CARD(text):
        if m.end() - m.start() > 12 and 13 <= len(digits := NO_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in PHONE(text) if 9 <= len(NO_DIGIT.sub("", m[0])) <= 15]
    return spans


def restated_numbers(text: str, found: list[Span], taken: bytearray) -> Iterator[tuple[int, int, str]]:
    """Start, end and key of digit groups that make up a found number, maybe without its country code.

    Zeros in front do not count, as they may be dialled before either form. Characters marked in
    ``taken`` are left out. The key is the digits of the found number.
    """
    known: dict[str, str] = {}
    for kind, start, end in found:
        digits = NO_DIGIT.sub("", text[start:end])
        for cut in range(0 if kind == 0 else 1 + COUNTRY_CODE if kind == 3 else 1):
            if len(short := digits[cut:].lstrip("0")) >= TELLING:
                known.setdefault(short, digits)
    groups = [m.span() for m in DIGITS(text) if 1 not in taken[m.start():m.end()]] if known else []
    most, at = max(map(len, known), default=0) + 2, 0
    while at < len(groups):
        digits, match = "", None
        for n in range(at, len(groups)):
            start, end = groups[n]
            if len(digits) + end - start > most or n > at and not BETWEEN(text, groups[n - 1][1], start):
                break
            digits += text[start:end]
            if key := known.get(digits.lstrip("0")):
                match = n, key
        if match:
            start, end = groups[at][0], groups[match[0]][1]
            opened = text[start - 1:start] == "(" and ")" in text[start:end]
            yield start - opened, end, match[1]
            at = match[0]
        at += 1


class Words:
    """The marked words of several documents, with their features, known labels and edges."""

    def __init__(self):
        self.spans: list[tuple[int, int, int]] = []  # document, start, end
        self.features: list[list[float]] = []
        self.labels: list[int] = []  # 0 if no pattern covers the word
        self.edges: tuple[list, list] = [], []  # of neighbours, and of similar words

    def add(self, document: int, text: str, found: list[Span]) -> None:
        taken = bytearray(len(text))
        nodes = []  # start, end, label and key
        for kind, start, end in found:
            taken[start:end] = b"\1" * (end - start)
            nodes.append((start, end, kind + 1, ""))
        for start, end, key in list(restated_numbers(text, found, taken)):
            taken[start:end] = b"\1" * (end - start)
            nodes.append((start, end, 0, key))
        for match in MARKED_WORD(text):
            word = match[0].strip(AROUND)
            start = match.start() + match[0].index(word)
            if word and 1 not in taken[start:start + len(word)]:
                nodes.append((start, start + len(word), 0, ""))
        similar: dict[str, list[int]] = {}
        last_end = None
        for start, end, label, key in sorted(nodes):
            word, node = text[start:end], len(self.spans)
            digits = NO_DIGIT.sub("", word)
            self.spans.append((document, start, end))
            self.labels.append(label)
            self.features.append(word_features(word, len(digits)))
            if last_end is not None and len(text[last_end:start].strip(AROUND)) <= 1:
                self.edges[0].append((node - 1, node))
            last_end = end
            key = key or (digits if len(digits) >= TELLING and label != 1 else word.lower())
            similar.setdefault(key, []).append(node)
        for mentions in similar.values():
            self.edges[1].extend(zip(mentions, mentions[1:]))
            # what a pattern found is linked to all mentions, so that distance does not weaken its evidence
            shared = next((n for n, node in enumerate(mentions) if self.labels[node]), None)
            if shared is not None:
                self.edges[1].extend((mentions[shared], node) for n, node in enumerate(mentions) if abs(n - shared) > 1)


def word_features(word: str, digits: int) -> list[float]:
    return [1.0, "@" in word, word[:1] == "+", word.count(".") == 3, "-" in word, digits == len(word),
            any(c.isalpha() for c in word), digits < 4, 4 <= digits < 9, 9 <= digits < 13, 13 <= digits < 20, digits > 19]


class SkipChainField:
    """Potentials of single words, of neighbours and of similar words over no label and the kinds."""

    def __init__(self, words: Words, steps: int = 300):
        """Learn each factor by itself: regression for words, co-occurrence for pairs."""
        n = len(KINDS) + 1
        x, labels = np.array(words.features, float).reshape(-1, len(word_features("", 0))), np.array(words.labels, int)
        # a word without a pattern that is similar to one with it may be the same data: it teaches nothing
        unclear = {node for a, b in words.edges[1] if (labels[a] > 0) != (labels[b] > 0) for node in (a, b) if not labels[node]}
        clear = np.setdiff1d(np.arange(len(labels)), list(unclear))
        x, truth = x[clear], np.eye(n)[labels[clear]]
        self.weights = np.zeros((x.shape[1], n))
        for _ in range(steps if len(x) else 0):
            self.weights += 2.0 * (x.T @ (truth - softmax(x @ self.weights)) / len(x) - 1e-4 * self.weights)
        self.pairs = []
        for edges, alike in zip(words.edges, (1, ALIKE)):
            counts = np.ones((n, n)) + alike * np.eye(n)
            for a, b in edges:
                if not unclear.intersection((a, b)):
                    counts[labels[a], labels[b]] += 1
                    counts[labels[b], labels[a]] += 1
            joint = counts / counts.sum()
            self.pairs.append(np.log(joint / np.outer(joint.sum(0), joint.sum(1))))

    def marginals(self, words: Words) -> np.ndarray:
        """The probability of every label for each word; words under a pattern keep its label."""
        labels = np.array(words.labels, int)
        own = np.array(words.features, float) @ self.weights
        own[labels > 0] = -1e9  # more than any number of mentions can outweigh
        own[labels > 0, labels[labels > 0]] = 0.0
        kinds = np.repeat([0, 1], [len(e) for e in words.edges])
        if not len(kinds):
            return softmax(own)
        ends = np.array([*words.edges[0], *words.edges[1]])
        source, target = np.concatenate([ends, ends[:, ::-1]]).T
        potential = np.array(self.pairs)[np.concatenate([kinds, kinds])]
        back = np.roll(np.arange(len(source)), len(ends))  # the message that goes the other way
        messages = np.zeros((len(source), own.shape[1]))
        for step in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + potential
            top = sent.max(axis=1, keepdims=True)
            new = np.log(np.exp(sent - top).sum(axis=1)) + top[:, 0]
            new -= new.max(axis=1, keepdims=True)
            if step == 0:  # what patterns found speaks first, or many doubtful mentions would outvote it
                new[labels[source] == 0] = 0.0
            settled = step > 0 and np.abs(new - messages).max() < 1e-3
            messages = new
            if settled:
                break
        belief = own.copy()
        np.add.at(belief, target, messages)
        return softmax(belief)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def learn_field(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> SkipChainField:
    """Learn from what the patterns find in at most ``most`` documents that hold digits or at signs."""
    marked = docs.where(F.col("text").rlike("[0-9@]") & (F.length("text") <= TRAINING_CHARACTERS))
    chosen = [r.doc_id for r in marked.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(most).collect()]
    words = Words()
    for n, row in enumerate(marked.where(F.col("doc_id").isin(chosen)).select("text").orderBy("text").limit(most).collect()):
        words.add(n, row.text, pattern_spans(row.text))
    return SkipChainField(words)


def label_texts(texts: list[str], field: SkipChainField) -> list[list[tuple[int, int, int, bool]]]:
    """Per text: kind, start, end and whether a pattern found it, sorted."""
    words, found = Words(), []
    for n, text in enumerate(texts):
        spans = pattern_spans(text)
        found.append([(*span, True) for span in spans])
        words.add(n, text, spans)
    if words.spans:
        chances = field.marginals(words)
        best = chances[:, 1:].argmax(axis=1)
        sure = (chances[:, 1:].max(axis=1) >= SURE) & (np.array(words.labels) == 0)
        for node in np.flatnonzero(sure):
            document, start, end = words.spans[node]
            found[document].append((int(best[node]), start, end, False))
    return [sorted(spans) for spans in found]


#: Texts labelled together; bounds the memory of the field.
TEXTS_AT_ONCE = 500


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return doc_id and spans (kind, start, end, by_pattern) for every row of ``docs`` (doc_id, text).

    Positions count code points and ends are exclusive. Spans are sorted by kind and start. Those
    that the field adds never overlap those of the patterns. Null and empty texts have none.
    """
    ship_package(docs.sparkSession)
    field = learn_field(docs)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                found = [[dict(zip(span.names, (KINDS[kind], *rest))) for kind, *rest in spans]
                         for spans in label_texts(batch["text"].to_pylist(), field)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        find, "doc_id long, spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in ``[email]``; a null text stays null."""
    ship_package(docs.sparkSession)
    field, column = learn_field(docs), docs.columns.index("text")

    def masked(text: str, spans: list[tuple]) -> str:
        parts, at = [], 0
        for start, end, kind in sorted((start, end, kind) for kind, start, end, _ in spans):
            if end > at:  # patterns of two kinds may overlap
                parts += [text[at:start], f"[{KINDS[kind]}]"] if start >= at else []
                at = end
        return "".join(parts) + text[at:]

    def mask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                texts = batch["text"].to_pylist()
                spans = label_texts([text or "" for text in texts], field)
                texts = pa.array([text and masked(text, found) for text, found in zip(texts, spans)], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [texts if i == column else values for i, values in enumerate(batch.columns)], batch.schema.names)

    return docs.mapInArrow(mask, docs.schema)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and a digest of what the patterns find in every document, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    written = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    counts = [F.expr(f"size(filter(spans, s -> s.by_pattern and s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(F.expr(written.format("filter(spans, s -> s.by_pattern)")), 256).alias("base_sha256"),
                        F.expr(written.format("spans")).alias("spans"))
