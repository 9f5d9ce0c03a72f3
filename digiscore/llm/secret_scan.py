"""Secret scans: fixed patterns, and formats learned from the credentials they find.

Labelled credentials of a kind form a prefix tree. States whose next characters
are statistically alike are merged, which leaves a small probabilistic automaton
of the format. Every other string of a credential's length is then scored: how
much likelier it is under a credential automaton than as ordinary words and numbers.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.llm.common import staged, table

#: Distinct strings that each automaton learns from, chosen by hash, and the longest of them; any length is scored.
MAX_LABELLED, MAX_LEARNED_CHARS = 2_000, 256
#: How sure a difference between two states must be to keep them apart.
ALPHA = 0.05
#: Least log-likelihood ratio, per character, of a string reported as a secret.
MIN_RATIO = 1.0
#: Verdicts on strings that a task remembers.
REMEMBERED = 100_000

#: Kinds of spans in their order: the fixed patterns, then strings that fit a learned format.
KINDS = ("assign", "access", "hex", "format")
#: In ordinary strings, log-likelihood of a digit within a number, and of a change between digits and others.
DIGIT_LOG, CHANGE_LOG = math.log(1 / 10), math.log(1 / 20)
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KEYWORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
# A run that is too short fails wherever it is entered, so the least length can stand in the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{6,}")
RUNS = re.compile(r"[0-9](?:[0-9/+_-]*[0-9])?|[^0-9]+")
DIGIT = re.compile(r"[0-9]")

Span = tuple[int, int, str, str]


def base_spans(text: str) -> list[Span]:
    """(start, end, kind, credential) of the fixed patterns, by start and kind."""
    found = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        found += [(m.start(), m.end(), "assign", m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access", m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex", m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str, base: list[Span], least: int = 0) -> Iterator[re.Match]:
    """Strings of at least ``least`` characters, but for those that lie within a fixed pattern's span."""
    for m in CANDIDATE.finditer(text):
        if m.end() - m.start() >= least and not any(s <= m.start() and m.end() <= e for s, e, *_ in base):
            yield m


class Automaton:
    """A probabilistic automaton inferred from strings by merging compatible states of their prefix tree."""

    def __init__(self, strings: list[str]):
        self.count, self.ends, self.arcs = [0], [0], [{}]
        for s in strings:
            state = 0
            for c in s:
                self.count[state] += 1
                n, to = self.arcs[state].get(c, (0, len(self.count)))
                if not n:
                    self.count.append(0), self.ends.append(0), self.arcs.append({})
                self.arcs[state][c] = (n + 1, to)
                state = to
            self.count[state] += 1
            self.ends[state] += 1
        kept, frontier = [0], [(0, c) for c in sorted(self.arcs[0])]
        while frontier:
            parent, c = max(frontier, key=lambda f: (self.arcs[f[0]][f[1]][0], f[1]))
            n, state = self.arcs[parent][c]
            alike = [(d, k) for k in kept if (d := self.difference(k, state)) is not None]
            if alike:
                self.arcs[parent][c] = (n, min(alike)[1])
                self.fold(min(alike)[1], state)
            else:
                kept.append(state)
            known = set(kept)
            frontier = [(k, c) for k in kept for c, (_, to) in self.arcs[k].items() if to not in known]

    def difference(self, a: int, b: int) -> float | None:
        """How far the next characters after two states differ; None if by more than chance, here or later."""
        n, m = self.count[a], self.count[b]
        limit = math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        gaps = [abs(self.ends[a] / n - self.ends[b] / m)]
        for c in self.arcs[a].keys() | self.arcs[b].keys():
            gaps.append(abs(self.arcs[a].get(c, (0, 0))[0] / n - self.arcs[b].get(c, (0, 0))[0] / m))
        if max(gaps) > limit:
            return None
        for c, (k, to) in self.arcs[b].items():
            if k > 10 and c in self.arcs[a] and self.arcs[a][c][1] != a and self.difference(self.arcs[a][c][1], to) is None:
                return None
        return sum(gaps)

    def fold(self, into: int, state: int) -> None:
        """Adds a subtree's counts to the state it is merged into."""
        stack = [(into, state)]
        while stack:
            into, state = stack.pop()
            self.count[into] += self.count[state]
            self.ends[into] += self.ends[state]
            for c, (n, to) in self.arcs[state].items():
                if c in self.arcs[into]:
                    m, old = self.arcs[into][c]
                    self.arcs[into][c] = (m + n, old)
                    stack.append((old, to))
                else:
                    self.arcs[into][c] = (n, to)

    def log_likelihood(self, text: str) -> float:
        """Per character; one that no string had at a state costs a smoothed count and starts anew."""
        total, state = 0.0, 0
        for c in text:
            n, to = self.arcs[state].get(c, (0, 0))
            total += math.log((n + 0.1) / (self.count[state] + 6.4))
            state = to
        return total / max(1, len(text))


class Sample:
    """The strings of each kind whose hashes are lowest, at most ``MAX_LABELLED`` distinct ones of a kind."""

    def __init__(self):
        self.held: dict[str, dict[str, int]] = {}
        self.limit: dict[str, int] = {}

    def add(self, kind: str, text: str) -> None:
        h = xxhash.xxh3_64_intdigest(text) >> 1
        if len(text) <= MAX_LEARNED_CHARS and h <= self.limit.get(kind, h):
            held = self.held.setdefault(kind, {})
            held[text] = h
            if len(held) >= 2 * MAX_LABELLED:
                self.held[kind] = dict(sorted(held.items(), key=lambda x: x[::-1])[:MAX_LABELLED])
                self.limit[kind] = max(self.held[kind].values())

    def add_text(self, text: str) -> None:
        base = base_spans(text)
        for *_, kind, credential in base:
            for part in CANDIDATE.findall(credential):
                self.add(kind, part)
        for m in candidates(text, base):
            if not DIGIT.search(m[0]) and not any(s < m.end() and m.start() < e for s, e, *_ in base):
                self.add("word", m[0])


class Formats:
    """Automata of the labelled credentials, by kind, and a model of ordinary strings.

    An ordinary string is made of runs: numbers, with all digits equally likely, and
    the rest as in strings without digits. Each change between the two has a price. Credentials
    that no pattern labels hardly touch this model, as nearly all of them have digits.
    """

    def __init__(self, labelled: dict[str, list[str]]):
        self.words = Automaton(labelled["word"]) if "word" in labelled else None
        # A string shorter than all credentials of a kind can't have that kind's format.
        self.credentials = [(min(map(len, t)), Automaton(t)) for kind, t in sorted(labelled.items()) if kind != "word"]
        self.least = min((n for n, _ in self.credentials), default=0) if self.words else 0

    def ordinary(self, text: str) -> float:
        """Log-likelihood per character as an ordinary string."""
        runs = RUNS.findall(text)
        each = [len(r) * (DIGIT_LOG if r[0] in "0123456789" else self.words.log_likelihood(r)) for r in runs]
        return (sum(each) + CHANGE_LOG * (len(runs) - 1)) / len(text)

    def ratio(self, text: str) -> float:
        """How much likelier the string is as a credential than as an ordinary string: a log ratio per character."""
        likely = [a.log_likelihood(text) for n, a in self.credentials if len(text) >= n]
        return max(likely) - self.ordinary(text) if likely and self.words else -math.inf

    def fits(self, text: str) -> bool:
        return self.ratio(text) >= MIN_RATIO


class Scanner:
    """Finds all spans of a text, and remembers its verdicts on strings that come again."""

    def __init__(self, formats: Formats):
        self.least = formats.least
        self.fits = lru_cache(REMEMBERED)(formats.fits)

    def secrets(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) by start and kind."""
        base = base_spans(text)
        spans = [(s, KINDS.index(kind), e) for s, e, kind, _ in base]
        if self.least:
            spans += [(m.start(), KINDS.index("format"), m.end()) for m in candidates(text, base, self.least) if self.fits(m[0])]
        return [(KINDS[k], s, e) for s, k, e in sorted(spans)]


def learn_formats(docs: DataFrame) -> Formats:
    """Learns from a bounded number of the distinct strings of each kind in all texts.

    Each task keeps the strings with the lowest hashes, and so does the choice
    among all tasks' strings; neither holds more as the corpus grows.
    """

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = Sample()
        for batch in batches:
            for text in batch.column(0):
                sample.add_text(text.as_py() or "")
        for kind, held in sample.held.items():
            columns = [pa.array([kind] * len(held)), pa.array(held.values(), pa.int64()), pa.array(held.keys(), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["kind", "hash", "text"])

    found = staged(docs.select("text").mapInArrow(strings, "kind string, hash long, text string"), "strings").distinct()
    lowest = [found.where(F.col("kind") == kind).orderBy("hash", "text").limit(MAX_LABELLED) for kind in (*KINDS[:3], "word")]
    labelled: dict[str, list[str]] = {}
    for r in sorted(reduce(DataFrame.union, lowest).collect()):
        labelled.setdefault(r.kind, []).append(r.text)
    return Formats(labelled)


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``: an array of (kind, start, end), by start and kind.

    Places count characters, the end excluded. A null or empty text has no spans.
    Rows that repeat a doc_id stay, each with its own text's spans; an empty table
    gives an empty one. Without labelled credentials, or without ordinary strings
    to compare with, only the fixed patterns report. Whole texts are read; other
    columns are not.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_formats(docs))

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(shared.value)
        for f in frames:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in scanner.secrets(t or "")] for t in f["text"]]
            yield pd.DataFrame({"doc_id": f["doc_id"], "spans": spans})

    return docs.select("doc_id", "text").mapInPandas(judge, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def masked(docs: DataFrame, mark: str = "<SECRET>") -> DataFrame:
    """``docs`` with every secret in the column text replaced by ``mark``; overlapping ones share a mark."""
    shared = docs.sparkSession.sparkContext.broadcast(learn_formats(docs))

    def replace(scanner: Scanner, text: str) -> str:
        out, last = [], 0
        for _, start, end in scanner.secrets(text):
            if start >= last:
                out += [text[last:start], mark]
            last = max(last, end)
        return "".join(out) + text[last:]

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(shared.value)
        for texts in batches:
            yield texts.map(lambda t: replace(scanner, t), na_action="ignore")

    return docs.withColumn("text", mask("text"))


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """For every document how many secrets each pattern finds, and all spans as text."""
    found = find_secrets(table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "format")
    return found.select("doc_id", *map(count_of, KINDS[:3]), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
