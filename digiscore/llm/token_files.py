"""Token files: documents' token ids under a Re-Pair grammar, readable from any place.

Documents are dealt into shards in ascending order of doc_id. In every shard
the most frequent pairs of neighbouring ids are replaced by new symbols, again
and again, which leaves a list of rules and a shorter row of symbols. A file
row holds one shard: its rules, how many ids each rule expands to, its symbols
and where each document begins. A document, or any stretch of one, is read by
expanding only the symbols that cover it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from digiscore.llm.common import table
from digiscore.llm.word_tokens import WordTokens, gather
from digiscore.session import checkpoint_root

#: Id that ends every document.
END = 0
#: Ids after which a shard is closed; a longer document has a shard of its own.
SHARD_TOKENS = 2_000_000
#: Least number of places at which a pair is worth a rule.
MIN_PLACES = 8
#: In each round all pairs go that are at least this share as frequent as the most frequent one.
ROUND_SHARE = 1 / 32
#: Words whose ids a task remembers (about 70 MB).
REMEMBERED = 500_000
#: Characters of text that are tokenised at a time.
BATCH_CHARS = 4_000_000

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = """part int, before long, first_rule long, rules binary, rule_tokens binary, symbols binary,
            doc_ids array<long>, doc_symbols array<long>, doc_tokens array<long>"""

# White space as the tokenizer sees it. Texts are cut before each space; only within a run of
# white space, which this pattern finds, would that change how a text splits into words.
_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
_LONG_GAP = rf"\x1f|{_WHITE}\x20({_WHITE}|\z)"

class ByteTokens(WordTokens):
    """Ids of texts under a byte-level tokenizer, whose words begin with the space before them."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json, REMEMBERED)

    def whole(self, texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(texts, _LONG_GAP)

    def cut(self, texts: pa.Array) -> pa.Array:
        return pc.split_pattern(pc.replace_substring(texts, " ", "\x1f "), "\x1f")


def replace_pairs(symbols: np.ndarray, starts: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """A row of ids as (first_rule, rules, symbols, starts) of a Re-Pair grammar.

    ``starts`` are the places at which documents begin; no rule reaches over
    one. Rule ``i`` puts the two symbols ``rules[i]`` for the symbol ``first_rule + i``.
    """
    first_rule = nonterminals = int(symbols.max(initial=0)) + 1
    symbols, rules = symbols.astype(np.int64), []
    begins = np.zeros(len(symbols), bool)
    begins[starts] = True
    while len(symbols) > 1:
        pairs = symbols[:-1] << 32 | symbols[1:]
        pairs[begins[1:]] = -1
        kinds, counts = np.unique(pairs, return_counts=True)
        counts[kinds < 0] = 0
        most = counts.max()
        if most < MIN_PLACES:
            break
        chosen = kinds[counts >= max(MIN_PLACES, most * ROUND_SHARE)]
        left, right = (np.isin(np.arange(nonterminals), half) for half in (chosen >> 32, chosen & 0xFFFFFFFF))
        hits = np.flatnonzero(left[symbols[:-1]] & right[symbols[1:]])
        at = np.minimum(np.searchsorted(chosen, pairs[hits]), len(chosen) - 1)
        hits, at = hits[chosen[at] == pairs[hits]], at[chosen[at] == pairs[hits]]
        # Where chosen pairs overlap, every second one of the run is replaced.
        runs = np.flatnonzero(np.diff(hits, prepend=-2) > 1)
        first = (hits - np.repeat(hits[runs], np.diff(runs, append=len(hits)))) % 2 == 0
        hits = hits[first]
        used, names = np.unique(at[first], return_inverse=True)
        rules.append(np.stack([chosen[used] >> 32, chosen[used] & 0xFFFFFFFF], 1))
        symbols[hits] = nonterminals + names
        nonterminals += len(used)
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        symbols, begins = symbols[keep], begins[keep]
    return first_rule, np.concatenate([np.empty((0, 2), np.int64), *rules]), symbols, np.flatnonzero(begins)


def expand(symbols: np.ndarray, first_rule: int, rules: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for."""
    while (deep := symbols >= first_rule).any():
        at = np.cumsum(1 + deep) - 1 - deep
        out = np.empty(len(symbols) + int(deep.sum()), np.int64)
        out[at] = symbols
        pair = rules[symbols[deep] - first_rule]
        out[at[deep]], out[at[deep] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def rule_sizes(first_rule: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule expands to. A rule uses only earlier ones."""
    sizes = [0] * len(rules)
    for i, (a, b) in enumerate((rules - first_rule).tolist()):
        sizes[i] = (sizes[a] if a >= 0 else 1) + (sizes[b] if b >= 0 else 1)
    return np.array(sizes, np.int64)


class Shard:
    """One row of a token file, open for reading."""

    def __init__(self, row):
        self.first_rule, self.doc_ids = row.first_rule, row.doc_ids
        self.rules = np.frombuffer(row.rules, "<u4").reshape(-1, 2).astype(np.int64)
        self.sizes = np.frombuffer(row.rule_tokens, "<u4").astype(np.int64)
        self.symbols = np.frombuffer(row.symbols, "<u4").astype(np.int64)
        self.ends = np.cumsum(row.doc_symbols)

    def all_ids(self) -> np.ndarray:
        """The ids of all documents in a row; every rule is expanded once."""
        rules = np.arange(self.first_rule, self.first_rule + len(self.rules))
        values = np.concatenate([np.arange(self.first_rule), expand(rules, self.first_rule, self.rules)])
        return gather(values.astype("<u4"), np.concatenate([np.ones(self.first_rule, np.int64), self.sizes]), self.symbols)[0]

    def document(self, n: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids ``start`` to ``stop`` of the shard's n-th document; other symbols stay as they are."""
        own = self.symbols[self.ends[n - 1] if n else 0 : self.ends[n]]
        deep = own >= self.first_rule
        taken = np.ones(len(own), np.int64)
        taken[deep] = self.sizes[own[deep] - self.first_rule]
        ends = np.cumsum(taken)
        stop = int(ends[-1]) if stop is None else stop
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skipped = int(ends[low - 1]) if low else 0
        return expand(own[low:high], self.first_rule, self.rules)[start - skipped : stop - skipped]


def _shard(part: int, before: int, doc_ids: list, ids: list[np.ndarray]) -> dict:
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    first_rule, rules, symbols, starts = replace_pairs(np.concatenate(ids), np.cumsum(sizes) - sizes)
    return {
        "part": part, "before": before, "first_rule": first_rule, "rules": rules.astype("<u4").tobytes(),
        "rule_tokens": rule_sizes(first_rule, rules).astype("<u4").tobytes(), "symbols": symbols.astype("<u4").tobytes(),
        "doc_ids": doc_ids, "doc_symbols": np.diff(starts, append=len(symbols)), "doc_tokens": sizes,
    }


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str) -> None:
    """Write the ids of all texts to ``path``, a new folder, in ascending order of doc_id.

    Each document ends with the id 0; a null or empty text is that id alone.
    Documents without a doc_id come first, rows that repeat one are written one
    by one. A table without rows gives files without shards. Other columns are
    not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pieces(frames: Iterable[pd.DataFrame]) -> Iterator[tuple[list, list[str]]]:
        for frame in frames:
            ids, texts = [None if pd.isna(i) else int(i) for i in frame["doc_id"]], [t or "" for t in frame["text"]]
            cuts = np.cumsum([len(t) for t in texts]) // BATCH_CHARS
            for cut in np.unique(cuts):
                low, high = np.searchsorted(cuts, [cut, cut + 1])
                yield ids[low:high], texts[low:high]

    def shards(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, part, before = ByteTokens(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, ids, held = [], [], 0
        for names, texts in pieces(frames):
            for name, own in zip(names, tokens.of(texts)):
                if ids and held + len(own) >= SHARD_TOKENS:
                    yield pd.DataFrame([_shard(part, before, doc_ids, ids)])
                    before, doc_ids, ids, held = before + held, [], [], 0
                doc_ids.append(name)
                ids.append(np.append(own, np.uint32(END)))
                held += len(own) + 1
        if ids:
            yield pd.DataFrame([_shard(part, before, doc_ids, ids)])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(shards, SHARDS).write.parquet(path)
    shared.unpersist()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, token_ids) of every document; start counts the ids of all documents before it."""
    files = spark.read.schema(SHARDS).parquet(path)
    size = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    totals = files.groupBy("part").agg(F.max(F.col("before") + size).alias("total"))  # one row for each task that wrote
    places = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("first"))

    def documents(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                ids = Shard(row).all_ids()
                ends = np.cumsum(row.doc_tokens)
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64"), "start": row.first + row.before + ends - row.doc_tokens, "n_tokens": row.doc_tokens,
                    "token_ids": [ids[b - n : b].tobytes() for b, n in zip(ends, row.doc_tokens)],
                })

    return files.join(F.broadcast(places), "part").mapInPandas(documents, "doc_id long, start long, n_tokens long, token_ids binary")


def tokenizer_text(folder: str | None = None) -> str:
    """The tokenizer's definition, read once by the caller and sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's ids written to token files and read back: its place, length and checksum."""
    path = f"{checkpoint_root(spark)}/digiscore-text/token-files-{uuid.uuid4().hex}"
    write_token_files(table(spark, root, "documents"), tokenizer_text(), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
