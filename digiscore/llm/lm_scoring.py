"""Cross-entropy difference: how much better a target model predicts a text than a background model.

Both are bigram models over every word of the corpus: one counted over the
target documents, one over all. A document is left out of both while it is
scored, so neither has seen it.

1. Documents are packed into blocks, each with its own word list.
2. A block asks once for each distinct word and word pair that it has, with its
   own counts. Askings are dealt out by hash, so the table of counts is spread
   over tasks whose number grows with the corpus, and a frequent word costs a
   task no more than one entry for each block.
3. The totals come back to the block, where all its documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.llm.common import mark_ids, staged, table, word_hashes, words_of
from digiscore.llm.ngram_join import scramble
from digiscore.llm.quality_rules import trusted_ids

#: Tokens at which a block is closed, and tokens of the corpus for each task that adds up counts.
BLOCK_TOKENS, PART_TOKENS = 500_000, 1_000_000
#: How many words after a word the model of single words counts for.
PRIOR = 500.0

ONE = np.uint64(1)
BLOCKS = "block long, n_tokens long, n_target long, ids array<long>, sizes binary, is_target binary, words binary, codes binary"
SCORES = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"


class Numbers(dict):
    """Numbers words in the order in which they are first asked for; 0 is a text's border."""

    def __init__(self):
        super().__init__({b"": 0})

    def __missing__(self, word: bytes) -> int:
        i = self[word] = len(self)
        return i


def packed(x: np.ndarray) -> bytes:
    """Integers as bytes: how many bytes the widest takes, then all lowest bytes, all second ones and so on."""
    x = x.astype("<i8")
    width = 8 if len(x) and x.min() < 0 else max(1, -(-int(x.max(initial=0)).bit_length() // 8))
    return bytes([width]) + x.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    x = np.zeros((planes.shape[1], 8), np.uint8)
    x[:, : data[0]] = planes.T
    return x.view("<i8").ravel()


def blocks(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, is_target) in blocks: their word numbers in a row, each text followed by a border."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, marks, codes, held, made = Numbers(), [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            sizes, is_target = np.array([len(c) for c in codes]), np.array(marks, bool)
            values = [
                TaskContext.get().partitionId() << 32 | made, held, int(sizes[is_target].sum()), ids, packed(sizes),
                is_target.tobytes(), word_hashes(list(number)).tobytes(), packed(np.concatenate(codes)),
            ]
            types = [pa.int64()] * 3 + [pa.list_(pa.int64())] + [pa.binary()] * 4
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=[c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for doc_id, text, mark in zip(*batch.columns):
                w = words_of(text.as_py())
                if w:
                    w.append(b"")
                ids.append(doc_id.as_py()), marks.append(mark.as_py())
                codes.append(np.fromiter(map(number.__getitem__, w), np.int32, len(w)))
                held += len(w)
                if held >= BLOCK_TOKENS:
                    yield block()
                    number, ids, marks, codes, held, made = Numbers(), [], [], [], 0, made + 1
        if ids:
            yield block()

    return docs.select("doc_id", "text", "is_target").mapInArrow(rows, BLOCKS)


def grams(words: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a block's distinct words and then pairs; each token's pair and the word before it as places in them.

    Keys of words are odd, those of pairs even.
    """
    before = np.concatenate([codes[:0], [0], codes[:-1]])[: len(codes)]
    pairs, pair = np.unique(before * len(words) + codes, return_inverse=True)
    first, second = np.divmod(pairs, len(words))
    return np.concatenate([words | ONE, scramble(scramble(words[first]) + words[second]) & ~ONE]), len(words) + pair, before


def ask(given: DataFrame, parts: int) -> DataFrame:
    """(part, block, keys, target, all): each block's own counts, by the part that adds them up."""
    bounds = np.array([(p << 64) // parts for p in range(1, parts)], np.uint64)

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block, sizes, marks, words, codes in frame.itertuples(index=False):
                codes = unpacked(codes)
                keys, pair, _ = grams(np.frombuffer(words, np.uint64), codes)
                chosen = np.repeat(np.frombuffer(marks, bool), unpacked(sizes))
                every, target = (np.bincount(np.concatenate([codes[c], pair[c]]), minlength=len(keys)) for c in (slice(None), chosen))
                order = np.argsort(keys)
                keys, every, target = keys[order], every[order], target[order]
                cuts = [0, *np.searchsorted(keys, bounds), len(keys)]
                slices = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
                yield pd.DataFrame({
                    "part": range(parts), "block": block, "keys": [packed(keys[s]) for s in slices],
                    "target": [packed(target[s]) for s in slices], "all": [packed(every[s]) for s in slices],
                })

    columns = given.select("block", "sizes", "is_target", "words", "codes")
    return columns.mapInPandas(rows, "part long, block long, keys binary, target binary, all binary")


def add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """The totals of all keys that blocks asked one part for, in each block's order.

    The first row also has the part's number of different words, of all and of target documents.
    """
    keys = [unpacked(k) for k in rows["keys"]]
    kinds, at = np.unique(np.concatenate(keys), return_inverse=True)
    out = {"part": rows["part"], "block": rows["block"]}
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    for name in ("target", "all"):
        total = np.bincount(at, np.concatenate([unpacked(x) for x in rows[name]]), len(kinds)).astype(np.int64)
        out[name] = [packed(x) for x in np.split(total[at], cuts)]
        out[f"{name}_words"] = [int(((kinds & 1 == 1) & (total > 0)).sum())] + [0] * (len(rows) - 1)
    return pd.DataFrame(out)


def own_counts(doc: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """For each token how often its document has what stands at ``place``."""
    _, at, n = np.unique(doc * size + place, return_inverse=True, return_counts=True)
    return n[at]


def cross_entropy_difference(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, target_loss, background_loss, score) for every row of ``docs``.

    ``targets`` lists the doc_id of the target documents. Losses are means per
    token, the end of the text included; ``score`` is target minus background, so
    the lower it is the more the text is like the target. A text without words
    has 0 tokens and null losses and score. Pairs back off to single words, and
    the target's single words to those of all documents, so a word that no
    other document has counts alike for every text. Without target documents
    nothing can be told apart and every score is 0.
    """
    given = staged(blocks(mark_ids(docs.select("doc_id", "text"), targets, "doc_id", "is_target")), "blocks")
    n_all, n_target = given.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_target"), F.lit(0))).first()
    answers = ask(given, max(1, n_all // PART_TOKENS)).groupBy("part").applyInPandas(
        add_up, "part long, block long, target binary, all binary, target_words long, all_words long"
    )
    answers = staged(answers, "counts")
    k_all, k_target = answers.agg(F.coalesce(F.sum("all_words"), F.lit(0)), F.coalesce(F.sum("target_words"), F.lit(0))).first()

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        row = {c: block[c][0].as_py() for c in ("sizes", "is_target", "words", "codes")}
        codes, sizes, marks = unpacked(row["codes"]), unpacked(row["sizes"]), np.frombuffer(row["is_target"], bool)
        keys, pair, before = grams(np.frombuffer(row["words"], np.uint64), codes)
        order, counts = np.argsort(keys), counts.sort_by("part")
        doc = np.repeat(np.arange(len(sizes)), sizes)
        own = [own_counts(doc, place, len(keys)) for place in (codes, before, pair)]

        def others(name: str, mine: np.ndarray | int) -> list[np.ndarray]:
            """Counts of each token's word, the word before it and their pair in the other documents."""
            total = np.empty(len(keys), np.int64)
            total[order] = np.concatenate([unpacked(x.as_py()) for x in counts[name]])
            return [total[place] - n * mine for place, n in zip((codes, before, pair), own)]

        word, first, both = others("all", 1)
        single = (word + 1) / (n_all - sizes[doc] + k_all)
        background = -np.log((both + PRIOR * single) / (first + PRIOR))
        target = background
        if n_target:
            word, first, both = others("target", marks[doc])
            single = (word + k_target * single) / (n_target - sizes[doc] * marks[doc] + k_target)
            target = -np.log((both + PRIOR * single) / (first + PRIOR))
        empty = sizes == 0
        means = [np.bincount(doc, x, len(sizes)) / np.maximum(sizes, 1) for x in (target, background, target - background)]
        ids = block["ids"].combine_chunks().flatten()
        return pa.table([ids, pa.array(sizes), *[pa.array(m, mask=empty) for m in means]], names=[c.split()[0] for c in SCORES.split(", ")])

    return given.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's cross-entropy difference between the documents labelled good and all documents."""
    return cross_entropy_difference(table(spark, root, "documents"), trusted_ids(table(spark, root, "labels")))
