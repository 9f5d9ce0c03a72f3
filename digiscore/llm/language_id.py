"""Language identification: known words first, character n-grams for the rest.

A word seen in training adds its log frequency in each language. An unseen word
falls back to its character n-grams: the longest ones known decide, and shorter
ones are asked only if none of a length is known.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from digiscore.llm.common import staged, table

#: Training documents for each language, chosen by a hash of their id.
MAX_TRAINING_DOCS = 20_000
#: Words and n-grams of each length kept for each language, the most frequent first.
MAX_WORDS, MAX_GRAMS = 50_000, 20_000
#: Characters of the n-grams, longest first; a word's ends count as characters.
LENGTHS = (5, 4, 3, 2, 1)
#: Unseen words whose scores a worker remembers.
REMEMBERED = 300_000
#: Words from which on more text makes a prediction no surer.
SURE_WORDS = 20

WORD = re.compile(r"[^\W\d_]+")
FEATURES = "lang string, size int, feature string, n long"


def grams(word: str, size: int) -> list[str]:
    marked = f" {word} "
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


class LanguageModel:
    """Log frequencies by language for words (size 0) and n-grams, relative to the languages' mean."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        self.scores: dict[int, dict[str, np.ndarray]] = {}
        for size, part in counts.groupby("size"):
            n = part.pivot(index="feature", columns="lang", values="n").reindex(columns=self.languages).fillna(0).to_numpy(float)
            log = np.log((n + 0.1) / (n.sum(axis=0) + 0.1 * len(n)))
            log -= log.mean(axis=1, keepdims=True)
            self.scores[int(size)] = dict(zip(sorted(part["feature"].unique()), log))
        self.reset()

    def reset(self) -> None:
        words = self.scores.get(0, {})
        self.row = {w: i for i, w in enumerate(words)}
        self.table = np.zeros((len(words) + REMEMBERED, len(self.languages)), np.float32)
        for i, s in enumerate(words.values()):
            self.table[i] = s

    def unseen(self, word: str) -> int:
        """Scores the word by its longest known n-grams; returns its row of the table."""
        if len(self.row) == len(self.table):
            self.reset()
        row = self.row[word] = len(self.row)
        for size in LENGTHS:
            known = self.scores.get(size, {})
            found = [known[g] for g in grams(word, size) if g in known]
            if found:
                self.table[row] = np.mean(found, axis=0)
                break
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        words = WORD.findall((text or "").lower())
        if not self.languages or not any(w.isalpha() or any(map(str.isalpha, w)) for w in words):
            return "und", 0.0
        total = np.zeros(len(self.languages))
        for at in range(0, len(words), 50_000):
            part = words[at : at + 50_000]
            if len(self.row) + len(part) > len(self.table):
                self.reset()
            get, unseen = self.row.get, self.unseen
            rows = [r if (r := get(w)) is not None else unseen(w) for w in part]
            total += self.table[rows].sum(axis=0, dtype=float)
        weight = np.exp((total - total.max()) / len(words) * min(len(words), SURE_WORDS))
        best = int(total.argmax())
        return self.languages[best], float(weight[best] / weight.sum())


def fit(docs: DataFrame) -> LanguageModel:
    """Learns from the rows of ``docs`` (doc_id, text, lang) with a text and a language."""
    labelled = docs.where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(pd.DataFrame({"lang": [], "size": [], "feature": [], "n": []}))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, MAX_TRAINING_DOCS / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"]):
                counts.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
            if sum(map(len, counts.values())) > 500_000:
                yield rows(counts)
                counts = {}
        yield rows(counts)

    def rows(counts: dict[str, Counter]) -> pd.DataFrame:
        return pd.DataFrame([(lang, 0, w, n) for lang, c in counts.items() for w, n in c.items()], columns=["lang", "size", "feature", "n"])

    def count_grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts = Counter()
            for lang, word, n in zip(frame["lang"], frame["feature"], frame["n"]):
                for size in LENGTHS:
                    for g in grams(word, size):
                        counts[lang, size, g] += n
            yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["lang", "size", "feature", "n"])

    def total(counted: DataFrame) -> DataFrame:
        return counted.groupBy("lang", "size", "feature").agg(F.sum("n").alias("n"))

    words = staged(total(chosen.select("text", "lang").mapInPandas(count_words, FEATURES)), "words")
    pieces = total(words.mapInPandas(count_grams, FEATURES))
    order = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "feature")
    kept = words.where("n > 2").unionByName(pieces).withColumn("rank", F.row_number().over(order))
    kept = kept.where(F.col("rank") <= F.when(F.col("size") == 0, MAX_WORDS).otherwise(MAX_GRAMS))
    return LanguageModel(kept.select("lang", "size", "feature", "n").toPandas())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, from the text alone.

    ``und`` with score 0 stands for a null text, one without letters, or a model
    that has seen no language. The whole text counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [shared.value.predict(t) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them, chosen by id, is held out from training."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
