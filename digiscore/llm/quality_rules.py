"""Quality rules: fixed text rules, then a hashed n-gram likelihood ratio.

Two multinomials over the same hashed word unigrams and bigrams are counted:
one over trusted documents, one over the whole raw corpus. A document's score
is the mean log ratio of its n-grams, so long and short texts compare. The limit
below which it is rejected is set at every fit, on labelled documents that the
counts leave out. All work is done by Spark's own functions; the model is one
number per bucket.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.llm.common import BROADCAST_IDS, mark_ids, table

#: Buckets of the hashed n-grams: the model's size, whatever the corpus.
BUCKETS = 10_000
#: The trusted counts start from this many n-grams dealt as in the whole corpus, so that
#: an n-gram missing from few trusted texts says little.
PRIOR = 10_000.0
#: The limit's place between the mean scores of good documents (0) and bad ones (1): a good
#: document lost costs more than a bad one kept.
LIMIT_PLACE = 2 / 3

SPACE = " \t\n\u000b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once per row however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; an empty array for a null or blank text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t-\r]+"))


def repeated_word_count(w: Column) -> Column:
    """Words that lie in a window of three words found at least twice in the text.

    Windows are sorted by hash, so equal ones are neighbours; the places of the
    repeated ones, sorted again, cover up to three words each, less where they overlap.
    """
    n = F.size(w)

    def repeated(windows: Column) -> Column:
        return let(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)

    def covered(s: Column) -> Column:
        same = F.filter(s, lambda x, j: F.coalesce((x.h == F.get(s, j - 1).h) | (x.h == F.get(s, j + 1).h), x.h == F.get(s, j + 1).h, F.lit(False)))
        places = F.sort_array(F.transform(same, lambda x: x.i))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3)))), F.lit(0), lambda a, b: a + b))

    windows = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    counted = let(windows, lambda t: F.when(F.size(F.array_distinct(t)) == F.size(t), F.lit(0)).otherwise(repeated(t)))
    return F.when(n < 4, F.lit(0)).otherwise(counted).cast("long")


def buckets(w: Column) -> Column:
    """Hash buckets of the words and of the word pairs."""
    single = F.transform(w, lambda x: F.pmod(F.xxhash64(x), F.lit(BUCKETS)).cast("int"))
    pairs = F.transform(w, lambda x, i: F.pmod(F.xxhash64(x, F.get(w, i + 1)), F.lit(BUCKETS)).cast("int"))
    return F.concat(single, F.slice(pairs, 1, F.greatest(F.size(w) - 1, F.lit(0))))


def fit_log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of each bucket: trusted documents against all documents.

    ``docs`` has doc_id and text, ``trusted`` the doc_id of trusted documents.
    All texts are counted in one pass. Without trusted documents, or without
    documents, every ratio is 0 and the fixed rules alone decide.
    """
    marked = mark_ids(docs.select("doc_id", "text"), trusted, "doc_id", "is_trusted")
    split = marked.select("is_trusted", words(F.col("text")).alias("w"))
    counts = (
        split.select("is_trusted", F.explode(buckets(F.col("w"))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count_if("is_trusted").alias("target"))
        .collect()  # at most BUCKETS rows
    )
    ratios, raw, target = [0.0] * BUCKETS, sum(r.raw for r in counts), sum(r.target for r in counts)
    if target:
        for r in counts:
            ratios[r.bucket] = round(math.log((r.target / r.raw * raw + PRIOR) / (target + PRIOR)), 6)
    return ratios


def fit(docs: DataFrame, labels: DataFrame) -> tuple[list[float], float]:
    """(log ratios, limit) from documents (doc_id, text) and labels (doc_id, quality 0 or 1, toxic 0 or 1).

    Half of the trusted documents, those labelled good and not toxic, are
    counted. The limit lies between the mean score of the whole other half and
    that of all documents labelled bad; texts that fail the fixed rules don't
    count for it. Without documents of both kinds there is no limit.
    """
    is_good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    is_counted = is_good & (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)
    ratios = fit_log_ratios(docs, labels.where(is_counted).select("doc_id"))
    left_out = labels.where(F.col("doc_id").isNotNull() & ((is_good & ~is_counted) | (F.col("quality") == 0)))
    chosen = left_out.select("doc_id", is_good.alias("is_good"))
    chosen = F.broadcast(chosen) if chosen.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else chosen
    means = {r.is_good: r.mean for r in left_out_scores(docs, chosen, ratios).groupBy("is_good").agg(F.avg("score").alias("mean")).collect() if r.mean is not None}
    return ratios, (1 - LIMIT_PLACE) * means[True] + LIMIT_PLACE * means[False] if len(means) == 2 else -math.inf


def left_out_scores(docs: DataFrame, chosen: DataFrame, ratios: list[float]) -> DataFrame:
    """(is_good, score) of the chosen documents; the score is null for a text that fails the fixed rules.

    A filter on the verdict would be moved below it and judge every text twice.
    """
    score = let(judge(F.col("text"), ratios), lambda v: F.when(~v.base_failed, v.log_ratio))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("is_good", score.alias("score"))


def judge(text: Column, log_ratios: list[float], limit: float = -math.inf) -> Column:
    """A struct of the rules' counts, the score and the verdict on a text.

    A null, empty or blank text has no words, fails the fixed rules and scores 0.
    """
    model = F.from_json(F.lit(json.dumps(log_ratios)), "array<double>")
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")

    def verdict(m: Column) -> Column:
        failed = (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)
        return F.struct(
            *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            failed.alias("base_failed"),
            (~failed & (m.log_ratio >= limit)).alias("kept"),
            m.log_ratio.alias("log_ratio"),
        )

    def measures(w: Column) -> Column:
        ratio = F.aggregate(buckets(w), F.lit(0.0), lambda s, b: s + F.get(model, b)) / F.greatest(2 * F.size(w) - 1, F.lit(1))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_word_count(w).alias("n_repeat_words"),
            ratio.alias("log_ratio"),
        )

    return let(let(words(text), measures), verdict)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """The doc_id of documents labelled as good and not toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document, with the model fitted on the labelled ones."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = fit(docs, table(spark, root, "labels"))
    return docs.select("doc_id", judge(F.col("text"), *model).alias("v")).select("doc_id", "v.*")
