"""Mixing sources to target weights: iterative proportional fitting, then calibrated sampling.

Documents are summed into cells of source, language and topic. The cells' token
weights are scaled to each column's targets in turn until all of them hold at
once. A cell's share of the token budget over its tokens is how often each of its
documents should appear: as many whole copies, and one more by chance for the
fraction. So a rare cell repeats its own documents and leaves others as they are.
All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from digiscore.llm.common import BROADCAST_IDS, staged, table
from digiscore.llm.quality_rules import words
from digiscore.session import checkpoint_root

#: Targets by column: shares by value, or an exponent on the corpus's own shares (below 1 evens them out).
TARGETS: dict[str, dict[str, float] | float] = {"source": 0.9, "lang": 0.9, "topic": 0.95}
#: Largest relative error of a target at which fitting ends, and most rounds.
TOLERANCE, MAX_ROUNDS = 0.001, 50
#: Topic of a text by a string that it has; the first that applies counts.
TOPICS = {"licences": "Licensed under", "tables": " | ", "contacts": "@", "markup": "###"}


def topic(text: Column) -> Column:
    found = F.lit(None).cast("string")
    for name, mark in reversed(TOPICS.items()):
        found = F.when(F.contains(text, F.lit(mark)), name).otherwise(found)
    return F.coalesce(found, F.lit("prose"))


def target_shares(cells: DataFrame, column: str, target: dict[str, float] | float) -> DataFrame:
    """``cells`` with ``target_<column>``, the share of all tokens that the row's value should have.

    Values that a dictionary leaves out share what it leaves, in proportion to their
    tokens. Shares are scaled to sum to 1 over the values that occur.
    """
    values = cells.groupBy(column).agg(F.sum("tokens").cast("double").alias("own"))
    everything = Window.partitionBy(F.lit(0))
    if isinstance(target, dict):
        rest = max(0.0, 1.0 - sum(target.values()))
        stated = F.create_map(*[F.lit(x) for item in target.items() for x in item])[F.col(column)] if target else F.lit(None)
        left = F.sum(F.when(stated.isNull(), F.col("own"))).over(everything)
        values = values.withColumn("wanted", F.coalesce(stated, rest * F.col("own") / left))
    else:
        values = values.withColumn("wanted", F.pow("own", F.lit(target)))
    share = F.col("wanted") / F.sum("wanted").over(everything)
    values = values.select(F.col(column).alias("value"), share.alias(f"target_{column}"))
    return cells.join(values, F.col(column).eqNullSafe(F.col("value"))).drop("value")


def rake(cells: DataFrame, targets: dict[str, dict[str, float] | float]) -> DataFrame:
    """``cells`` (the targets' columns and tokens) with ``weight``, their fitted shares of all tokens.

    If the targets contradict each other the last round's weights are kept, which
    fit the last column exactly.
    """
    checkpoint_root(cells.sparkSession)
    weighted = cells.where("tokens > 0").withColumn("weight", F.col("tokens").cast("double"))
    for column, target in targets.items():
        weighted = target_shares(weighted, column, target)
    weighted = weighted.checkpoint()
    for _ in range(MAX_ROUNDS):
        error = F.lit(0.0)
        for column in targets:
            sums = F.sum("weight").over(Window.partitionBy(column))
            weighted = weighted.withColumn("factor", F.col(f"target_{column}") / sums).withColumn("weight", F.col("weight") * F.col("factor"))
            error = F.greatest(error, F.abs(F.col(f"factor_{column}") - 1))
            weighted = weighted.withColumnRenamed("factor", f"factor_{column}")
        weighted = weighted.withColumn("error", error).drop(*[f"factor_{c}" for c in targets]).checkpoint()
        worst = weighted.agg(F.max("error")).first()[0]
        if worst is None or worst <= TOLERANCE:
            break
    return weighted.drop("error", *[f"target_{c}" for c in targets])


def with_copies(docs: DataFrame, targets: dict[str, dict[str, float] | float] = TARGETS, seed: int = 0, budget: int | None = None) -> DataFrame:
    """``docs`` with ``mixed``, a struct of topic, n_tokens, rate and copies, in place of any column of that name.

    ``budget`` is how many tokens the sample should have; without one it is as many
    as ``docs`` has. ``rate`` is how often the document should appear and ``copies``
    how often it does. Tokens are words. A null source or language is a value of
    its own. A text without words has no tokens to weigh and no copies. The draw
    depends on doc_id, text and ``seed`` alone, so a rerun draws the same documents.
    """
    measured = F.struct(topic(F.col("text")).alias("topic"), F.size(words(F.col("text"))).cast("long").alias("n_tokens"))
    value = {"topic": F.col("mixed.topic")}
    docs = docs.withColumn("mixed", measured)
    cells = docs.groupBy(*[value.get(c, F.col(c)).alias(c) for c in targets]).agg(F.sum("mixed.n_tokens").alias("tokens"))
    everything = Window.partitionBy(F.lit(0))
    wanted = F.lit(budget) if budget is not None else F.sum("tokens").over(everything)
    rates = rake(cells, targets).withColumn("rate", F.col("weight") / F.sum("weight").over(everything) * wanted / F.col("tokens"))
    rates = staged(rates.select(*[F.col(c).alias(f"cell_{c}") for c in targets], F.col("rate").alias("cell_rate")), "rates")
    listed = F.broadcast(rates) if rates.count() <= BROADCAST_IDS else rates
    same = F.lit(True)
    for c in targets:
        same &= value.get(c, F.col(c)).eqNullSafe(F.col(f"cell_{c}"))
    rate = F.when(F.col("mixed.n_tokens") > 0, F.coalesce("cell_rate", F.lit(0.0))).otherwise(0.0)
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    mixed = F.struct("mixed.topic", "mixed.n_tokens", rate.alias("rate"), copies.alias("copies"))
    return docs.join(listed, same, "left").withColumn("mixed", mixed).drop(*rates.columns)


def mix(docs: DataFrame, targets: dict[str, dict[str, float] | float] = TARGETS, seed: int = 0, budget: int | None = None) -> DataFrame:
    """(doc_id, source, lang, topic, n_tokens, probability, is_sampled, rate, copies) for every row of ``docs``.

    ``probability`` is the chance of at least one copy, ``is_sampled`` whether there
    is one. The rest is as in ``with_copies``.
    """
    return with_copies(docs.select("doc_id", "text", "source", "lang"), targets, seed, budget).select(
        "doc_id", "source", "lang", "mixed.topic", "mixed.n_tokens", F.least("mixed.rate", F.lit(1.0)).alias("probability"),
        (F.col("mixed.copies") > 0).alias("is_sampled"), "mixed.rate", "mixed.copies",
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How often every document should appear under the target weights, and how often it is drawn."""
    return mix(table(spark, root, "documents"))
