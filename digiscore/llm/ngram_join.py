"""Documents whose word n-gram sets are similar, joined through groups and their token unions.

1. Each text becomes its set of n-gram hashes; equal sets are one entry from here on.
2. Sets are partitioned into groups of similar ones: sets that share a band of
   min-hashes are connected into a family, and a large family is cut into groups
   of bounded size, neighbours by min-hash together.
3. For each group the union of its tokens is stored, as a bit array. How many of a
   set's tokens lie in it bounds the set's overlap with every member, so a group
   is opened only for the sets that can reach the limit there.
4. In an opened group the exact overlaps decide, and links become components.

The number of bands follows from the limit: two sets right at it share no band
with a probability below one in a billion, more similar ones still less often.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.llm.common import BROADCAST_IDS, components, mark_ids, staged, table, word_hashes, words_of

#: Probability with which a link at the limit may stay unseen, and most min-hashes of a set.
MISS, MAX_HASHES = 1e-9, 160
#: Sets in a group; a task holds two groups at a time.
GROUP_SIZE = 256
#: Groups whose sets, and groups whose unions, one task compares.
QUERY_GROUPS, UNION_GROUPS = 4, 64
#: Sets in the families that one task takes together, and most tasks that cut large families into groups.
TASK_SETS, MAX_CUTS = 2_000, 10_000
#: Words hashed at a time.
CHUNK_WORDS = 400_000

MIX = np.uint64(0x9E3779B97F4A7C15)
FOLD = np.uint64(0xC2B2AE3D27D4EB4F)
SEEDS = (np.random.default_rng(7).integers(1, 2**63, MAX_HASHES, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


def band_shape(percent: int) -> tuple[int, int]:
    """(bands, hashes in a band): the most selective bands that miss no link at the limit but for ``MISS``."""
    best = (MAX_HASHES, 1)
    for rows in range(2, 11):
        shared = (percent / 100) ** rows
        bands = math.ceil(math.log(MISS) / math.log(1 - shared)) if shared < 1 else 1
        if bands * rows <= MAX_HASHES:
            best = (bands, rows)
    return best


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    x = (x ^ (x >> np.uint64(29))) * FOLD
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the text's n-grams of words.

    A text with fewer than ``n`` words is one shingle, a text without words has none.
    """
    w = word_hashes(words_of(text))
    if not len(w):
        return w
    size = min(n, len(w))
    h = np.full(len(w) - size + 1, size, np.uint64)
    for i in range(size):
        h = scramble(h + w[i : len(w) - size + 1 + i])
    return np.unique(h)


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """For each non-empty set one key per band, equal where the band's min-hashes are."""
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    keys = np.empty((len(sets), bands), np.uint64)
    for b in range(bands):
        key = np.full(len(sets), b, np.uint64)
        for seed in SEEDS[b * rows : (b + 1) * rows]:
            key = scramble(key + np.minimum.reduceat(flat * seed, starts))
        keys[:, b] = key
    return keys


def digest(hashes: np.ndarray) -> int:
    """The same number for the same set, as a signed 64-bit integer."""
    return int(hashes.sum(dtype=np.uint64).view(np.int64))


def fingerprints(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, set size, two digests of the set and its band keys, for every document."""
    shape = band_shape(percent)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, held = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                sets.append(shingles(text.as_py(), n))
                held += len(sets[-1])
                if held > CHUNK_WORDS:
                    yield packed(ids, sets)
                    ids, sets, held = [], [], 0
            if ids:
                yield packed(ids, sets)

    def packed(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        full = [s for s in sets if len(s)]
        keys = iter(band_keys(full, *shape).view(np.int64)) if full else iter(())
        digests = [(digest(s), digest(scramble(s * FOLD))) for s in sets]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([d[0] for d in digests], pa.int64()),
                pa.array([d[1] for d in digests], pa.int64()),
                pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "d1", "d2", "bands"],
        )

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, n_shingles long, d1 long, d2 long, bands array<long>")


def connected(link: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row that links reach."""
    label, seen = np.arange(len(link)), np.zeros(len(link), bool)
    for start in range(len(link)):
        if not seen[start]:
            group = np.zeros(len(link), bool)
            edge = group.copy()
            edge[start] = True
            while edge.any():
                group |= edge
                edge = link[edge].any(axis=0) & ~group
            seen |= group
            label[group] = start
    return label


def linked(sets: list[np.ndarray], left: int, percent: int) -> np.ndarray:
    """A component label for each set of an opened pair of groups.

    The first ``left`` sets are one group, the others the second; with all sets on
    the left the group is compared with itself. A set takes part only if enough of
    its tokens lie in the union of what it is compared with. Of sets that links
    within their own group connect, only the first is given the label found
    across two groups, so two groups of copies need one link and not one per set.
    """
    m, one = len(sets), left == len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(m), sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    first = owner < left
    total = np.bincount(token)
    in_left = np.bincount(token[first], minlength=len(total))
    reached = total[token] > 1 if one else np.where(first, (total - in_left)[token] > 0, in_left[token] > 0)
    bound = np.bincount(owner[reached], minlength=m)
    open_ = 100 * bound >= percent * sizes
    label = np.arange(m)
    if open_.sum() < 2:
        return label
    keep = reached & open_[owner]
    columns, token = np.unique(token[keep], return_inverse=True)
    place = np.cumsum(open_) - 1
    row = place[owner[keep]]
    rows, step = int(open_.sum()), 8192
    overlap = np.zeros((rows, rows), np.float32)
    order = np.argsort(token, kind="stable")
    row, token = row[order], token[order]
    cuts = np.searchsorted(token, np.arange(0, len(columns) + step, step))
    for k in range(len(cuts) - 1):
        part = slice(cuts[k], cuts[k + 1])
        x = np.zeros((rows, step), np.float32)
        x[row[part], token[part] - k * step] = 1
        overlap += x @ x.T
    i = overlap.astype(np.int64)
    n = sizes[open_]
    link = 100 * i >= percent * (n[:, None] + n[None, :] - i)
    found = connected(link)
    if not one:
        side = (np.arange(m) < left)[open_]
        own = connected(link & (side[:, None] == side[None, :]))
        found = np.where(own == np.arange(rows), found, np.arange(rows))
    at = np.flatnonzero(open_)
    label[at] = at[found]
    return label


def similar_documents(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents link when the Jaccard similarity of their n-gram sets is at
    least ``percent`` / 100; ``component_id`` is the smallest doc_id that links
    reach, the document's own included. Null, empty and blank texts have no
    shingles and link with nothing. Rows that repeat a doc_id stay, each with
    its own text's result. Other columns of ``docs`` are not read.
    """
    prints = staged(fingerprints(docs, n, percent), "fingerprints")
    equal = staged(prints.where("n_shingles > 0").groupBy("d1", "d2", "n_shingles").agg(F.min("doc_id").alias("doc_id")), "sets")
    keys = prints.join(equal, ["doc_id", "d1", "d2", "n_shingles"], "left_semi").select("doc_id", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    # A set's hubs (one per band at most) are tied to the least of them, which keeps what is
    # connected and leaves about one link per set however many bands it shares with others.
    ties = keys.join(hubs, "key").groupBy("doc_id").agg(F.collect_set("hub").alias("hubs"))
    ties = ties.select(F.explode(F.concat(F.array("doc_id"), "hubs")).alias("a"), F.array_min("hubs").alias("b"))
    family = components(ties)
    large = family.groupBy("component").count().where(F.col("count") > GROUP_SIZE)
    near = prints.join(equal, ["doc_id", "d1", "d2", "n_shingles"], "left_semi")
    near = near.select(F.col("doc_id").alias("id"), F.get("bands", F.lit(0)).alias("near"), "d1").distinct()
    members = staged(mark_ids(family.join(near, "id"), large, "component", "is_large"), "members")

    edges = family_links(docs, members.where("not is_large"), n, percent)
    if n_large := members.where("is_large").count():
        order = ["component", "near", "id"]
        cut = members.where("is_large").repartitionByRange(min(MAX_CUTS, -(-n_large // TASK_SETS)), *order).sortWithinPartitions(*order)
        groups = staged(cut.withColumn("part", F.floor(F.monotonically_increasing_id() / GROUP_SIZE)), "groups")
        edges = edges.union(group_links(docs, groups, n, percent))
    linked_ids = components(edges)
    classes = equal.join(linked_ids, equal.doc_id == linked_ids.id, "left").select(
        "d1", "d2", "n_shingles", F.coalesce("component", "doc_id").alias("class")
    )
    return prints.join(classes, ["d1", "d2", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("class", "doc_id").alias("component_id")
    )


def token_sets(docs: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """``members`` (id, d1, component, part) with the column tokens, read from their texts."""
    listed = F.broadcast(members) if members.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else members
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(listed, "id")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingles(t.as_py(), n) for t in part.column("text")]
                # A repeated doc_id may bring another text; only the member's own set counts.
                own = [digest(s) == d.as_py() for s, d in zip(sets, part.column("d1"))]
                yield part.drop_columns(["text"]).append_column("tokens", pa.array([s.tobytes() for s in sets], pa.binary())).filter(pa.array(own))

    return texts.select("id", "d1", "component", "part", "text").mapInArrow(tokens, "id long, d1 long, component long, part long, tokens binary")


def links_of(groups: list[pd.DataFrame], percent: int) -> pd.DataFrame:
    """Links (a, b) within one group of sets, or between two."""
    rows = pd.concat(groups)
    ids = rows["id"].to_numpy()
    label = linked([np.frombuffer(t, np.uint64) for t in rows["tokens"]], len(groups[0]), percent)
    joined = label != np.arange(len(rows))
    return pd.DataFrame({"a": ids[joined], "b": ids[label[joined]]})


def family_links(docs: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of each family of one group; a task takes many families."""
    tasks = max(1, members.count() // TASK_SETS)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([links_of([g], percent) for _, g in rows.groupby("component", sort=False)])

    sets = token_sets(docs, members.withColumn("part", F.lit(0).cast("long")), n)
    return sets.groupBy(F.pmod(F.xxhash64("component"), F.lit(tasks))).applyInPandas(links, "a long, b long")


def union_bits(rows: pd.DataFrame) -> pd.DataFrame:
    """The union of a group's tokens as a bit array with at least 8 bits for each."""
    tokens = np.unique(np.concatenate([np.frombuffer(t, np.uint64) for t in rows["tokens"]]))
    bits = np.zeros(1 << (8 * len(tokens) - 1).bit_length(), np.uint8)
    bits[tokens & np.uint64(len(bits) - 1)] = 1
    return rows[["component", "part"]].head(1).assign(bits=[np.packbits(bits).tobytes()])


def group_links(docs: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of each family of several groups (column part)."""
    sets = staged(token_sets(docs, members.select("id", "d1", "component", "part"), n).dropDuplicates(["id", "d1"]), "sets-in-groups")
    unions = staged(sets.groupBy("component", "part").applyInPandas(union_bits, "component long, part long, bits binary"), "unions")
    sizes = unions.groupBy("component").agg(F.ceil(F.count("*") / QUERY_GROUPS).alias("queries"), F.ceil(F.count("*") / UNION_GROUPS).alias("asked"))
    sizes = F.broadcast(sizes) if sizes.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else sizes

    def every(size: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(size) - 1))

    def reached(given: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        """The groups that each set could have a link in, its own included."""
        out = [pd.DataFrame({"id": [], "d1": [], "part": [], "other": []}, dtype=np.int64)]
        if len(given) and len(groups):
            tokens = [np.frombuffer(t, np.uint64) for t in given["tokens"]]
            lengths = np.array([len(t) for t in tokens])
            flat, starts = np.concatenate(tokens), np.cumsum([0, *lengths[:-1]])
            for part, bits in zip(groups["part"], groups["bits"]):
                held = np.unpackbits(np.frombuffer(bits, np.uint8))
                bound = np.add.reduceat(held[flat & np.uint64(len(held) - 1)], starts, dtype=np.int64)
                out.append(given.loc[100 * bound >= percent * lengths, ["id", "d1", "part"]].assign(other=part))
        return pd.concat(out)

    keys = ["component", "query", "ask"]
    queries = sets.join(sizes, "component").withColumn("query", F.pmod(F.xxhash64("part"), "queries")).withColumn("ask", every("asked"))
    asked = unions.join(sizes, "component").withColumn("ask", F.pmod(F.xxhash64("part"), "asked")).withColumn("query", every("queries"))
    pairs = queries.select(*keys, "id", "d1", "part", "tokens").groupBy(*keys).cogroup(asked.select(*keys, "part", "bits").groupBy(*keys))
    pairs = staged(pairs.applyInPandas(reached, "id long, d1 long, part long, other long"), "reached")

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        groups = [g for _, g in rows.groupby("part")]
        if len(groups) == 1 and rows["low"].iloc[0] != rows["high"].iloc[0]:
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)  # no set of the other group can have a link here
        return links_of(groups, percent)

    opened = pairs.join(sets.select("id", "d1", "tokens"), ["id", "d1"]).select(
        "id", "part", "tokens", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )
    return opened.groupBy("low", "high").applyInPandas(links, "a long, b long")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """The component of every document under 3-word shingles and a similarity of 0.9."""
    return similar_documents(table(spark, root, "documents"))
