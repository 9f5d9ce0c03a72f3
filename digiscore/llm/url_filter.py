"""URL filters: exact list membership from a cascade of Bloom filters.

A Bloom filter never misses a listed key but lets some others pass. All keys
that the corpus can ask for are known, so those false positives are found and
put into a second filter, the listed keys that the second filter catches
wrongly into a third, and so on until a level is empty. For every key of that
universe the first level without the key then tells exactly whether it is
listed, and pages need no join with the lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.llm.common import staged, table

BITS_PER_KEY, HASHES = 10, 5
#: Longest list held as filters (the first level then has 60 MB); a longer one is joined.
MAX_LISTED = 50_000_000
#: Bytes of a level that one task fills.
SEGMENT_BYTES = 1 << 20

#: Address rules, host and path start, with their verdicts.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: A page is junk if more than this share of its visible characters are symbols.
JUNK_SYMBOLS = 0.05
#: Share of junk pages that puts a host on the block list.
JUNK_PAGES = 0.25


def places(h1: np.ndarray, h2: np.ndarray, level: int, bits: int) -> np.ndarray:
    """A row of bit numbers for each key."""
    h1, h2 = h1.astype(np.int64).view(np.uint64), h2.astype(np.int64).view(np.uint64) | np.uint64(1)
    steps = np.arange(level * HASHES + 1, (level + 1) * HASHES + 1, dtype=np.uint64)
    mixed = h1[:, None] + h2[:, None] * steps
    return ((mixed ^ (mixed >> np.uint64(33))) % np.uint64(bits)).astype(np.int64)


@dataclass
class Cascade:
    """The bit arrays of the levels, from the first."""

    levels: list[np.ndarray]

    def passes(self, level: int, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        at = places(h1, h2, level, 8 * len(self.levels[level]))
        return ((self.levels[level][at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=1)

    def contains(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        """Whether each key is listed; exact for the keys of the universe."""
        listed, open_ = np.zeros(len(h1), bool), np.ones(len(h1), bool)
        for level in range(len(self.levels)):
            open_[open_] = self.passes(level, h1[open_], h2[open_])
            listed[open_] = level % 2 == 0
        return listed


def packed_bits(rows: pd.DataFrame) -> pd.DataFrame:
    """One segment of a level as bytes, up to the last bit set."""
    set_ = np.zeros(int(rows["place"].max()) + 1, np.uint8)
    set_[rows["place"].to_numpy()] = 1
    return pd.DataFrame({"segment": rows["segment"].iloc[:1], "bits": [np.packbits(set_, bitorder="little").tobytes()]})


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade for ``listed``, exact over ``universe``; both have the columns h1 and h2."""
    inside = staged(listed.select("h1", "h2").distinct(), "listed")
    outside = universe.select("h1", "h2").distinct().join(inside, ["h1", "h2"], "left_anti")
    cascade = Cascade([])
    while n := inside.count():
        level, size = len(cascade.levels), -(-max(64, n * BITS_PER_KEY) // 8)

        def bits(frames: Iterator[pd.DataFrame], level: int = level, size: int = size) -> Iterator[pd.DataFrame]:
            for f in frames:
                at = np.unique(places(f["h1"].to_numpy(), f["h2"].to_numpy(), level, 8 * size))
                yield pd.DataFrame({"segment": at // (8 * SEGMENT_BYTES), "place": at % (8 * SEGMENT_BYTES)})

        held = np.zeros(size, np.uint8)
        for r in inside.mapInPandas(bits, "segment long, place long").groupBy("segment").applyInPandas(packed_bits, "segment long, bits binary").collect():
            part = np.frombuffer(r.bits, np.uint8)
            held[r.segment * SEGMENT_BYTES :][: len(part)] = part
        cascade.levels.append(held)

        def caught(frames: Iterator[pd.DataFrame], cascade: Cascade = Cascade(list(cascade.levels)), level: int = level) -> Iterator[pd.DataFrame]:
            for f in frames:
                yield f[cascade.passes(level, f["h1"].to_numpy(), f["h2"].to_numpy())]

        inside, outside = staged(outside.mapInPandas(caught, "h1 long, h2 long"), "caught"), inside
    return cascade


def is_listed(rows: DataFrame, keys: str, listed: DataFrame, flags: str, max_listed: int = MAX_LISTED) -> DataFrame:
    """``rows`` with the array ``flags``: for each text in the array ``keys``, whether it is in ``listed`` (column key)."""
    asked = rows.select(F.explode(keys).alias("key")).distinct()
    if listed.limit(max_listed + 1).count() > max_listed:
        hits = asked.join(listed.distinct(), "key", "left_semi")
        found = rows.select(keys).distinct().withColumn("key", F.explode(keys)).join(hits, "key").groupBy(keys).agg(F.collect_set("key").alias("hits"))
        return rows.join(found, keys, "left").withColumn(
            flags, F.transform(keys, lambda k: F.coalesce(F.array_contains("hits", k), F.lit(False)))
        ).drop("hits")
    hashes = [F.xxhash64("key").alias("h1"), F.xxhash64("key", F.lit(1)).alias("h2")]
    cascade = build_cascade(listed.select(hashes), asked.select(hashes))

    @F.pandas_udf("array<boolean>")
    def member(h1: pd.Series, h2: pd.Series) -> pd.Series:
        if not len(h1):
            return pd.Series([], dtype=object)
        flat = cascade.contains(np.concatenate(h1.to_list()), np.concatenate(h2.to_list()))
        return pd.Series(np.split(flat, np.cumsum(h1.map(len).to_numpy())[:-1]), dtype=object)

    h1, h2 = F.transform(keys, lambda k: F.xxhash64(k)), F.transform(keys, lambda k: F.xxhash64(k, F.lit(1)))
    return rows.withColumn(flags, member(h1, h2))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_names(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """Every name under which a rule could list the address: ends of the host with starts of the path."""
    labels = sorted({r.split("/")[0].count(".") + 1 for r in rules})
    lengths = sorted({len(r) - r.index("/") for r in rules})
    names = [
        F.when((F.size(F.split(host, r"\.")) >= n) & (F.length(path) >= m), F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, m)))
        for n in labels
        for m in lengths
    ]
    return F.array_compact(F.array(*names).cast("array<string>"))


def filter_urls(pages: DataFrame, rules: dict[str, str], blocked_hosts: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (columns page_id and url).

    A rule such as ``example.net/en/`` fits its host and all subdomains if the
    path starts with the rule's; the longest one that fits gives the verdict.
    Other pages are blocked if their host is in ``blocked_hosts`` (column host)
    and allowed if not. A null address, or one without ``://``, has an empty host
    and path and is allowed. Rows that repeat stay; an empty table gives an empty one.
    """
    host, path = host_and_path(F.col("url"))
    asked = pages.select("page_id", host.alias("host"), path.alias("path")).select(
        "*", rule_names(F.col("host"), F.col("path"), rules).alias("names"), F.array("host").alias("own")
    )
    listed = pages.sparkSession.createDataFrame([(r,) for r in rules], "key string")
    judged = is_listed(asked, "names", listed, "is_rule")
    judged = is_listed(judged, "own", blocked_hosts.select(F.col("host").alias("key")), "is_blocked")
    hits = F.transform(F.filter("names", lambda n, i: F.get("is_rule", i)), lambda n: F.struct(F.length(n).alias("size"), n.alias("rule")))
    allowed = [r for r, v in rules.items() if v == "allow"]
    verdict = (
        F.when(F.col("rule").isNotNull(), F.when(F.col("rule").isin(allowed), "allow").otherwise("block"))
        .when(F.get("is_blocked", F.lit(0)), "block")
        .otherwise("allow")
    )
    return judged.withColumn("rule", F.array_max(hits)["rule"]).select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def hosts_with_junk(pages: DataFrame) -> DataFrame:
    """Hosts of which at least the share ``JUNK_PAGES`` of all pages (columns url and html) are junk, as a block list.

    Scripts, styles and tags are not visible text. A page without any is not junk.
    Rows that repeat count each time; pages without a host list nothing.
    """
    visible = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>", ""), r"<[^>]*>|&[a-z]+;|\s", "")
    symbols = F.length(visible) - F.length(F.translate(visible, "#*$%&|<>", ""))
    is_junk = F.coalesce(symbols > JUNK_SYMBOLS * F.length(visible), F.lit(False))
    hosts = pages.select(host_and_path(F.col("url"))[0].alias("host"), is_junk.cast("int").alias("is_junk")).where("host <> ''")
    return hosts.groupBy("host").agg(F.avg("is_junk").alias("share")).where(F.col("share") >= JUNK_PAGES).select("host")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page under the address rules and a block list of hosts whose pages hold junk."""
    pages = table(spark, root, "pages")
    return filter_urls(pages, RULES, staged(hosts_with_junk(pages), "junk-hosts"))
