"""URL filtering: host and path rules, then exact list membership by cascaded Bloom filters."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessitura.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bits that a key sets in a filter level, and bits of the level for each key (about 2 to 4 % false positives).
HASHES = 4
BITS_PER_KEY = 12
#: Keys in the larger levels of one cascade (24 MB each); longer lists are split over several cascades.
SLICE_KEYS = 1 << 24
CHUNK_WORDS = 1 << 16


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased.

    Null urls and urls without ``://`` have an empty host.
    """
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where :func:`url_host` finds no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule ``host/path`` that covers the url, or null.

    A rule covers its host and all subdomains where the url's path starts with the rule's.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        on_host = (host == name) | host.endswith("." + name)
        fits = F.when(on_host & path.startswith(slash + rest), F.lit(rule)).otherwise(fits)
    return fits


def _word_and_mask(key: Column, level: int, words: int) -> tuple[Column, Column]:
    """The 64-bit word of a filter that holds ``key``, and the bits that ``key`` sets in it."""
    bits = F.xxhash64(key, F.lit(level), F.lit(1))
    one = F.lit(1).cast("bigint")
    mask = F.lit(0).cast("bigint")
    for i in range(HASHES):
        place = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, place))
    return F.pmod(F.xxhash64(key, F.lit(level)), F.lit(words)).cast("int"), mask


class BloomLevel:
    """One Bloom filter as an array of 64-bit words, each key with all its bits in one word.

    The words lie in a checkpointed table of one row.  Plans read it as a scalar subquery, so the
    filter is neither part of their text nor the side of a join.
    """

    def __init__(self, keys: DataFrame, count: int, level: int):
        self.level = level
        self.size = max(1, math.ceil(count * BITS_PER_KEY / 64))
        word, mask = _word_and_mask(F.col("key"), level, self.size)
        empty = keys.sparkSession.range(self.size).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("bigint").alias("bits"))
        words = keys.select(word.alias("word"), mask.alias("bits")).union(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        # Chunks of words first, so that the last task only joins a few long arrays.
        chunks = words.groupBy(F.floor(F.col("word") / CHUNK_WORDS).alias("place")).agg(_in_order("word", "bits").alias("bits"))
        self.words = materialize(chunks.agg(F.flatten(_in_order("place", "bits")).alias("words")))

    def may_contain(self, key: Column) -> Column:
        word, mask = _word_and_mask(key, self.level, self.size)
        return F.get(self.words.scalar(), word).bitwiseAND(mask) == mask


def _in_order(place: str, value: str) -> Column:
    return F.transform(F.array_sort(F.collect_list(F.struct(place, value))), lambda s: s[value])


class FilterCascade:
    """Exact membership of listed keys for every key of a closed universe.

    The first level encodes the listed keys.  Each further level encodes the keys that
    the level before lets through wrongly, in turn unlisted and listed ones, until none
    is left.  The level at which a key first fails tells whether it is listed.

    ``marked`` has each key of the universe once, as ``key``, and whether it is ``listed``.
    """

    def __init__(self, marked: DataFrame):
        self.levels: list[BloomLevel] = []
        members, others = marked.filter("listed"), marked.filter("not listed")
        while count := members.count():
            level = BloomLevel(members, count, len(self.levels))
            self.levels.append(level)
            members, others = others.filter(level.may_contain(F.col("key"))), members

    def contains(self, key: Column) -> Column:
        """True where ``key`` is listed; null keys are not."""
        found = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            found = F.when(level.may_contain(key), found).otherwise(F.lit(i % 2 == 1))
        return F.coalesce(found & key.isNotNull(), F.lit(False))


class SplitCascade:
    """Filter cascades for slices of the keys, so that no filter outgrows memory however long the list is.

    ``universe`` and ``listed`` have one string column.  Nulls are ignored; repeats don't
    matter; listed keys outside the universe are answered rightly too.  The answer holds
    for keys of the universe: others may be taken for listed.
    """

    def __init__(self, universe: DataFrame, listed: DataFrame):
        universe, listed = universe.toDF("key").dropna(), listed.toDF("key").dropna()
        marked = materialize(
            universe.withColumn("listed", F.lit(False))
            .union(listed.withColumn("listed", F.lit(True)))
            .groupBy("key")
            .agg(F.max("listed").alias("listed"))
        )
        size = marked.agg(F.count_if("listed").alias("listed"), F.count("*").alias("keys")).first()
        # The second level holds up to one in 25 of all keys.
        self.slices = max(1, math.ceil(max(size["listed"], size["keys"] / 25) / SLICE_KEYS))
        self.cascades = [FilterCascade(marked.filter(self._slice(F.col("key")) == i)) for i in range(self.slices)]

    def _slice(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(-1)), F.lit(self.slices))

    def mark(self, df: DataFrame, key: str, output: str) -> DataFrame:
        """``df`` with a boolean column telling whether ``key`` is listed.

        Each slice of the rows is read with its own filters; no row is shuffled.
        """
        parts = [
            df.filter(self._slice(F.col(key)) == i).withColumn(output, cascade.contains(F.col(key)))
            for i, cascade in enumerate(self.cascades)
        ]
        return reduce(DataFrame.union, parts)


def judge_urls(
    pages: DataFrame,
    block: Sequence[str],
    allow: Sequence[str],
    listed_hosts: DataFrame,
    url_col: str = "url",
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest fitting rule decides; where none fits, hosts in ``listed_hosts`` are
    blocked and all others allowed.  Existing columns of those names are replaced.
    Null urls have empty host and path and are allowed unless the list holds the empty host.
    """
    pages = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    cascade = SplitCascade(pages.select("host").distinct(), listed_hosts)
    rule = matching_rule(F.col("host"), F.col("path"), [*block, *allow])
    pages = cascade.mark(pages.withColumn("rule", rule), "host", "_listed")
    verdict = (
        F.when(F.col("rule").isin(list(block)), "block")
        .when(F.col("rule").isNotNull() | ~F.col("_listed"), "allow")
        .otherwise("block")
    )
    return pages.withColumn("verdict", verdict).drop("_listed")
