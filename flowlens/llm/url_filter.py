"""Judge urls by host and path rules, and by a list of hosts held in a cascade of Bloom filters.

The first filter holds the listed hosts, the second those unlisted hosts of the corpus that the first lets
through by mistake, the third the listed ones that the second lets through, and so on until a filter
makes no mistake.  For every host of the corpus the cascade then answers exactly, without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import add_columns, shared_table

BITS_PER_KEY, HASHES = 10, 4
MOST_LISTED = 2_000_000         # hosts in one cascade (2.5 MB); a longer list is dealt over several by a hash


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """(rule, verdict) for columns ``host`` and ``path``; null if no rule fits.

    A rule such as ``example.org/de/`` fits its host and all subdomains where the path starts with its path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules.items(), key=lambda r: (len(r[0]), r[0])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + path))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def places(level: int, bits: int) -> Column:
    """The bits that column ``key`` sets in the filter of this level."""
    return F.array(*[F.pmod(F.xxhash64("key", F.lit(level), F.lit(k)), F.lit(bits)) for k in range(HASHES)])


def cascade(listed: DataFrame, universe: DataFrame) -> list[tuple[np.ndarray, int]]:
    """Filters (bytes, number of bits) that tell the keys of ``listed`` from all others of ``universe``; both have column ``key``."""
    universe = shared_table(universe.distinct().join(listed.distinct().withColumn("on", F.lit(True)), "key", "left")
                            .withColumn("on", F.coalesce("on", F.lit(False))), "keys")
    inside, outside = universe.where("on").select("key"), universe.where("not on").select("key")
    filters: list[tuple[np.ndarray, int]] = []
    while (n := inside.count()) or not filters:
        bits = max(64, n * BITS_PER_KEY)
        level = len(filters)
        size = -(-bits // 8)
        parts = inside.select(F.explode(places(level, bits)).alias("bit")).groupBy(
            F.expr("cast(bit div 8 as int)").alias("at")).agg(F.bit_or(F.expr("shiftleft(1, cast(bit % 8 as int))")).alias("byte"))
        table = parts.toArrow()
        held = np.zeros(size, np.uint8)
        held[table["at"].to_numpy()] = table["byte"].to_numpy()
        filters.append((held, bits))
        missed = shared_table(_passing(outside, held, level, bits), "keys")
        inside, outside = missed, inside
    return filters


def _passing(keys: DataFrame, held: np.ndarray, level: int, bits: int) -> DataFrame:
    def make(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list]]:
        at = batch.column(batch.schema.get_field_index("places")).flatten().to_numpy().reshape(-1, HASHES)
        yield 0, len(batch), [pa.array(_set(held, at))]

    return add_columns(keys.withColumn("places", places(level, bits)), "passes boolean", make, ["key"]).where("passes").select("key")


def _set(held: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ((held[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(1)


def is_listed(df: DataFrame, filters: list[tuple[np.ndarray, int]]) -> DataFrame:
    """Add ``listed``: whether column ``key``, one of the cascade's universe, is listed."""
    levels = range(len(filters))

    def make(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list]]:
        listed, open_ = np.zeros(len(batch), bool), np.ones(len(batch), bool)
        for level in levels:
            at = batch.column(batch.schema.get_field_index(f"_at{level}")).flatten().to_numpy().reshape(-1, HASHES)
            open_ &= _set(filters[level][0], at)
            listed[open_] = level % 2 == 0      # held by this filter, unless a later one says otherwise
        yield 0, len(batch), [pa.array(listed)]

    return add_columns(df.withColumns({f"_at{k}": places(k, filters[k][1]) for k in levels}), "listed boolean", make, df.columns)


def judge_urls(pages: DataFrame, rules: dict[str, str], listed: DataFrame) -> DataFrame:
    """``pages`` with host, path, the longest fitting ``rule`` (else null) and ``verdict`` (allow or block).

    ``rules`` maps texts such as ``example.org/de/`` to verdicts.  Where none fits, pages whose host is in
    ``listed`` (column host) are blocked and all others allowed.  Null urls and urls without ``://`` have an
    empty host and path, which no rule fits.  Columns with the new names are replaced.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    rule, verdict = longest_rule(rules)
    judged = pages.withColumns({"rule": rule, "verdict": verdict}).select(F.struct("*").alias("page"), F.xxhash64("host").alias("key"))
    listed = listed.where("host is not null").select(F.xxhash64("host").alias("key")).distinct()
    cascades = -(-listed.count() // MOST_LISTED) or 1
    share = lambda df, k: df.where(F.pmod("key", F.lit(cascades)) == k) if cascades > 1 else df
    found = [is_listed(share(judged, k), cascade(share(listed, k), share(judged.select("key"), k))) for k in range(cascades)]
    by_list = F.coalesce("page.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return reduce(DataFrame.unionAll, found).select("page.*", by_list.alias("by_list")).drop("verdict").withColumnRenamed("by_list", "verdict")


def hosts_named(pages: DataFrame, words: list[str]) -> DataFrame:
    """Hosts of ``pages`` with one of ``words`` between the dots and hyphens of their name."""
    hosts = pages.select(host_and_path(F.col("url"))[0].alias("host")).distinct()
    return hosts.where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words))))
