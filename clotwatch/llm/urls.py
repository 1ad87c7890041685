"""Allow and block rules for URLs, joined by one sorted sweep.

A host is turned round (``en.example.com`` becomes ``com|example|en|``), so a
host and its subdomains are one interval of sorted keys. URLs and rules are cut
at the same key bounds, sorted, and swept once; a stack holds the rules whose
interval contains the current URL. Cost does not depend on how many rules there
are per URL, and neither side is broadcast.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_END = "\x01"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _host_key(host: Column) -> Column:
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), _END), F.lit(_END)))


def judge_urls(
    urls: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow",
    keys_per_part: int = 60,
) -> DataFrame:
    """The verdict of the longest fitting rule for every URL.

    ``rules`` has host, path and verdict. A rule fits its host and all its
    subdomains if the URL's path starts with the rule's path. The rule with the
    longest host and path together wins; of equally long ones, that with the
    longer host, then the later one by host, path and verdict. Returns the id,
    host, path, rule (host and path in one string, null if none fits) and
    verdict (``default`` if none fits). Every input row yields one row, also
    those with null ids or URLs and repeated ones. A rule without a host fits
    nothing; a null path counts as empty.

    Part bounds come from a sample whose size follows the number of parts, so a
    host that holds most URLs is spread over many parts by path and id.
    """
    url = F.col(url_column)
    pages = urls.select(F.col(id_column).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    host_key = _host_key(F.col("host"))
    sort_key = F.concat(host_key, F.lit("\x02"), F.col("path"), F.lit("\x02"), F.hex(F.xxhash64("id")))
    pages = pages.select("id", "host", "path", host_key.alias("key"), sort_key.alias("place"))
    parts = 4 * int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _bounds(pages, parts, keys_per_part)

    @F.pandas_udf("int")
    def part_of(place: pd.Series) -> pd.Series:
        return place.map(lambda x: bisect_right(bounds, x)).astype("int32")

    rule = rules.select(
        F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    ).filter("host != ''").distinct()
    key = _host_key(F.col("host"))
    first, last = part_of(key), part_of(F.concat(key, F.lit("\U0010ffff")))
    placed_rules = rule.withColumn("key", key).withColumn("part", F.explode(F.sequence(first, last)))
    both = pages.select(
        part_of(F.col("place")).alias("part"), "key", F.lit(1).alias("kind"), "place", "id", "host", "path",
        F.lit(None).cast("string").alias("verdict"),
    ).unionByName(placed_rules.select(
        "part", "key", F.lit(0).alias("kind"), F.col("key").alias("place"),
        F.lit(None).cast(pages.schema["id"].dataType).alias("id"), "host", "path", "verdict",
    ))
    ordered = both.repartition("part").sortWithinPartitions("part", "key", "kind", "place").drop("place")
    id_type = pages.schema["id"].dataType.simpleString()
    swept = ordered.mapInPandas(
        lambda it: _sweep(it, default), f"id {id_type}, host string, path string, rule string, verdict string"
    )
    return swept.withColumnRenamed("id", id_column)


def _bounds(pages: DataFrame, parts: int, keys_per_part: int) -> list[str]:
    """Sort keys that cut the pages into even parts; their number follows ``parts``, not the data."""
    total = pages.count()
    if not total:
        return []
    share = min(1.0, parts * keys_per_part / total)
    keys = sorted(r.place for r in pages.select("place").sample(share, seed=7).toLocalIterator())
    return sorted({keys[len(keys) * i // parts] for i in range(1, parts)}) if keys else []


def _sweep(batches: Iterator[pd.DataFrame], default: str) -> Iterator[pd.DataFrame]:
    """Walk the sorted rows; the stack holds the rules of the current host and the domains above it."""
    part, stack = None, []
    for batch in batches:
        kept, rules, verdicts = [], [], []
        columns = (batch[c].tolist() for c in ("part", "key", "kind", "host", "path", "verdict"))
        for i, (now, key, kind, host, path, verdict) in enumerate(zip(*columns, strict=True)):
            if now != part:
                part, stack = now, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if kind == 0:
                if not stack or stack[-1][0] != key:
                    stack.append((key, []))
                stack[-1][1].append((len(host) + len(path), len(host), host, path, verdict))
                continue
            best = max((r for _, level in stack for r in level if path.startswith(r[3])), default=None)
            kept.append(i)
            rules.append(best[2] + best[3] if best else None)
            verdicts.append(best[4] if best else default)
        out = batch.iloc[kept][["id", "host", "path"]]
        yield out.assign(rule=pd.Series(rules, out.index, dtype=object), verdict=pd.Series(verdicts, out.index, dtype=object))
