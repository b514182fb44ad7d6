"""URL filters: host and path rules, then a list of blocked pages.

The list can hold billions of urls.  A blocked Bloom filter of fixed size lets
most pages pass without a shuffle; only possible hits go through an exact join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (verdict, host, path): host and all its subdomains, paths with this start.
Rule = tuple[str, str, str]
#: 64-bit words of a filter block; a key sets one bit in each.
WORDS = 8
#: Copies of the url list in the exact join, so that one very common url is spread over tasks.
SALTS = 8


def _rest(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What lies between ``://`` and the path, A-Z lower-cased; empty without ``://`` or for null."""
    return F.translate(F.regexp_extract(_rest(url), r"^([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty without ``://`` or for null."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, fragment, ``www.``, default port or closing slash;
    tracking parameters dropped, the others sorted.  Null where the url has no host."""
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^www\.", ""), r":(80|443)$", "")
    query = F.regexp_extract(_rest(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)")))
    tail = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), r"(\.html)?/*$", ""), tail))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, both null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, rule_host, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        name = F.when(fits, rule_host + start).otherwise(name)
        verdict = F.when(fits, what).otherwise(verdict)
    return name, verdict


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    """The bit that a key sets in each word of its block."""
    spread = F.xxhash64(key, F.lit("bits"))
    places = (F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(WORDS))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]


def bloom_blocks(keys: DataFrame, column: str, blocks: int) -> DataFrame:
    """Blocked Bloom filter of a column: at most ``blocks`` rows of 512 bits each."""
    marks = keys.select(_block(F.col(column), blocks).alias("block"), *(b.alias(f"w{i}") for i, b in enumerate(_bits(F.col(column)))))
    return marks.groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)))


def filter_pages(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule], blocks: int = 1 << 15) -> DataFrame:
    """Judge every page url by rules, then by a list of blocked urls.

    ``listed`` has a column url.  A page is blocked when its canonical url
    equals a listed one, unless a rule decides first.  The filter's size is
    bounded by ``blocks`` (64 bytes each, 2 MB by default), which makes its
    broadcast safe for a list of any length: a fuller filter only passes more
    pages on to the exact join, which removes its false positives.

    Returns page_id, host, path, rule, verdict (allow or block) and
    possible_hit (what the filter said).  Null or malformed urls have no host,
    fit no rule and are allowed; repeated rows each get a row; an empty list
    blocks nothing.  Other columns are ignored.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), canonical_url(F.col("url")).alias("canonical"))
    judged = judged.withColumns({"rule": rule, "ruled": verdict})

    targets = listed.select(canonical_url(F.col("url")).alias("target")).where(F.col("target").isNotNull()).distinct()
    bloom = bloom_blocks(targets, "target", blocks)
    tested = judged.withColumns({"slot": _block(F.col("canonical"), blocks)} | {f"b{i}": b for i, b in enumerate(_bits(F.col("canonical")))})
    hit = F.col("slot") == F.col("block")
    for i in range(WORDS):
        hit = hit & (F.col(f"w{i}").bitwiseAND(F.col(f"b{i}")) != 0)
    hit = hit & F.col("canonical").isNotNull() & F.col("ruled").isNull()
    tested = tested.join(F.broadcast(bloom), hit, "left").select(
        "page_id", "host", "path", "rule", "ruled", "canonical", F.col("block").isNotNull().alias("possible_hit")
    )

    clear = tested.where(~F.col("possible_hit")).withColumn("found", F.lit(False))
    salted = targets.select(
        F.col("target").alias("canonical"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), F.lit(True).alias("found")
    )
    exact = (
        tested.where("possible_hit")
        .withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
        .join(salted, ["canonical", "salt"], "left")
    )
    cols = ["page_id", "host", "path", "rule", "ruled", "possible_hit"]
    both = clear.select(*cols, "found").unionByName(exact.select(*cols, F.coalesce("found", F.lit(False)).alias("found")))
    return both.select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("found"), "block").otherwise("allow")).alias("verdict"),
        "possible_hit",
    )
