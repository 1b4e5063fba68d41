"""URL filter: rules for known sites, and character language models for all other URLs.

The URLs that the rules settle train two variable-order Markov models over
characters, one of allowed and one of blocked URLs. Another URL is judged by the
difference of its log-likelihoods under the two, divided by its length, against a
threshold calibrated on rule-settled URLs that the models have not seen.

The models are a table with a row for each run of characters in the URLs. It grows with the
input, so URLs are scored by joining their runs of characters to it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.saved import saved
from sentiflow.sources.tables import read_table

# Characters that the models tell apart. Capitals count as small letters, and all others as one more symbol.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789:/.-_~?=#&%"
ORDER = 5
HOLD_OUT = 5
SCORE_BINS = 1000
# Weights are whole multiples of this part, so that their sums do not depend on the order.
WEIGHT_PARTS = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``where`` is a host and the start of a path, as in ``example.com/en/``."""

    where: str
    allow: bool

    @property
    def host(self) -> str:
        return self.where.partition("/")[0]

    @property
    def path(self) -> str:
        return self.where[len(self.host):]


RULES = (Rule("com/", True), Rule("example.com/en/", False), Rule("www.example.com/en/", True),
         Rule("net/es/", False), Rule("net/fr/", False))


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in small letters; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that fits the host or a parent domain and the start of the path, else null."""
    found = [F.when((F.concat(F.lit("."), host).endswith("." + r.host)) & path.startswith(r.path), F.lit(r.where))
             for r in sorted(rules, key=lambda r: -len(r.where))]
    return F.coalesce(*found, F.lit(None).cast("string"))


def _symbols(url: str, order: int) -> Column:
    """The URL as an array of symbol numbers, after ``order`` marks of the start."""
    other = len(SYMBOLS)
    # Each known character becomes one of a run of code points, so its number is a subtraction.
    run = "".join(chr(0x100 + i) for i in range(other))
    text = F.regexp_replace(F.translate(url, _UPPER, _LOWER), f"[^{re.escape(SYMBOLS)}]", chr(0x100 + other))
    letters = F.filter(F.split(F.translate(text, SYMBOLS, run), ""), lambda c: c != "")
    return F.concat(F.array_repeat(F.lit(other).cast("long"), order), F.transform(letters, lambda c: (F.ascii(c) - 0x100).cast("long")))


def _grams(symbols: str, order: int) -> Column:
    """For each symbol of the URL, the number made of the ``order`` symbols before it and itself."""
    base = len(SYMBOLS) + 1

    def gram(_: Column, i: Column) -> Column:
        code = F.get(symbols, i)
        for k in range(1, order + 1):
            code = code * base + F.get(symbols, i + k)
        return code

    return F.transform(F.slice(symbols, order + 1, F.size(symbols)), gram)


def _model(counts: DataFrame, grams: DataFrame, order: int) -> DataFrame:
    """``gram, weight`` of each of ``grams``: log-probability of the gram's last symbol when allowed, less that when blocked.

    Each order is interpolated with the next shorter one, which weighs as much as the
    context has had different successors (Witten-Bell smoothing).
    """
    base = len(SYMBOLS) + 1
    kinds = ("allow", "block")
    own = counts.groupBy("gram").agg(*(F.sum(F.when(F.col("allowed") == F.lit(k == "allow"), F.col("n")).otherwise(0)).alias(k) for k in kinds))
    grid = grams.select("gram", *(F.lit(1.0 / base).alias(f"p_{k}") for k in kinds))
    for k in range(order + 1):
        size = base ** (k + 1)
        seen = own.groupBy((F.col("gram") % size).alias("last")).agg(*(F.sum(c).alias(c) for c in kinds))
        contexts = seen.groupBy(F.floor(F.col("last") / base).alias("context")).agg(
            *(F.sum(c).alias(f"all_{c}") for c in kinds), *(F.count_if(F.col(c) > 0).alias(f"kinds_{c}") for c in kinds))
        joined = (grid.withColumn("last", F.col("gram") % size).withColumn("context", F.floor(F.col("last") / base))
                  .join(seen, "last", "left").join(contexts, "context", "left"))
        grid = joined.select("gram", *(F.coalesce(F.try_divide(
            F.coalesce(c, F.lit(0)) + F.col(f"kinds_{c}") * F.col(f"p_{c}"), F.col(f"all_{c}") + F.col(f"kinds_{c}")), f"p_{c}").alias(f"p_{c}")
            for c in kinds))
    return grid.select("gram", F.round(F.log(F.col("p_allow") / F.col("p_block")) * WEIGHT_PARTS).cast("long").alias("weight"))


def _threshold(scored: DataFrame) -> float:
    """The score that best parts allowed from blocked URLs, each class weighing the same."""
    low, high = scored.agg(F.min("score"), F.max("score")).first()
    if low is None or low == high:
        return 0.0
    width = (high - low) / SCORE_BINS
    bins = scored.groupBy(F.least(F.floor((F.col("score") - low) / width), F.lit(SCORE_BINS - 1)).alias("bin")).agg(
        *(F.sum(F.when(F.col("allowed") == F.lit(k), F.col("n")).otherwise(0)).alias(c) for c, k in (("good", True), ("bad", False)))).collect()
    good, bad = sum(b.good for b in bins), sum(b.bad for b in bins)
    if not good or not bad:
        return 0.0
    gain = [0.0] * SCORE_BINS
    for b in bins:
        gain[b.bin] = b.bad / bad - b.good / good
    parted = list(accumulate(gain, initial=0.0))
    # Of equally good places, the middle one.
    best = [i for i, g in enumerate(parted) if g > max(parted) - 1e-9]
    return low + (best[0] + best[-1]) / 2 * width


def judge_urls(pages: DataFrame, url_col: str = "url", rules: tuple[Rule, ...] = RULES, order: int = ORDER) -> DataFrame:
    """The input's rows as ``record``, with ``host, path, rule, score, allowed``.

    ``score`` is the log-likelihood difference per character, higher for URLs like the
    allowed ones; ``allowed`` is the rule's answer, or the models' where no rule fits.
    An empty or null URL has the score 0. Without rule-settled URLs of both kinds, the
    models say nothing and what no rule fits is allowed.
    """
    host, path = url_host(url_col), url_path(url_col)
    rows = pages.select(F.struct("*").alias("record"), F.coalesce(url_col, F.lit("")).alias("url"),
                        host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    settled = F.col("rule").isin([r.where for r in rules if r.allow])
    rows = rows.withColumn("url_hash", F.xxhash64("url"))
    urls = rows.groupBy("url_hash", "url", settled.alias("allowed")).agg(F.count("*").alias("n"))
    held_out = F.pmod("url_hash", F.lit(HOLD_OUT)) == 0
    grams = saved(urls.select("url_hash", "allowed", "n", _symbols("url", order).alias("symbols"))
                  .select("url_hash", "allowed", "n", F.explode(_grams("symbols", order)).alias("gram")), "url-grams")
    counts = saved(grams.where(F.col("allowed").isNotNull() & ~held_out).groupBy("allowed", "gram").agg(F.sum("n").alias("n")), "gram-counts")
    if counts.select("allowed").distinct().count() < 2:
        return rows.select("record", "host", "path", "rule", F.lit(0.0).alias("score"),
                           F.coalesce(settled, F.lit(True)).alias("allowed"))
    model = saved(_model(counts, grams.select("gram").distinct(), order), "url-model")
    scores = saved(grams.join(model, "gram").groupBy("url_hash", "allowed", "n").agg(
        (F.sum("weight") / F.count("*") / WEIGHT_PARTS).alias("score")), "url-scores")
    limit = _threshold(scores.where(F.col("allowed").isNotNull() & held_out))
    scored = rows.join(scores.select("url_hash", "score"), "url_hash", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    return scored.select("record", "host", "path", "rule", "score",
                         F.coalesce(settled, F.col("score") >= limit).alias("allowed"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages to allow or block by their URL."""
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
    return judged.select("record.page_id", "host", "path", "rule",
                         F.when(F.col("allowed"), "allow").otherwise("block").alias("verdict"), "score")
