"""URL filter: domain rules first, a character language model for the rest.

Two smoothed variable-order Markov models, one of URLs that the rules accept
and one of those they reject, are counted over all URLs that a rule covers.
A URL without a rule is judged by the mean log-likelihood ratio of its
characters, against a threshold that separates the covered URLs best.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.storage import stored, table
from tickbars.llm.textblocks import MIX, MIX2, SHIFT, blocks, text_bytes

#: (verdict, host, path): fits the host, its subdomains, and paths that begin so.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))

ORDERS = 5           # characters of context at most
PRIOR = 2.0          # weight of the shorter context's estimate
ALPHABET = 96.0
UPPER, LOWERED = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://`` or for NULL."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWERED)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), else NULL."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, of, begin in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(begin)
        chosen = F.when(fits, F.struct(F.lit(of + begin).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For contexts of 0 to ORDERS characters: identifiers of the context and of
    the context with its next character. Rows begin with an empty past."""
    at = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    past = np.zeros(len(data), np.uint64)
    codes = data.astype(np.uint64) + np.uint64(1)
    for order in range(ORDERS + 1):
        if order:
            back = np.zeros(len(data), np.uint64)
            back[order:] = codes[:-order]
            back[at < order] = 0
            past = (past + back * MIX2) * MIX
            past ^= past >> SHIFT
        seed = past + np.uint64(order + 1)
        yield seed * MIX, (seed ^ codes * MIX2) * MIX


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by block: how often rejected and accepted URLs have a string."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        accepted = np.asarray(batch.column(1).to_pylist(), dtype=bool)
        for i, j in blocks(offsets):
            part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
            own = np.repeat(accepted[i:j], np.diff(at))
            for grams in _grams(part, at):
                for ids in grams:
                    found, place = np.unique(ids, return_inverse=True)
                    good = np.bincount(place[own], minlength=len(found))
                    every = np.bincount(place, minlength=len(found))
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(every - good), pa.array(good)],
                                                     names=["gram", "rejected", "accepted"])


def url_model(covered: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of all contexts and grams of ``covered`` (text, accepted) in
    rising order, and their counts [class, place]. The table grows with the
    distinct strings of up to ORDERS + 1 characters, and goes to every task."""
    rows = (covered.mapInArrow(_count_grams, "gram long, rejected long, accepted long")
            .groupBy("gram").agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")).toArrow())
    grams = rows["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], np.stack([rows[n].to_numpy()[order] for n in ("rejected", "accepted")]).astype(np.float32)


def _counts(model: tuple[np.ndarray, np.ndarray], ids: np.ndarray) -> np.ndarray:
    """Counts [class, place] of these identifiers, 0 for those not in the model."""
    grams, counts = model
    if not len(grams):
        return np.zeros((2, len(ids)), np.float32)
    at = np.minimum(np.searchsorted(grams, ids), len(grams) - 1)
    return counts[:, at] * (grams[at] == ids)


def _ratios(data: np.ndarray, offsets: np.ndarray, own: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Mean log-likelihood ratio, accepted over rejected, of each row. ``own``
    is 1 or 0 for rows that the counts of that class include, which are taken
    out once, and -1 for others."""
    chance = np.full((2, len(data)), 1 / ALPHABET)
    mine = np.repeat(own, np.diff(offsets))
    for context, gram in _grams(data, offsets):
        contexts, grams = _counts(model, context), _counts(model, gram)
        for side in (0, 1):
            out = mine == side
            n = np.maximum(contexts[side] - out, 0)
            k = np.minimum(np.maximum(grams[side] - out, 0), n)
            chance[side] = (k + PRIOR * chance[side]) / (n + PRIOR)
    total = np.zeros(len(data) + 1)
    np.cumsum(np.log(chance[1]) - np.log(chance[0]), out=total[1:])
    return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def url_ratios(rows: DataFrame, text: str, own: str, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Add ``ratio`` to rows; ``own`` as in ``_ratios``. Empty text has 0."""
    names = rows.columns
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(names.index(text)))
            mine = batch.column(names.index(own)).to_numpy(zero_copy_only=False)
            found = [_ratios(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], mine[i:j], shared.value)
                     for i, j in blocks(offsets)]
            ratio = np.concatenate(found) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ratio)], names=[*names, "ratio"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(score, f"{fields}, ratio double")


def best_threshold(covered: DataFrame, steps: int = 200) -> float:
    """The ratio that separates accepted from rejected rows with the least sum
    of both error rates; 0 if either side is empty. Works on counts for each
    1/steps of the ratio's range, whatever the number of rows."""
    binned = (covered.groupBy(F.greatest(F.lit(-10 * steps), F.least(F.lit(10 * steps), F.floor(F.col("ratio") * steps))).alias("bin"))
              .agg(F.sum(F.col("accepted").cast("long")).alias("good"), F.count("*").alias("all")).toPandas()
              .sort_values("bin"))
    good = binned["good"].to_numpy(float)
    bad = binned["all"].to_numpy(float) - good
    if not good.sum() or not bad.sum():
        return 0.0
    errors = np.r_[0, np.cumsum(good)] / good.sum() + (bad.sum() - np.r_[0, np.cumsum(bad)]) / bad.sum()
    # A cut lies halfway between the filled bins on its sides.
    bins = binned["bin"].to_numpy(float)
    cuts = (np.r_[bins, bins[-1] + 1] + np.r_[bins[0], bins + 1]) / 2 / steps
    best = np.flatnonzero(errors == errors.min())
    return float(cuts[best[len(best) // 2]])


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge the ``url`` of every row; all columns stay.

    Adds host, path, rule (NULL if none fits), ratio (the model's score) and
    verdict. NULL and malformed URLs have an empty host and path and are
    judged by the model at ratio 0. Repeated rows get equal results. Without
    rows that rules cover on both sides, the threshold is 0. Columns named like
    a result are replaced.
    """
    names = [c for c in pages.columns if c not in {"host", "path", "rule", "ratio", "verdict"}]
    rows = pages.select(F.struct(*names).alias("_row"), F.col("url").alias("_url"))
    host, path = url_parts(F.col("_url"))
    rows = rows.select("_row", host.alias("_host"), path.alias("_path"))
    rows = rows.withColumn("_found", rule_of(F.col("_host"), F.col("_path"), rules))
    rows = rows.withColumn("_text", F.concat("_host", "_path"))
    own = F.when(F.col("_found").isNull(), -1).when(F.col("_found.verdict") == "allow", 1).otherwise(0)
    rows = rows.withColumn("_own", own.cast("long"))
    covered = rows.filter("_own >= 0").select("_text", (F.col("_own") == 1).alias("accepted"))
    scored = stored(url_ratios(rows, "_text", "_own", url_model(covered)), "urls")
    threshold = best_threshold(scored.filter("_own >= 0").select("ratio", (F.col("_own") == 1).alias("accepted")))
    by_model = F.when(F.col("ratio") >= threshold, "allow").otherwise("block")
    return scored.select("_row.*", F.col("_host").alias("host"), F.col("_path").alias("path"),
                         F.col("_found.rule").alias("rule"), "ratio",
                         F.coalesce("_found.verdict", by_model).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to crawl or keep, by their URLs alone."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "ratio")
