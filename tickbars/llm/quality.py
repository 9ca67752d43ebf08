"""Quality rules: text statistics, then an n-gram likelihood ratio.

Hashed character n-grams are counted once in trusted documents and once in the
whole corpus. A document's score is the mean log ratio of the two multinomials
over its n-grams: text that looks like the trusted documents scores near or
above 0, and text made of things they lack scores far below.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.storage import table
from tickbars.llm.textblocks import (BYTE_CODES, IS_SPACE, MIX, blocks, joined, scramble, shifted, text_bytes,
                                     word_ids, words)

SLOT_BITS = 16           # n-grams of a size have 2**SLOT_BITS slots at least
SLOTS_EACH = 4           # slots for each distinct n-gram of the corpus at least
SAMPLE_BITS = 6          # distinct n-grams are counted on one in 2**SAMPLE_BITS
SIZES = (2, 4)           # bytes of the n-grams
PRIOR = 1.0              # added to each slot's count
MIN_WORDS = 50
MAX_REPEATED = 0.5
KEEP_TRUSTED = 0.995     # share of trusted documents that pass the threshold
MARGIN = 0.5             # how much further below the median the threshold lies
HELD_OUT = 0.2           # share of them that only sets the threshold
SENT_IDS = 10_000_000    # ids of documents that every executor may hold

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: places where one starts, and its identifier."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    codes, size = BYTE_CODES[data], 1
    while size < max(SIZES):
        codes = joined(codes, shifted(codes, size))
        size *= 2
        if size in SIZES:
            at = np.flatnonzero(np.arange(len(data)) + size <= ends)
            yield at, codes[at] * MIX


def _slots(data: np.ndarray, offsets: np.ndarray, n_slots: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: places where one starts, and its slot of ``n_slots``,
    a power of two."""
    shift = np.uint64(65 - n_slots.bit_length())
    for at, grams in _grams(data, offsets):
        yield at, (grams >> shift).astype(np.int64)


def _row_sums(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(marks) + 1, marks.dtype if marks.dtype.kind == "f" else np.int64)
    np.cumsum(marks, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated_lines(text: bytes) -> int:
    seen, repeats = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            repeats += 1
        elif line.split(None, 1):
            seen.add(line)
    return repeats


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The ``STATISTICS`` of each row of a block."""
    rows = len(offsets) - 1
    starts, ends = words(data, offsets)
    row = np.searchsorted(offsets, starts, side="right") - 1
    n_words = np.bincount(row, minlength=rows)
    chars = _row_sums(~IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets)
    symbols = _row_sums(SYMBOLS[data], offsets)
    raw = data.tobytes()
    lines = np.array([_repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], dtype=np.int64)
    # A window of three words, told apart by row; those seen twice cover words.
    ids = word_ids(data, starts, ends)
    three = joined(joined(ids, shifted(ids, 1)), shifted(ids, 2)) ^ scramble(row.astype(np.uint64))
    inside = np.zeros(len(ids), bool)
    inside[:-2] = row[:-2] == row[2:]
    at = np.flatnonzero(inside)
    order = np.argsort(three[at], kind="stable")
    ranked = three[at][order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(ids), bool)
    for k in range(3):
        covered[at[twice] + k] = True
    repeated = np.bincount(row[covered], minlength=rows)
    return [n_words, chars, symbols, lines, repeated]


def _sampled_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct n-grams of the largest size in each block, of those sampled."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        for i, j in blocks(offsets):
            *_, (_, grams) = _grams(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            # Slots come from the high bits, the sample from mixed ones.
            mixed = scramble(grams)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(mixed[mixed >> np.uint64(64 - SAMPLE_BITS) == 0]).view(np.int64))], names=["gram"])


def slots_for(docs: DataFrame) -> int:
    """Slots for the n-grams of ``docs``: few of them share one, however many
    there are."""
    distinct = docs.select("text").mapInArrow(_sampled_grams, "gram long").distinct().count() << SAMPLE_BITS
    return 1 << max(SLOT_BITS, (SLOTS_EACH * distinct - 1).bit_length())


def _count(n_slots: int):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(SIZES), n_slots), np.int64)
        for batch in batches:
            good = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = text_bytes(batch.column(1))
            for i, j in blocks(offsets):
                part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
                own = np.repeat(good[i:j], np.diff(at))
                for k, (place, slot) in enumerate(_slots(part, at, n_slots)):
                    np.add.at(counts[0, k], slot, 1)
                    np.add.at(counts[1, k], slot[own[place]], 1)
        flat = counts.reshape(2, -1)
        used = np.flatnonzero(flat[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[0][used]), pa.array(flat[1][used])],
                                         names=["slot", "raw", "trusted"])
    return count


def by_id(ids: DataFrame) -> DataFrame:
    """``ids`` to join with documents: sent to the texts, which are hundreds of
    times larger, rather than shuffling these. Beyond ``SENT_IDS`` ids, Spark chooses."""
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids


def likelihood_ratios(docs: DataFrame, trusted: DataFrame | np.ndarray) -> np.ndarray:
    """Log ratio of the trusted and the raw multinomial for each n-gram size
    and slot. ``trusted`` holds ids (``doc_id``). Counts cover every document;
    the table grows with the distinct n-grams."""
    n_slots = slots_for(docs)
    if isinstance(trusted, np.ndarray):
        trusted = docs.sparkSession.createDataFrame(trusted, ["doc_id"])
    own = by_id(trusted.select("doc_id").distinct().withColumn("own", F.lit(True)))
    marked = docs.select(F.col("doc_id").cast("long"), "text").join(own, "doc_id", "left")
    rows = (marked.select(F.coalesce("own", F.lit(False)), "text").mapInArrow(_count(n_slots), "slot long, raw long, trusted long")
            .groupBy("slot").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toArrow())
    counts = np.zeros((2, len(SIZES) * n_slots))
    for own, name in zip(counts, ("raw", "trusted"), strict=True):
        own[rows["slot"].to_numpy()] = rows[name].to_numpy()
    counts = counts.reshape(2, len(SIZES), -1) + PRIOR
    share = counts / counts.sum(axis=2, keepdims=True)
    return np.log(share[1] / share[0]).astype(np.float32)


def _score(data: np.ndarray, offsets: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    total, n = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
    for k, (place, slot) in enumerate(_slots(data, offsets, ratios.shape[1])):
        value = np.zeros(len(data))
        value[place] = ratios[k][slot]
        total += _row_sums(value, offsets)
        n += np.maximum(np.diff(offsets) - SIZES[k] + 1, 0)
    return total / np.maximum(n, 1)


def quality_scores(docs: DataFrame, ratios: np.ndarray, statistics: bool = True) -> DataFrame:
    """All columns of ``docs`` with ``score`` and, if asked for, the text
    statistics. NULL text counts as empty: all zeros."""
    names = docs.columns
    added = [*(STATISTICS if statistics else ()), "score"]
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(names.index("text")))
            found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in added[:-1]] + [[np.zeros(0)]]
            for i, j in blocks(offsets):
                part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
                new = [*(text_statistics(part, at) if statistics else ()), _score(part, at, shared.value)]
                for own, values in zip(found, new, strict=True):
                    own.append(values)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(np.concatenate(x)) for x in found)],
                                             names=[*names, *added])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields]
    return docs.mapInArrow(score, ", ".join([*fields, *(f"{x} long" for x in added[:-1]), "score double"]))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled as good and not toxic, with ``place``, a hash
    that puts them in a random order, the same in every run."""
    good = labels.filter("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long")).distinct()
    # 53 bits, which a double holds exactly.
    return good.withColumn("place", F.shiftright(F.xxhash64("doc_id"), 11))


def rate_quality(docs: DataFrame, labels: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Judge every document: ``columns`` of it (all by default) with the text
    statistics, ``score``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words, or with more
    than ``MAX_REPEATED`` of their words in repeated three-word windows. The
    rest is kept if its score reaches a threshold a little below the one that
    ``KEEP_TRUSTED`` of the trusted documents held out reach. Without trusted documents only the base rules
    judge. Columns named like a result are replaced by it. NULL and empty texts fail; repeated rows get equal results.
    """
    trusted = trusted_documents(labels)
    threshold = -np.inf
    ratios = np.zeros((len(SIZES), 1 << SLOT_BITS), np.float32)
    n = trusted.count()
    if n:
        # The order is random, so both parts are alike.
        counted = int(n * (1 - HELD_OUT)) or n
        last = trusted.agg(F.percentile_approx("place", (counted - 0.5) / n, 100_000)).first()[0]
        ratios = likelihood_ratios(docs, trusted.filter(F.col("place") <= last))
        held_out = trusted.filter(F.col("place") > last) if counted < n else trusted
        sample = docs.select(F.col("doc_id").cast("long"), "text").join(by_id(held_out.select("doc_id")), "doc_id", "left_semi")
        sample = sample.filter(F.length("text") >= 2 * MIN_WORDS)
        reached = quality_scores(sample, ratios, statistics=False).agg(F.percentile_approx("score", [0.5, 1 - KEEP_TRUSTED], 100_000)).first()[0]
        threshold = reached[1] - MARGIN * (reached[0] - reached[1]) if reached else -np.inf
    added = {*STATISTICS, "score", "base_failed", "kept"}
    names = [c for c in columns or docs.columns if c not in added]
    others = F.struct(F.lit(0).alias("_"), *(c for c in names if c != "text")).alias("_row")
    rated = quality_scores(docs.select(others, "text"), ratios)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (rated.select(*(F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in names),
                         *STATISTICS, "score", failed.alias("base_failed"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= F.lit(float(threshold)))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    return rate_quality(docs, labels, ["doc_id"]).select("doc_id", *STATISTICS, "base_failed", "kept", "score")
