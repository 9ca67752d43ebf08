"""Removal of long strings that occur earlier in the corpus.

The order of suffixes is refined bucket by bucket, as in suffix-array
construction with bucket pointers, but only as deep as the string length asked
for and only where a bucket holds more than one suffix:

* The identifier of a string's bucket is made from the identifiers of its
  parts at later offsets (1, 2, 4 and so on up to all 100 bytes), so each refinement
  reuses the one before, and no text is compared.
* Strings that start near each other are handled as one run around a common
  anchor, the 24-byte gram of the string with the smallest identifier. Equal
  strings have equal anchors. A run whose anchor's bucket has no second member
  is finished; a run that occurs earlier as a whole is removed as a whole.
* Only runs that agree in part are cut into shorter runs and refined again,
  down to single strings.

Rows are keyed by bucket and shuffled by Spark; texts are shuffled only for
documents with runs left to refine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.storage import discard, document_key, stored, table
from tickbars.llm.textblocks import BYTE_CODES, blocks, joined, scramble, shifted, text_bytes

LENGTH = 100             # bytes of the strings compared
GRAM = 24                # bytes of an anchor
WIDTHS = (LENGTH - GRAM + 1, 8, 1)   # starts in a run, round by round
STRETCH = 400_000        # bytes handled at once in a task

RUN = "core long, whole long, doc long, tag long, lo long, hi long, anchor long"
NAMES = [x.split()[0] for x in RUN.split(", ")]


def _stretches(offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Rows i to j with the places where strings may start (a to b) and the end
    of the text needed for them; a long row comes in several stretches."""
    for i, j in blocks(offsets, STRETCH):
        a, b = int(offsets[i]), int(offsets[j])
        step = STRETCH if b - a > STRETCH else max(b - a, 1)
        for s in range(a, b, step):
            yield i, j, s, min(s + step, b), min(s + step + 2 * LENGTH, b) if step == STRETCH else b


def _bucket_ids(data: np.ndarray, lengths: set[int]) -> dict[int, np.ndarray]:
    """Bucket identifiers, by string length, of the strings at each place
    where one fits."""
    ids, size, out = BYTE_CODES[data], 1, {}
    while True:
        for length in lengths:
            if size <= length < 2 * size:
                out[length] = joined(ids[:len(data) - length + 1], ids[length - size:])
        if 2 * size > max(lengths):
            return out
        ids = joined(ids[:-size], ids[size:])
        size *= 2


def _anchors(grams: np.ndarray) -> np.ndarray:
    """For each string start, the place of its smallest gram, the first if tied."""
    low = np.uint64((1 << 24) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while size < WIDTHS[0]:
        step = min(size, WIDTHS[0] - size)
        if step >= len(least):
            break
        least = np.r_[np.minimum(least[:-step], least[step:]), least[-step:]]
        size += step
    return (least & low).astype(np.int64)


def _runs(ids: dict[int, np.ndarray], width: int, lo: np.ndarray, hi: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of what all strings of a run share, and of all its text."""
    back = (anchor - lo).astype(np.uint64)
    end = anchor - (anchor - hi) // width * width
    core = ids[LENGTH + 1 - width][end] + scramble((anchor - end).astype(np.uint64))
    if width == 1:
        return core, core
    whole = joined(ids[LENGTH][lo], ids[LENGTH][hi]) + scramble(back * np.uint64(256) + (hi - lo).astype(np.uint64))
    return core, whole


def _batch(core: np.ndarray, whole: np.ndarray, *rest: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)), *map(pa.array, rest)], names=NAMES)


def _first_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text: neighbouring strings with one anchor."""
    for batch in batches:
        doc, tag = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        data, offsets = text_bytes(batch.column(2))
        for i, j, a, b, end in _stretches(offsets):
            part = data[a:end]
            if len(part) < LENGTH:
                continue
            lengths = np.minimum(offsets[i + 1:j + 1], end) - np.maximum(offsets[i:j], a)
            row = np.repeat(np.arange(i, j), lengths)
            start = np.flatnonzero(np.arange(a, end) + LENGTH <= offsets[row + 1])
            start = start[start < b - a]
            start = start[start + LENGTH <= end - a]
            if not len(start):
                continue
            ids = _bucket_ids(part, {GRAM, LENGTH})
            anchor, row = _anchors(ids[GRAM])[start], row[start]
            cut = np.flatnonzero((anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])) + 1
            first, last = np.r_[0, cut], np.r_[cut, len(start)] - 1
            lo, hi, anchor, row = start[first], start[last], anchor[first], row[first]
            core, whole = _runs(ids, WIDTHS[0], lo, hi, anchor)
            base = offsets[row] - a
            yield _batch(core, whole, doc[row], tag[row], lo - base, hi - base, anchor - base)


def _shorter_runs(width: int):
    """Cut the runs listed beside each text into runs of ``width`` starts."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, tag = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            data, offsets = text_bytes(batch.column(2))
            runs = batch.column(3)
            row = np.repeat(np.arange(len(doc)), runs.value_lengths().to_numpy())
            lo, hi, anchor = (x.to_numpy(zero_copy_only=False) + offsets[row] for x in runs.flatten().flatten())
            # The last starts of a run are nearest to its anchor or behind it.
            near, far = (anchor - hi) // width, (anchor - lo) // width
            each = np.repeat(np.arange(len(lo)), far - near + 1)
            k = np.arange(len(each)) - np.repeat(np.cumsum(far - near + 1) - (far - near + 1), far - near + 1) + near[each]
            row, anchor = row[each], anchor[each]
            hi = np.minimum(hi[each], anchor - k * width)
            lo = np.maximum(lo[each], anchor - k * width - width + 1)
            for _, _, a, b, end in _stretches(offsets):
                own = np.flatnonzero((lo >= a) & (lo < b))
                if not len(own):
                    continue
                ids = _bucket_ids(data[a:end], {LENGTH + 1 - width, LENGTH})
                core, whole = _runs(ids, width, lo[own] - a, hi[own] - a, anchor[own] - a)
                base = offsets[row[own]]
                yield _batch(core, whole, doc[row[own]], tag[row[own]], lo[own] - base, hi[own] - base, anchor[own] - base)
    return cut


def _refined(runs: DataFrame, last: bool) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """The runs in buckets of several; of these, those that occur earlier as a
    whole, and those left to refine. ``runs`` is used up."""
    shared = runs.groupBy("core").agg(F.count("*").alias("n")).filter("n > 1").select("core")
    alive = stored(runs.join(shared, "core"), "repeat-buckets")
    discard(runs)
    first = alive.groupBy("core", "whole").agg(F.min(F.struct("doc", "lo")).alias("first"))
    placed = alive.join(first, ["core", "whole"])
    later = placed.filter(F.struct("doc", "lo") > F.col("first")).select("doc", "tag", "lo", (F.col("hi") + LENGTH).alias("end"))
    if last:
        return alive, later, None
    mixed = alive.groupBy("core").agg((F.min("whole") != F.max("whole")).alias("mixed")).filter("mixed").select("core")
    left = placed.filter(F.struct("doc", "lo") <= F.col("first")).join(mixed, "core")
    return alive, later, left.select("doc", "tag", F.struct("lo", "hi", "anchor").alias("run"))


def _without(whole_characters: bool):
    def without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Take the listed spans out of each text."""
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            spans = batch.column(2)
            at = np.r_[0, np.cumsum(spans.value_lengths().fill_null(0).to_numpy())]
            lo, end = (x.to_numpy(zero_copy_only=False) for x in spans.flatten().flatten())
            removed, runs, kept = [], [], []
            for k in range(batch.num_rows):
                text = data[offsets[k]:offsets[k + 1]]
                if at[k] == at[k + 1]:
                    removed.append(0)
                    runs.append(0)
                    kept.append(text.tobytes())
                    continue
                edge = np.zeros(len(text) + 1, np.int32)
                np.add.at(edge, lo[at[k]:at[k + 1]], 1)
                np.add.at(edge, end[at[k]:at[k + 1]], -1)
                gone = np.cumsum(edge[:-1]) > 0
                removed.append(int(gone.sum()))
                runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                if whole_characters:
                    char = np.cumsum((text & 0xC0) != 0x80)
                    gone = (np.bincount(char, weights=gone) > 0)[char]
                kept.append(text[~gone].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                             names=["_row", "n_removed", "n_spans", "kept_bytes"])
    return without


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a 100-byte string that starts earlier: in a
    document with a smaller ``doc_id``, or further ahead in the same one.

    All columns but ``text`` stay; added are ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal runs removed) and ``kept_bytes``. Strings are judged on
    the texts as given and never cross documents. NULL text counts as empty. A
    row without an id comes after all others. Rows that share an id are one
    document's versions: of equal strings at the same place neither is earlier.
    Columns named like a result are replaced. With ``whole_characters``,
    ``kept_bytes`` also lacks the rest of characters that lost some bytes.
    """
    added = {"text", "n_bytes", "n_removed", "n_spans", "kept_bytes"}
    key = document_key()
    texts = docs.select(*key, "text").filter(F.octet_length("text") >= LENGTH)
    runs = stored(texts.mapInArrow(_first_runs, RUN), "repeat-runs")
    found = []
    for width in WIDTHS[1:]:
        alive, later, left = _refined(runs, last=False)
        found.append(stored(later, "repeat-spans"))
        left = left.groupBy("doc", "tag").agg(F.collect_list("run").alias("runs"))
        cut = texts.join(left, ["doc", "tag"]).select("doc", "tag", "text", "runs").mapInArrow(_shorter_runs(width), RUN)
        runs = stored(cut, "repeat-runs")
        discard(alive)
    alive, later, _ = _refined(runs, last=True)
    found.append(stored(later, "repeat-spans"))
    discard(alive)
    spans = found[0].unionByName(found[1]).unionByName(found[2])
    spans = spans.groupBy("doc", "tag").agg(F.collect_list(F.struct("lo", "end")).alias("spans"))
    others = F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c not in added), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    rows = docs.select(*key, others.alias("_row"), "text")
    rows = rows.join(spans, ["doc", "tag"], "left").select("_row", "text", "spans")
    kept = rows.mapInArrow(_without(whole_characters), f"_row {rows.schema['_row'].dataType.simpleString()}, n_removed long, n_spans long, kept_bytes binary")
    return kept.select("_row.*", "n_removed", "n_spans", "kept_bytes").drop("_")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What long repeated strings take up in each document, and a digest of
    the text that is left without them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
