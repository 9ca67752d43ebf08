"""Removal of lines that repeat, exactly or nearly, across the corpus.

Each distinct line gets a MinHash signature of its character n-grams. Lines
that agree in a whole band of it are candidates, whose exact Jaccard similarity
then decides. Links are joined to components, and of each component only the
first line of the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.graph import components
from tickbars.llm.similar import links_in_lists
from tickbars.llm.storage import discard, document_key, stored, table
from tickbars.llm.textblocks import BYTE_CODES, IS_SPACE, MIX, MIX2, SHIFT, blocks, joined, scramble, shifted, text_bytes

CHARS = 8                # characters of an n-gram
SHARE = (4, 5)           # Jaccard similarity of linked lines
BANDS, DEPTH = 7, 4      # a pair at SHARE meets with 97.5 %, one at 0.9 with 99.9 %

ODD = (scramble(np.arange(1, BANDS * DEPTH + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


#: Powers of an odd number and of its inverse, to compare bytes by their order.
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))


def _powers(of: np.uint64, n: int) -> np.ndarray:
    return np.r_[np.uint64(1), np.full(n, of)].cumprod(dtype=np.uint64)


class Lines:
    """The lines of a block of texts that aren't blank: their row, number in
    the row and identifier, and where their character n-grams are."""

    powers, inverse = _powers(STEP, 1 << 20), _powers(BACK, 1 << 20)

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        breaks = np.flatnonzero(data == 10)
        rows = np.arange(len(offsets) - 1)
        start = np.r_[offsets[:-1], breaks + 1]
        row = np.r_[rows, np.searchsorted(offsets, breaks, side="right") - 1]
        order = np.lexsort((start, row))
        start, row = start[order], row[order]
        last = np.r_[row[1:] != row[:-1], True][:len(row)]
        end = np.r_[start[1:] - 1, offsets[-1]][:len(row)]
        end[last] = offsets[row[last] + 1]
        number = np.arange(len(row)) - np.searchsorted(row, rows)[row]
        some = np.flatnonzero(end > start)
        inked = np.logical_or.reduceat(np.r_[~IS_SPACE[data], False], np.stack([start[some], end[some]], axis=1).ravel())[::2] if len(some) else some
        some = some[inked.astype(bool)]
        self.row, self.number = row[some], number[some]
        start, end = start[some], end[some]

        if len(self.powers) <= len(data):
            Lines.powers, Lines.inverse = _powers(STEP, 2 * len(data)), _powers(BACK, 2 * len(data))
        total = np.r_[np.uint64(0), np.cumsum(BYTE_CODES[data] * self.powers[:len(data)])]
        self.ids = scramble((total[end] - total[start]) * self.inverse[start] + (end - start).astype(np.uint64))

        # Code points, from the bytes of each character.
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        point = data[chars].astype(np.uint64)
        wide = np.flatnonzero(data[chars] >= 0xC0)
        length = np.diff(np.r_[chars, len(data)])[wide]
        for k in (1, 2, 3):
            own = length > k
            point[wide[own]] += data[chars[wide[own]] + k].astype(np.uint64) << np.uint64(8 * k)
        grams, size = point * MIX ^ (point * MIX2 >> SHIFT), 1
        while size < CHARS:
            grams = joined(grams, shifted(grams, size))
            size *= 2
        self.start = np.searchsorted(chars, start)
        count = np.searchsorted(chars, end) - self.start
        # A line shorter than an n-gram is one item: the line itself.
        short = count < CHARS
        grams[self.start[short]] = self.ids[short]
        self.end = self.start + np.maximum(count - CHARS + 1, 1)
        self.grams = grams

    def bands(self, which: np.ndarray) -> np.ndarray:
        """Band keys of the lines ``which``, which is in rising order."""
        bounds = np.stack([self.start[which], self.end[which]], axis=1).ravel()
        values = np.r_[self.grams >> np.uint64(32), np.uint64(0)].astype(np.uint32)
        scaled, keys = np.empty_like(values), np.empty((len(which), BANDS), np.uint64)
        for band in range(BANDS):
            key = np.full(len(which), band + 1, np.uint64)
            for odd in ODD[band * DEPTH:(band + 1) * DEPTH]:
                np.multiply(values, odd, out=scaled)
                key = joined(key, np.minimum.reduceat(scaled, bounds)[::2].astype(np.uint64))
            keys[:, band] = scramble(key)
        return keys


def line_items(column: pa.Array) -> Iterator[np.ndarray]:
    """Distinct character n-grams of texts of one line each."""
    data, offsets = text_bytes(column)
    for i, j in blocks(offsets):
        lines = Lines(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        for a, b in zip(lines.start, lines.end, strict=True):
            yield np.unique(lines.grams[a:b].view(np.int64))


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line that isn't blank; band keys for one of equal lines."""
    for batch in batches:
        doc, tag = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        data, offsets = text_bytes(batch.column(2))
        for i, j in blocks(offsets):
            lines = Lines(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            if not len(lines.ids):
                continue
            which = np.sort(np.unique(lines.ids, return_index=True)[1])
            size = np.zeros(len(lines.ids), np.int32)
            size[which] = BANDS
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines.ids.view(np.int64)), pa.array(doc[i:j][lines.row]), pa.array(tag[i:j][lines.row]), pa.array(lines.number),
                 pa.ListArray.from_arrays(np.r_[0, np.cumsum(size)].astype(np.int32), pa.array(lines.bands(which).view(np.int64).ravel()))],
                names=["line", "doc", "tag", "number", "keys"])


def _kept_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, total = [], []
        for whole, gone in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            lines = [] if whole is None else whole.split("\n")
            total.append(len(lines))
            if gone:
                out = set(gone)
                whole = "\n".join(x for k, x in enumerate(lines) if k not in out)
            text.append(whole)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text, pa.string()), pa.array(total, pa.int64()), batch.column(2)],
                                         names=["_row", "text", "n_lines", "removed_lines"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, with repeated lines taken out of ``text``,
    ``n_lines`` before that, and ``removed_lines`` (their numbers, from 0).

    Lines link if the sets of their 8-character sequences have a Jaccard
    similarity of 0.8 or more; a shorter line links with equal ones. Of lines
    joined by links, the one in the document with the smallest id stays, the
    first if there are several. Blank lines stay, a NULL text stays NULL, and
    rows without an id come last. Copies of a row (equal id and text) get equal
    results and don't remove each other's lines. Columns named like a result
    are replaced. Items and lines are told apart by 64-bit identifiers.
    """
    texts = docs.select(*document_key(), "text")
    lines = stored(texts.mapInArrow(_signed, "line long, doc long, tag long, number long, keys array<long>"), "lines")
    place = F.struct("doc", "number", "tag")
    known = stored(lines.filter(F.size("keys") > 0).groupBy("line").agg(F.min(F.struct(place.alias("at"), "keys")).alias("first"))
                   .select("line", "first.at.*", "first.keys"), "distinct-lines")
    lists = known.select(F.explode("keys").alias("list"), F.col("line").alias("member"), F.lit(0).alias("spare"))

    def contents_of(members: DataFrame) -> DataFrame:
        asked = (known.join(members.withColumnRenamed("member", "line"), "line").groupBy("doc", "tag")
                 .agg(F.collect_list(F.struct("number", "line")).alias("asked")))
        split = texts.join(asked, ["doc", "tag"]).select(F.split("text", "\n").alias("lines"), F.explode("asked").alias("asked"))
        return split.select(F.col("asked.line").alias("member"), F.get("lines", F.col("asked.number").cast("int")).alias("content")).dropDuplicates(["member"])

    roots = components(links_in_lists(lists, contents_of, line_items, SHARE))
    rooted = lines.drop("keys").join(roots, F.col("line") == F.col("node"), "left").withColumn("root", F.coalesce("root", "line"))
    rooted = stored(rooted.select("root", "doc", "tag", "number"), "rooted-lines")
    discard(lines, known)
    first = rooted.groupBy("root").agg(F.min(F.struct("doc", "number")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    gone = (rooted.join(first, "root").filter(F.struct("doc", "number") > F.col("first")).groupBy("doc", "tag")
            .agg(F.array_sort(F.collect_set("number")).alias("gone")))
    names = [c for c in docs.columns if c not in {"n_lines", "removed_lines"}]
    others = F.struct(F.lit(0).alias("_"), *(c for c in names if c != "text")).alias("_row")
    rows = docs.select(*document_key(), others, "text").join(gone, ["doc", "tag"], "left").select("_row", "text", F.coalesce("gone", F.array().cast("array<long>")).alias("gone"))
    kept = rows.mapInArrow(_kept_lines, f"_row {rows.schema['_row'].dataType.simpleString()}, text string, n_lines long, removed_lines array<long>")
    return kept.select(*(F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in names), "n_lines", "removed_lines")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines of each document repeat others of the corpus, and a digest
    of the text without them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", F.size("removed_lines").cast("long").alias("n_removed"), "removed_lines",
                                              F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
