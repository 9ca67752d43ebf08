"""Similarity join of documents on their sets of word n-grams.

A document's n-grams are put in the order of their identifiers, and that order
is cut into blocks at fixed positions: more blocks than the items in which two
linked sets of this size can differ. Linked sets then agree in at least one
whole block, so an index of blocks finds every link, and all entries whose
blocks disagree are skipped unread. Equal sets are joined before, and answers
within an index list are derived from its most typical set (see ``similar``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.graph import components
from tickbars.llm.similar import links_in_lists
from tickbars.llm.storage import NO_ID, document_key, stored, table
from tickbars.llm.textblocks import LOWER, MIX, blocks, joined, scramble, shifted, text_bytes, word_ids, words

INDEX = "doc long, tag long, n_shingles long, one long, two long, keys array<array<long>>, spares array<int>, shape binary"
SIZE_STEP = 1.5          # ratio of the sizes at which blocks are laid out anew
SHAPE_BITS = 7           # a shape counts a set's items by so many bits of theirs


def word_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct word n-grams as sorted identifiers. A text with
    fewer words has all of them as one item, one without words has none."""
    data, offsets = text_bytes(column)
    for i, j in blocks(offsets):
        part, at = LOWER[data[offsets[i]:offsets[j]]], offsets[i:j + 1] - offsets[i]
        starts, ends = words(part, at)
        ids = word_ids(part, starts, ends)
        first = np.searchsorted(starts, at)
        grams = ids
        for k in range(1, n):
            grams = joined(grams, shifted(ids, k))
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= n:
                yield np.unique(grams[a:b - n + 1].view(np.int64))
            elif b > a:
                whole = np.uint64(b - a)
                for x in ids[a:b]:
                    whole = joined(np.array([whole], np.uint64), np.array([x], np.uint64))[0]
                yield np.array([whole], np.uint64).view(np.int64)
            else:
                yield np.zeros(0, np.int64)


class Layout:
    """How many blocks sets of a size are cut into."""

    def __init__(self, share: tuple[int, int]):
        self.share = share
        self.from_size = [1]

    def _blocks(self, group: int) -> tuple[int, int]:
        """Number of blocks, and spare ones among them. If the smaller of two
        linked sets is in this group, they agree in more blocks than are spare,
        so a set with no more empty ones than that needn't list these."""
        good, all_ = self.share
        largest = self._begin(group + 1) - 1
        apart = (largest + largest * all_ // good) * (all_ - good) // (all_ + good)
        spare = (apart > 1) + apart // 8
        return apart + 1 + spare, spare

    def _begin(self, group: int) -> int:
        while len(self.from_size) <= group:
            last = self.from_size[-1]
            # A linked partner is in the same group or the next.
            self.from_size.append(max(int(last * SIZE_STEP), last * self.share[1] // self.share[0]) + 1)
        return self.from_size[group]

    def groups(self, size: int) -> list[tuple[int, int, int]]:
        """(group, blocks, spare) that a set of ``size`` is indexed under: its own,
        and the one below if a linked set could be in there."""
        group = 0
        while self._begin(group + 1) <= size:
            group += 1
        out = [(group, *self._blocks(group))]
        if group and -(-size * self.share[0] // self.share[1]) < self._begin(group):
            out.append((group - 1, *self._blocks(group - 1)))
        return out


def _indexed(n: int, share: tuple[int, int]):
    """Size, identifier and index keys of each text's set."""
    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout, known = Layout(share), {}
        for batch in batches:
            size, one, two, keys, spares, shape = [], [], [], [], [], []
            for items in word_sets(batch.column(2), n):
                size.append(len(items))
                counts = np.bincount((items.view(np.uint64) >> np.uint64(64 - SHAPE_BITS)).astype(np.int64), minlength=1 << SHAPE_BITS)
                shape.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
                total = np.zeros(len(items) + 1, np.uint64)
                np.cumsum(scramble(items.view(np.uint64)), out=total[1:])
                one.append(total[-1])
                two.append(np.bitwise_xor.reduce(scramble(items.view(np.uint64) ^ MIX)) if len(items) else np.uint64(0))
                own = []
                if len(items):
                    if len(items) not in known:
                        known[len(items)] = [(g, np.linspace(-2.0 ** 63, 2.0 ** 63, k + 1)[1:-1].astype(np.int64), np.arange(k, dtype=np.uint64), spare)
                                             for g, k, spare in layout.groups(len(items))]
                    for group, cuts, block, spare in known[len(items)]:
                        ends = np.r_[0, np.searchsorted(items, cuts), len(items)]
                        filled = ends[1:] > ends[:-1]
                        # Agreement may lie in empty blocks that the other set leaves out.
                        spare -= len(block) - filled.sum()
                        if spare < 0:
                            spare, filled = 0, np.ones_like(filled)
                        sums = total[ends[1:]] - total[ends[:-1]] + scramble(block * np.uint64(1000) + np.uint64(group))
                        own.append((scramble(sums[filled]), spare))
                keys.append([k for k, _ in own])
                spares.append([2 * spare + k for k, (_, spare) in enumerate(own)])
            parts = [k for own in keys for k in own]
            flat = np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)
            lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum([len(k) for k in parts])].astype(np.int32), pa.array(flat))
            at = np.r_[0, np.cumsum([len(own) for own in keys])].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(size, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)),
                 pa.array(np.array(two, np.uint64).view(np.int64)), pa.ListArray.from_arrays(at, lists),
                 pa.array(spares, pa.list_(pa.int32())), pa.array(shape, pa.binary())],
                names=["doc", "tag", "n_shingles", "one", "two", "keys", "spares", "shape"])
    return index


def _shapes_allow(share: tuple[int, int]):
    """Keep pairs that may link: sets differ in at least as many items as their
    shapes do."""
    def filtered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, 1 << SHAPE_BITS).astype(np.int32)
                          for k in ("shape", "centre_shape"))
            sizes = batch.column("size").to_numpy() + batch.column("centre_size").to_numpy()
            may = np.abs(one - other).sum(axis=1) * (share[1] + share[0]) <= sizes * (share[1] - share[0])
            yield batch.select(["member", "centre", "keep"]).filter(pa.array(may))
    return filtered


def _families(docs: DataFrame, n: int, share: tuple[int, int]) -> DataFrame:
    """``doc``, ``tag``, ``n_shingles`` and ``first``, the smallest (doc, tag)
    of the component, of every document; without words ``first`` is NULL."""
    texts = docs.select(*document_key(), "text")
    index = stored(texts.mapInArrow(_indexed(n, share), INDEX), "sets-index")
    # Equal sets are one class, which its smallest document stands for.
    classes = stored(index.filter("n_shingles > 0").groupBy("one", "two").agg(F.min(F.struct("doc", "tag")).alias("first")), "sets-classes")
    spoken = index.join(classes, ["one", "two"]).filter(F.struct("doc", "tag") == F.col("first"))
    parts = spoken.select("one", "spares", F.posexplode("keys").alias("part", "list"))
    lists = parts.select(F.explode("list").alias("list"), F.col("one").alias("member"), F.col("spares")[F.col("part")].alias("spare"))

    def contents_of(members: DataFrame) -> DataFrame:
        rows = classes.join(members, classes["one"] == members["member"]).select("first.*", "member")
        return texts.join(rows, ["doc", "tag"]).select("member", F.col("text").alias("content")).dropDuplicates(["member"])

    def likely(pairs: DataFrame) -> DataFrame:
        shapes = spoken.select(F.col("one").alias("member"), F.col("n_shingles").alias("size"), "shape")
        both = pairs.join(shapes, "member").join(shapes.toDF("centre", "centre_size", "centre_shape"), "centre")
        return both.mapInArrow(_shapes_allow(share), "member long, centre long, keep boolean")

    roots = components(links_in_lists(lists, contents_of, partial(word_sets, n=n), share, likely))
    classes = classes.join(roots, F.col("one") == F.col("node"), "left").select("one", "two", "first", F.coalesce("root", "one").alias("root"))
    smallest = classes.groupBy("root").agg(F.min("first").alias("first"))
    classes = classes.select("one", "two", "root").join(smallest, "root").select("one", "two", "first")
    return index.select("doc", "tag", "n_shingles", "one", "two").join(classes, ["one", "two"], "left").drop("one", "two")


def similar_documents(docs: DataFrame, n: int = 3, share: tuple[int, int] = (9, 10)) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document: the
    smallest id that links reach from it, itself included.

    Two documents link if their sets of lower-cased word n-grams have a Jaccard
    similarity of at least ``share``. Texts without words, NULL among them,
    link with nothing. Repeated rows share a component. A row without an id
    gets the smallest id it reaches, or NULL. Items are told apart by 64-bit
    identifiers.
    """
    return _families(docs, n, share).select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_shingles",
                                            F.nullif(F.coalesce("first.doc", "doc"), F.lit(NO_ID)).alias("component_id"))


def one_of_each_family(docs: DataFrame, n: int = 5, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """The rows of ``docs`` that have the smallest id of their component, as
    ``similar_documents`` finds it. Texts without words all stay; of rows with
    equal id and text one stays."""
    stay = _families(docs, n, share).filter(F.col("first").isNull() | (F.struct("doc", "tag") == F.col("first"))).select("doc", "tag").distinct()
    rows = docs.select(*document_key(), F.struct(*docs.columns).alias("_row")).join(stay, ["doc", "tag"])
    return rows.dropDuplicates(["doc", "tag"]).select("_row.*")


def document_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of documents that share nine tenths of their three-word
    sequences, over the whole corpus."""
    return similar_documents(table(spark, tables_dir, "documents"))
