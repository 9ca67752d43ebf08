"""Exact links among sets that candidate lists bring together.

Comparing all pairs of a list grows with the square of its length. Here each
list has one central set, and the answers of the others are derived from it:
a set is known by what it differs in from the centre, and two sets that differ
from it in disjoint items are as far apart as both distances added up. So all
their links run through the member nearest to the middle, and only sets that
share a difference have to be compared with each other, by those differences.
One task does that for a group of up to ``AT_ONCE`` sets. In a larger group, the
sets that share a rare difference become a group of their own, with its own
middle, until all are small enough.

First every set is only compared with its centres, which joins copies and most
families. Differences are looked at only in lists that still hold sets of several
components, and not in lists that are long because many sets share a passage:
sets that are similar also meet in shorter ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.graph import components
from tickbars.llm.storage import discard, stored

#: From a column of contents to each one's distinct items in rising order.
ItemsOf = Callable[[pa.Array], Iterable[np.ndarray]]
PairsFilter = Callable[[DataFrame], DataFrame]

#: Sets of a group that one task compares with each other, and items that it looks at together.
AT_ONCE, ITEMS_AT_ONCE = 500, 1 << 13


def _differences(items_of: ItemsOf):
    """For (member, centre, keep, content, centre_content): sizes, number of
    differing items and, to be kept, the items themselves."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for keep, own, centre in zip(batch.column(2).to_pylist(), items_of(batch.column(3)), items_of(batch.column(4)), strict=True):
                apart = np.setxor1d(own, centre, assume_unique=True)
                sizes.append((len(own), len(centre), len(apart)))
                found.append(apart if keep else apart[:0])
            size, centre_size, distance = np.array(sizes, dtype=np.int64).reshape(-1, 3).T
            ends = np.r_[0, np.cumsum([len(x) for x in found])].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(size), pa.array(centre_size), pa.array(distance),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found) if found else np.zeros(0, np.int64)))],
                names=["member", "centre", "keep", "size", "centre_size", "distance", "apart"])
    return compare


def _with_centres(members: DataFrame, contents_of: Callable[[DataFrame], DataFrame], items_of: ItemsOf, keep: Column, likely: PairsFilter | None = None) -> DataFrame:
    """Every member of a list (list, member, n) compared with the list's centre,
    once for each centre; the differing items are kept where ``keep`` says so."""
    # The centre is the member that agrees with most others.
    weight = members.groupBy("member").agg(F.sum("n").alias("weight"))
    centre = members.join(weight, "member").groupBy("list").agg(F.max(F.struct("weight", -F.col("member"), "member"))["member"].alias("centre"))
    pairs = members.join(centre, "list").filter("member <> centre").groupBy("member", "centre").agg(keep.alias("keep"))
    pairs = stored(likely(pairs) if likely else pairs, "pairs")
    needed = pairs.select("member").unionByName(pairs.select(F.col("centre").alias("member"))).distinct()
    contents = stored(contents_of(needed), "contents")
    both = (pairs.join(contents, "member")
            .join(contents.select(F.col("member").alias("centre"), F.col("content").alias("centre_content")), "centre"))
    compared = stored(both.select("member", "centre", "keep", "content", "centre_content").mapInArrow(
        _differences(items_of), "member long, centre long, keep boolean, size long, centre_size long, distance long, apart array<long>"), "compared")
    discard(pairs, contents)
    return compared


def _undecided(members: DataFrame, tree: DataFrame) -> DataFrame:
    """What is left of the lists (list, member, spare, n) when links have
    joined many of their members, as ``tree`` says: lists with members of several
    components, of which each member leaves out its longest ones."""
    def mixed(rows: DataFrame) -> DataFrame:
        several = rows.groupBy("list").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
        return rows.drop("n").join(several.select("list", "n"), "list")

    rooted = members.join(tree.withColumnRenamed("node", "member"), "member", "left").withColumn("root", F.coalesce("root", "member"))
    longest = Window.partitionBy("member", "spare").orderBy(F.desc("n"), "list")
    return mixed(mixed(rooted).withColumn("rank", F.row_number().over(longest)).filter("rank > spare div 2").drop("rank")).select("list", "member", "n")


def shared_lists(lists: DataFrame) -> DataFrame:
    """The rows of lists with two or more members, and their number ``n``. Every
    row is shuffled once; a long list is counted in a buffer that spills to disk."""
    return lists.withColumn("n", F.count("*").over(Window.partitionBy("list"))).filter("n > 1")


def links_in_lists(lists: DataFrame, contents_of: Callable[[DataFrame], DataFrame], items_of: ItemsOf, share: tuple[int, int],
                   likely: PairsFilter | None = None) -> DataFrame:
    """Links (one, other) that join all sets of a list whose Jaccard similarity
    is at least ``share`` (a fraction as two integers), directly or through
    further links.

    ``lists`` has rows (list, member, spare). If two sets are similar, they are
    together in more than ``spare div 2`` of the lists that one of them has under
    an even ``spare``, or else under an odd one. ``contents_of`` gets a table of
    members and returns one row (member, content) for each. ``likely`` may leave
    out pairs (member, centre) that certainly don't link, before that.
    """
    few, all_ = share[1] - share[0], share[1] + share[0]

    def linked(apart: Column, size: Column, other: Column) -> Column:
        return apart * all_ <= (size + other) * few

    near = linked(F.col("distance"), F.col("size"), F.col("centre_size"))
    members = stored(shared_lists(lists), "lists")
    compared = _with_centres(members, contents_of, items_of, F.lit(False), likely)
    tree = components(compared.filter(near).select(F.col("member").alias("one"), F.col("centre").alias("other")))
    left = stored(_undecided(members, tree), "lists")
    discard(members, compared)
    links = tree.select(F.col("node").alias("one"), F.col("root").alias("other"))

    # Only in lists of three or more is there anything to derive.
    compared = differences = _with_centres(left, contents_of, items_of, F.max("n") > 2)
    discard(left)
    links = links.unionByName(stored(compared.filter(near).select(F.col("member").alias("one"), F.col("centre").alias("other")), "links"))

    # Where some members are far from the centre, they may still link with others.
    compared = compared.filter("keep")
    open_ = compared.groupBy("centre", "centre_size").agg((F.count("*") + 1).alias("n"), F.bool_and(near).alias("done")).filter("n > 2 AND NOT done")
    groups = compared.join(open_.select("centre", "n"), "centre").select(F.col("centre").alias("group"), "n", "member", "size", "apart")
    middle = open_.select("centre", "n", "centre", "centre_size", F.array().cast("array<long>"))
    groups = stored(groups.union(middle), "groups")
    discard(differences)
    return links.unionByName(_links_in_groups(groups, tree, share))


def _all_links(share: tuple[int, int]):
    """For a group (member, size, apart): every set that isn't the first of its
    component, with that one."""
    def link(group: pa.Table) -> pa.Table:
        apart = group["apart"].combine_chunks()
        size, distance = group["size"].to_numpy(), apart.value_lengths().to_numpy()
        item, count = np.unique(apart.flatten().to_numpy(), return_inverse=True, return_counts=True)[1:]
        # Only items that several sets differ in can bring them together.
        several = count > 1
        holder, item = np.repeat(np.arange(len(size)), distance)[several[item]], (np.cumsum(several) - 1)[item[several[item]]]
        common = np.zeros((len(size), len(size)), np.float32)
        for low in range(0, several.sum(), ITEMS_AT_ONCE):
            now = (item >= low) & (item < low + ITEMS_AT_ONCE)
            has = np.zeros((len(size), min(ITEMS_AT_ONCE, several.sum() - low)), np.float32)
            has[holder[now], item[now] - low] = 1
            common += has @ has.T
        between = distance[:, None] + distance - 2 * common.astype(np.int64)
        near = between * (share[1] + share[0]) <= (size[:, None] + size) * (share[1] - share[0])
        np.fill_diagonal(near, True)
        first, before = np.arange(len(size)), None
        while before is None or (first != before).any():
            first, before = np.where(near, first, len(size)).min(axis=1), first
        member, other = group["member"].to_numpy(), first != np.arange(len(size))
        return pa.table({"one": member[other], "other": member[first[other]]})
    return link


def _links_in_groups(groups: DataFrame, tree: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Links that join all similar sets of each group (group, n, member, size,
    apart), where ``apart`` is what a set differs in from something that is the
    same for the whole group. ``groups`` comes from ``stored`` and is discarded."""
    links = None
    while True:
        found = groups.filter(F.col("n") <= AT_ONCE).groupBy("group").applyInArrow(_all_links(share), "one long, other long")
        large = groups.filter(F.col("n") > AT_ONCE)
        last = large.isEmpty()
        if not last:
            led = _led(large, tree, share)
            found = found.unionByName(led.filter("near AND member <> lead").select(F.col("member").alias("one"), F.col("lead").alias("other")))
        found = stored(found, "links")
        links = links.unionByName(found) if links else found
        discard(groups)
        if last:
            return links
        groups = stored(_smaller_groups(led, share), "groups")
        discard(led)


def _led(groups: DataFrame, tree: DataFrame, share: tuple[int, int]) -> DataFrame:
    """The sets of each group with its middle one, ``lead``, whether they are
    ``near`` enough to link with it, and the ``root`` that links have joined them to."""
    few, all_ = share[1] - share[0], share[1] + share[0]
    # What most of a group has in common is left out, and what it lacks is put in.
    common = (groups.select("group", "n", F.explode("apart").alias("item")).groupBy("group", "n", "item").count()
              .filter("2 * count > n").groupBy("group").agg(F.collect_list("item").alias("common")))
    groups = groups.join(common, "group", "left").withColumn("common", F.coalesce("common", F.array().cast("array<long>")))
    groups = groups.withColumn("apart", F.array_union(F.array_except("apart", "common"), F.array_except("common", "apart"))).drop("common")
    groups = groups.join(tree.withColumnRenamed("node", "member"), "member", "left").withColumn("root", F.coalesce("root", "member"))
    moved = stored(groups, "groups")
    lead = moved.groupBy("group").agg(F.min(F.struct((F.size("apart") * all_ - F.col("size") * few).alias("from"), "member", "size", "apart", "root")).alias("lead"))
    between = F.size("apart") + F.size("lead.apart") - 2 * F.size(F.array_intersect("apart", "lead.apart"))
    near = between * all_ <= (F.col("size") + F.col("lead.size")) * few
    led = moved.join(lead, "group").withColumn("near", near).withColumn("root", F.when(F.col("near"), F.col("lead.root")).otherwise(F.col("root")))
    led = stored(led.select("group", "member", "size", "apart", "root", "near", F.col("lead.member").alias("lead")), "groups")
    discard(moved)
    return led


def _smaller_groups(led: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Groups of the sets that share a rare difference, none with more than half
    of the sets of the group that it comes from."""
    few, all_ = share[1] - share[0], share[1] + share[0]
    loose = led.groupBy("group").agg(F.bool_and("near").alias("done")).filter("NOT done").select("group")
    items = led.join(loose, "group").select("group", "member", "size", "root", F.explode("apart").alias("item"))
    # Items that the same sets differ in, like those around one changed word, make one group.
    sets = Window.partitionBy("group", "item")
    items = items.withColumn("n", F.count("*").over(sets)).withColumn("sets", F.bit_xor(F.xxhash64("member")).over(sets))
    # Two sets that differ in few items have one in common among the first few
    # in any order; the rarest come first, so that few sets meet.
    largest = F.col("size") + F.col("size") * share[1] / share[0]
    first = F.slice(F.array_sort(F.collect_list(F.struct("n", "sets", "item"))), 1, (largest * few / all_).cast("int") + 1)
    first = items.groupBy("group", "member", "size", "root").agg(first.alias("first"))
    shared = F.array_distinct(F.transform(F.filter("first", lambda i: i["n"] > 1), lambda i: i["sets"]))
    lists = first.select("group", "member", "root", F.explode(shared).alias("sets"))
    # Sets that links have joined already needn't be compared.
    whole = Window.partitionBy("group", "sets")
    lists = (lists.withColumn("n", F.count("*").over(whole)).withColumn("low", F.min("root").over(whole)).withColumn("high", F.max("root").over(whole))
             .filter("low < high").select("group", "member", "n", F.xxhash64("group", "sets").alias("smaller")))
    return lists.join(led, ["group", "member"]).select(F.col("smaller").alias("group"), "n", "member", "size", "apart")
