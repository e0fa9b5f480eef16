"""Groups of texts whose sets of word shingles are similar, by prefix filtering.

Two sets can only reach the threshold if they share one of their first shingles in a common order. The order is
rare first, so that passages which many documents share hardly ever make candidates. Not every shingle has to be counted
for that: those with a low hash are, exactly, and come first, and they are just enough to fill the prefixes. The few others
that a short text may need follow by hash. Candidates pass length, positional and suffix filters and are compared once. Part
of the suffix filter runs inside the joins: each set has a bitmap in which every shingle turns one bit over, and two bitmaps
differ in no more bits than their sets in shingles.

A large group of near copies would give a pair for each two members. Since groups are what is asked for, members
of a shingle's list are first compared with one of them, another one for each shingle, and then with the one that
has most links. Only those that
are still outside the list's largest group then meet the rest of the list. No link between two groups is lost by that: it would
join documents that share a prefix shingle and are still apart, and those are all compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.rows import ROW, numbered, saved
from paddock.llm.shingles import SLICE_BYTES, mix, shingle_sets
from paddock.llm.text_units import slices_by_bytes

#: The map of wanted rows has 2 ** 23 bits.
WANTED_BITS = 23
#: Counted shingles for each one in a prefix. More of them give rarer prefixes and take more room in shuffles.
COUNTED_PER_PREFIX = 1.25
#: 64-bit words of a set's bitmap. More words tell larger sets apart before their texts are compared.
BITMAP_WORDS = 8


def _profiles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: size, hashes and bitmap of its set, and in ``low`` the lowest hashes of its shingles, which hold its prefix.

    The first ``counted`` of them are below a limit that is the same for all documents.
    """
    limit = np.uint64(min(int(COUNTED_PER_PREFIX * (100 - percent) / 100 * 2**64), 2**64 - 1))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, 1, SLICE_BYTES):
                sizes, first, second, bitmaps, counted, low = [], [], [], [], [], []
                for s in shingle_sets(part.column(1), words):
                    n = len(s)
                    counted.append(int(np.searchsorted(s, limit)))
                    low.append(s[: max(counted[-1], n - -(-percent * n // 100) + 1)].view(np.int64))
                    sizes.append(n)
                    first.append(s.sum(dtype=np.uint64))
                    second.append(mix(s).sum(dtype=np.uint64))
                    turned = np.bincount((s % np.uint64(64 * BITMAP_WORDS)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
                    bitmaps.append(np.packbits(turned.astype(np.uint8)).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(sizes, pa.int64()),
                        pa.array(np.array(first, np.uint64).view(np.int64)),
                        pa.array(np.array(second, np.uint64).view(np.int64)),
                        pa.array(bitmaps, pa.list_(pa.int64())),
                        pa.array(counted, pa.int64()),
                        pa.array(low, pa.list_(pa.int64())),
                    ],
                    [ROW, "size", "set_a", "set_b", "bitmap", "counted", "low"],
                )

    schema = f"{ROW} long, size long, set_a long, set_b long, bitmap array<long>, counted long, low array<long>"
    return texts.mapInArrow(profile, schema)


def _shared_prefixes(profiles: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``node, size, shingle, place``: the shingles in the prefixes of ``nodes`` that other nodes have too.

    Only counted shingles with company have to find their places: those that a node has alone stand before them.
    """
    low = profiles.join(nodes.select(F.col("node").alias(ROW)), ROW, "left_semi").select(F.col(ROW).alias("node"), "counted", "low")
    low = saved(low, "low-shingles").select("node", "counted", F.posexplode("low").alias("at", "shingle"))
    low = low.select("node", "shingle", F.when(F.col("at") >= F.col("counted"), F.col("at")).alias("after"))
    shared = low.join(low.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shingle")
    shared = shared.join(profiles.select(F.col(ROW).alias("node"), "size", "counted"), "node")
    last_first = Window.partitionBy("node", F.isnull("after")).orderBy(F.desc("n"), F.desc("shingle"))
    place = F.coalesce("after", F.col("counted") - F.row_number().over(last_first)).alias("place")
    return shared.select("node", "size", "shingle", place).where(f"100 * (size - place) >= {percent} * size")


def _possible(percent: int) -> str:
    """Length, positional and bitmap filter: sets of ``size`` and ``size_b`` whose shared shingle stands at ``place`` and
    ``place_b`` share at most the shingles from there on, and those before it in the shorter prefix. They differ in at least
    as many shingles as their bitmaps in bits."""
    turned = " + ".join(f"bit_count(bitmap[{i}] ^ bitmap_b[{i}])" for i in range(BITMAP_WORDS))
    return (
        f"100 * least(size, size_b) >= {percent} * greatest(size, size_b) AND "
        f"{100 + percent} * (least(place, place_b) + least(size - place, size_b - place_b)) >= {percent} * (size + size_b) AND "
        f"{100 + percent} * ({turned}) <= {100 - percent} * (size + size_b)"
    )


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    need = -(-percent * (len(a) + len(b)) // (100 + percent))
    # Suffix filter: parted at one value, the sets share at most the smaller size of each part.
    middle = a[len(a) // 2]
    i, j = np.searchsorted(a, middle), np.searchsorted(b, middle)
    if min(i, j) + min(len(a) - i, len(b) - j) < need:
        return False
    both = np.concatenate([a, b])
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1])) >= need


def _linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (row numbers ``a, b``) whose sets reach the threshold."""
    cell = lambda row: F.pmod(F.xxhash64(row), F.lit(1 << WANTED_BITS))
    rows = pairs.select(F.col("a").alias("row")).union(pairs.select(F.col("b").alias("row")))
    bits = rows.select(cell("row").alias("cell")).groupBy(F.shiftright("cell", 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 AS int))")).alias("bits")
    )
    wanted = np.zeros(1 << (WANTED_BITS - 6), np.int64)
    for r in bits.collect():
        wanted[r.word] = r.bits
    # One row with the whole map goes to all tasks, and texts that no pair needs are left out where they are read.
    wanted = texts.sparkSession.createDataFrame(pa.table({"wanted": pa.array([wanted], pa.list_(pa.int64()))}))
    keyed = texts.select(F.col(ROW).alias("row"), "text", cell(ROW).alias("cell"))
    asked = F.expr("shiftright(wanted[cast(shiftright(cell, 6) AS int)], cast(cell & 63 AS int)) & 1L = 1L")
    some = keyed.join(F.broadcast(wanted), asked).select("row", "text")
    side = lambda name: some.select(F.col("row").alias(name), F.col("text").alias(f"text_{name}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, 3, SLICE_BYTES):
                sets = zip(shingle_sets(part.column(2), words), shingle_sets(part.column(3), words))
                yield part.filter(pa.array([_similar(a, b, percent) for a, b in sets], pa.bool_())).select([0, 1])

    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(compare, "a long, b long")


def similar_groups(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_col: str | None = None,
) -> DataFrame:
    """One row per document: ``_row_number, doc_id, n_shingles, component, component_id``.

    Documents are linked when the shingles they share are at least ``percent`` of those in either; words are runs without
    ASCII white space, with A-Z lower-cased. ``component_id`` is the least id reachable by links and ``component`` a row number
    that its documents share. Documents without words (null texts too) are linked with nothing; equal sets are linked; a null id
    counts only if all ids of its group are null. ``row_col`` names stored row numbers; without it, rows are numbered and stored
    here. Other columns are ignored.
    """
    columns = [F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")]
    texts = docs.select(F.col(row_col).alias(ROW), *columns) if row_col else numbered(docs.select(*columns))
    ids, texts = texts.select(ROW, "doc_id"), texts.select(ROW, "text")
    profiles = saved(_profiles(texts, words, percent), "shingle-profiles")
    # Equal sets are one node, named by its first row.
    same = ["size", "set_a", "set_b"]
    nodes = saved(profiles.where("size > 0").groupBy(*same).agg(F.min(ROW).alias("node")), "distinct-sets")
    lists = saved(_shared_prefixes(profiles, nodes, percent), "prefixes")
    # The node of each list that others meet first: another one for each shingle, found by a plain minimum.
    turned = F.xxhash64("shingle")
    hubs = lists.groupBy("shingle").agg(F.count("*").alias("n"), F.min(F.col("node").bitwiseXOR(turned)).alias("least"))
    hubs = hubs.where("n > 1").select("shingle", F.col("least").bitwiseXOR(turned).alias("hub"))
    bitmaps = profiles.select(F.col(ROW).alias("node"), "bitmap")
    lists = saved(lists.join(hubs, "shingle").join(bitmaps, "node"), "shared-shingles")

    possible = F.expr(_possible(percent))
    other_side = [F.col(name).alias(f"{name}_b") for name in ("size", "place", "bitmap")]
    pair = [F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")]

    def with_hub(members: DataFrame, hubs: DataFrame) -> DataFrame:
        """Pairs of each list's members with its ``hub``."""
        pairs = members.join(hubs, "shingle").where("node <> hub").where(possible)
        return pairs.withColumn("other", F.col("hub")).select(*pair).distinct()

    first = with_hub(lists.where("node <> hub").drop("hub"), lists.where("node = hub").select("shingle", "hub", *other_side))
    first = saved(first, "first-pairs")
    links = saved(_linked(first, texts, words, percent), "first-links")
    # The text that near copies were made from is close to most of them, though they may be far from each other. It is
    # linked with the most hubs by now; let it be the hub of its lists.
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("hub")).union(links.select("b", "a"))
    central = ends.join(lists.select("hub").distinct(), "hub", "left_semi").groupBy("node").count()
    ranked = lists.select("shingle", "node", "size", "place").join(central, "node")
    best = ranked.groupBy("shingle").agg(F.max_by(F.struct("node", "size", "place"), F.struct("count", "node")).alias("best"))
    best = best.select("shingle", "best.*").join(bitmaps, "node").select("shingle", F.col("node").alias("hub"), *other_side)
    second = with_hub(lists.drop("hub"), best).join(first, ["a", "b"], "left_anti")
    second = saved(second, "second-pairs")
    links = saved(links.union(_linked(second, texts, words, percent)), "hub-links")

    groups = connected_components(links)
    placed = lists.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    placed = saved(placed, "placed-shingles")
    # Those outside the largest group of a list: few, once near copies have found each other.
    shares = placed.groupBy("shingle", "group").count().groupBy("shingle").agg(
        F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("groups")
    )
    apart = placed.join(shares.where("groups > 1"), "shingle").where("group <> largest")
    others = placed.select("shingle", F.col("node").alias("other"), *other_side, F.col("group").alias("group_b"))
    rest = apart.join(others, "shingle").where("group <> group_b").where(possible).select(*pair).distinct()
    rest = saved(rest.join(first.union(second), ["a", "b"], "left_anti"), "other-pairs")
    links = links.union(_linked(rest, texts, words, percent))

    members = profiles.select(ROW, *same).join(nodes, same, "left").join(ids, ROW)
    members = members.join(connected_components(links), "node", "left").select(
        ROW, "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "node", ROW).alias("component")
    )
    members = saved(members, "group-members")
    return members.join(members.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component")
