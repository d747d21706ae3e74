"""Groups of documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

One minus the Jaccard similarity is a metric, so a few pivots can stand for a whole region:
documents near the same pivot are linked through it, and two documents whose distances to a
pivot differ by more than the threshold need no comparison.  Documents without a common
shingle all lie at the same distance from each other, where no pivot can part them.  Regions
are therefore formed around shingles: of each document its rarest ones, as many as a partner
must share at least one of.  Most documents have so many shingles of their own that they
enter no region at all, and those of a passage that many texts quote come last.

Inside a region every member is compared with the pivots.  The region is finished when all
members that were no pivots themselves are connected.  Else a few members of its largest group
are the next pivots, then the outsiders, up to 64 times as many in each round, and only documents
inside the triangle inequality's window are compared with them.  No link between groups can be missed, and a
region of many copies costs a few comparisons a member.

Texts that share a passage and nothing else meet in many regions.  A short signature of each
set, the parity of its shingles in 1,024 cells, tells most of them apart before their sets
are moved: two signatures never differ in more cells than the sets differ in shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.components import connected_components
from flowsight.llm.repeat_sketch import COMMON, build_sketch, sketch_bits
from flowsight.llm.words import text_blocks, window_hashes, word_hashes
from flowsight.session import discard, saved

SHINGLE = 5
PERCENT = 80
_KEYS_PER_BYTE = 0.18
_FIRST_PIVOTS = 8
_MORE_PIVOTS = 64
_PARITY_BITS = 10


def near_duplicates(docs: DataFrame, most_sketch_bits: int = 28) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id bigint, text).

    Letters A-Z count as a-z.  A text with fewer than five words is one shingle; a null or
    blank text has none and is linked with nothing.  ``component_id`` is the smallest doc_id
    that links lead to.  Rows with a null doc_id get a null component and link nothing; rows
    that repeat a doc_id each keep their own row and share their links.

    The sketch of repeated shingles takes at most 2^(``most_sketch_bits`` - 3) bytes on the
    driver and in each worker.  A corpus that overfills it is joined just as exactly, with
    more documents in the regions.
    """
    texts = docs.select("doc_id", "text")
    known = texts.filter("text is not null and doc_id is not null")
    sketch = build_sketch(known.select("text"), _shingle_keys, sketch_bits(known, _KEYS_PER_BYTE, most_sketch_bits), depth=1, most=COMMON, flush=2_000_000)
    shared = docs.sparkSession.sparkContext.broadcast(sketch)
    del sketch

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sizes, keys, rare, sets, parities, shares = [], [], [], [], [], []
            for own in shingle_sets(block.column("text")):
                sizes.append(len(own))
                keys.append(blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                region = own[shared.value.maybe_repeated(own)]
                alone = len(own) - len(region)
                region = region[np.argsort(shared.value.maybe_common(region), kind="stable")]
                region = region[: max(0, len(own) - (PERCENT * len(own) + 99) // 100 + 1 - alone)]
                rare.append(region.view(np.int64) if len(region) else None)
                sets.append(own.view(np.int64) if len(region) else None)
                parities.append(_parity(own) if len(region) else None)
                shares.append(len(own) - alone)
            longs = pa.list_(pa.int64())
            columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), *(pa.array(x, longs) for x in (rare, sets, parities))]
            names = ["doc_id", "n_shingles", "set_key", "regions", "shingles", "parity", "shared"]
            yield pa.record_batch([block.column("doc_id"), *columns, pa.array(shares, pa.int64())], names)

    schema = "doc_id bigint, n_shingles bigint, set_key binary, regions array<bigint>, shingles array<bigint>, parity array<bigint>, shared bigint"
    described = saved(texts.mapInArrow(describe, schema), "shingle-sets")
    shared.destroy()
    sized = saved(described.select("doc_id", "n_shingles", "set_key"), "set-sizes")
    sets = described.filter("set_key is not null and doc_id is not null")
    distinct = sets.filter("regions is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"),
        F.any_value("n_shingles").alias("n"),
        F.any_value("regions").alias("regions"),
        F.any_value("shingles").alias("shingles"),
        F.any_value("parity").alias("parity"),
        F.any_value("shared").alias("shared"),
    )
    distinct = saved(distinct.drop("set_key"), "distinct-sets")
    discard(described)
    sets = sized.filter("set_key is not null and doc_id is not null")
    classes = sets.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    # A repeated doc_id can belong to several sets; it ties all of them together.
    several = sets.groupBy("doc_id").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).filter("low < high")
    ties = sets.select("doc_id", "set_key").join(several.select("doc_id"), "doc_id").join(classes, "set_key")
    links = _links(distinct).union(ties.select("doc_id", "first_id"))
    groups = connected_components(links)
    discard(distinct)
    named = classes.join(groups, classes.first_id == groups.id, "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id")
    )
    return sized.join(named, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def shingle_sets(text: pa.LargeStringArray) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    words, first = word_hashes(text, ignore_case=True)
    windows = window_hashes(words, SHINGLE)
    for begin, end in zip(first[:-1], first[1:]):
        if end - begin >= SHINGLE:
            yield np.unique(windows[begin : end - SHINGLE + 1])
        else:
            yield window_hashes(words[begin:end], int(end - begin)) if end > begin else windows[:0]


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For each cell, as one bit, whether an odd number of the shingles fall into it."""
    counts = np.bincount((shingles >> np.uint64(64 - _PARITY_BITS)).astype(np.int64), minlength=1 << _PARITY_BITS)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def _shingle_keys(block: pa.RecordBatch) -> np.ndarray:
    return np.concatenate(list(shingle_sets(block.column("text"))))


def _links(sets: DataFrame) -> DataFrame:
    """Enough links (a, b) between ``sets`` (id, n, shared, regions, shingles, parity) to connect each group."""
    listed = saved(sets.select("id", F.explode("regions").alias("region")), "listed")
    regions = listed.groupBy("region").agg(F.min("id").alias("pivot"), F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("same"))
    sizes = sets.select("id", "n", "shared")
    # Copies share many shingles that nobody else has; one region does for all with the same members.
    regions = regions.filter("size > 1").groupBy("pivot", "size", "same").agg(F.min("region").alias("region"))
    members = listed.join(regions.select("region", "pivot"), "region").join(sizes, "id")
    members = saved(members.join(sizes.toDF("pivot", "pivot_n", "pivot_shared"), "pivot"), "regions")
    discard(listed)
    pairs = members.filter("id <> pivot").filter(_may_link("", "pivot_")).select("id", "pivot").distinct()
    near = saved(_distances(pairs, sets), "distances")
    links = near.filter("near").select(F.col("id").alias("a"), F.col("pivot").alias("b"))
    # Members that cannot link with their pivot have no distance, and no window either.
    members = members.join(near.select("id", "pivot", "distance"), ["id", "pivot"], "left").drop("pivot_n", "pivot_shared")
    members = saved(members.withColumn("served", F.col("id") == F.col("pivot")), "regions")
    wanted = 0
    while True:
        groups = connected_components(links)
        labelled = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        main = (
            labelled.filter("not served")
            .groupBy("region")
            .agg(F.mode("component", True).alias("main"), F.min("component").alias("low"), F.max("component").alias("high"))
            .filter("low < high")
            .select("region", "main")
        )
        # Copies meet in many regions: those with one pivot and one largest group become one.
        merged = labelled.join(main, "region").groupBy(F.xxhash64("main", "pivot").alias("region"), "main", "pivot", "id")
        same_in_all = [F.min(c).alias(c) for c in ("n", "shared", "distance", "component")]
        merged = merged.agg(*same_in_all, F.bool_and("served").alias("served"))
        open_members = saved(merged.join(sets.select("id", "parity"), "id"), "regions")
        if open_members.isEmpty():
            return links
        # A few more members of the largest group find most of the others; those left are pivots next.
        able = open_members.filter(f"not served and component {'<>' if wanted else '='} main")
        share = able.groupBy("region").agg((F.lit(float(wanted or _FIRST_PIVOTS)) / F.count("*")).alias("share"))
        draw = F.pmod(F.xxhash64("id", F.lit(wanted)), F.lit(1 << 20)) / float(1 << 20)
        next_pivots = saved(able.join(share, "region").filter(draw < F.col("share")), "pivots")
        wanted = max(1, wanted) * _MORE_PIVOTS
        p, m = next_pivots.alias("p"), open_members.alias("m")
        in_window = "p.component <> m.component and coalesce(abs(p.distance - m.distance), 0) <= 0.2000001"
        pairs = p.join(m, "region").filter(f"{in_window} and {_may_link('p.', 'm.')} and {_signatures_alike('p.', 'm.')}")
        pairs = pairs.select(F.col("m.id").alias("id"), F.col("p.id").alias("pivot")).distinct()
        found = _distances(pairs, sets).filter("near").select(F.col("id").alias("a"), F.col("pivot").alias("b"))
        links = saved(links.union(found), "links")
        served = next_pivots.select("id", "region", F.lit(True).alias("now"))
        members = open_members.drop("component", "main", "parity").join(served, ["id", "region"], "left")
        members = saved(members.withColumn("served", F.col("served") | F.col("now").isNotNull()).drop("now"), "regions")


def _may_link(a: str, b: str) -> str:
    """Whether two sets can be similar enough, by their sizes ``n`` and how many of their shingles others may share."""
    return f"{100 + PERCENT} * least({a}shared, {b}shared) >= {PERCENT} * ({a}n + {b}n)"


def _signatures_alike(a: str, b: str) -> str:
    """Whether two signatures differ in no more cells than sets that link can differ in shingles.

    Sets of n and m shingles that differ in d have a similarity of (n + m - d) / (n + m + d).
    """
    cells = f"zip_with({a}parity, {b}parity, (x, y) -> bit_count(x ^ y))"
    return f"{100 + PERCENT} * aggregate({cells}, 0, (total, bits) -> total + bits) <= {100 - PERCENT} * ({a}n + {b}n)"


def _distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (id, pivot) with their Jaccard distance and whether they are near enough to link."""
    pairs = saved(pairs, "pairs")
    # Only the sets of these pairs are moved.
    a = sets.select("id", F.col("shingles").alias("x")).join(pairs.select("id").distinct(), "id", "left_semi")
    b = sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("y"))
    b = b.join(pairs.select("pivot").distinct(), "pivot", "left_semi")
    both = F.size(F.array_intersect("x", "y")).cast("bigint")
    counted = pairs.join(a, "id").join(b, "pivot").select("id", "pivot", both.alias("both"), (F.size("x") + F.size("y")).alias("sizes"))
    union = F.col("sizes") - F.col("both")
    return counted.select("id", "pivot", (1 - F.col("both") / union).alias("distance"), (100 * F.col("both") >= PERCENT * union).alias("near"))
