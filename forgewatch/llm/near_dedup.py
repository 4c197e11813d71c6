"""Near-duplicate documents: MinHash candidates, confirmed on whole shingle sets, joined into groups."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgewatch.llm.staging import staged

#: Words in a shingle, and the shared share of two sets (in percent) from which they are linked.
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
#: A pair at a similarity of 0.8 shares none of 30 bands of 5 values with probability 7e-6.
BANDS, BAND_ROWS = 30, 5
#: Centres that a bucket gets in turn, as long as its documents are not all in one group and new links turn up.
ROUNDS = 6
#: A shingle is common from this many documents on.
COMMON = 100
#: Bytes of text whose shingles are counted together.
COUNTED = 32 << 20
#: Shingles that two documents must share among their rarest ones before their whole sets are compared.
SHARED = 4
#: Documents in a block of those that consist of common shingles.
BLOCK = 500

_BINS = BANDS * BAND_ROWS
_RANDOM = np.random.default_rng(20)
#: For each bin, the order in which it looks for a filled bin to copy from.
_PROBES = np.stack([_RANDOM.permutation(_BINS) for _ in range(_BINS)])
_ODD = _RANDOM.integers(0, 2**63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``words``-word shingles of a text.

    A-Z count as lower case; words end at ASCII white space. A shorter text is one
    shingle; a text without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    total = np.zeros(len(found) - width + 1, np.uint64)
    for k in range(width):
        total += hashes[k:len(found) - width + 1 + k] * _ODD[k]
    return np.unique(_mix(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """One-permutation MinHash: the least hash in each of equal ranges of the hash space.

    An empty range copies the value of the first filled one in its own fixed random order,
    so two sets agree in each place with the probability of their similarity.
    """
    bins = ((shingles >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)).astype(np.int64)
    filled, first = np.unique(bins, return_index=True)
    values, full = np.zeros(_BINS, np.uint64), np.zeros(_BINS, bool)
    values[filled], full[filled] = shingles[first], True
    empty = np.flatnonzero(~full)
    source = _PROBES[empty, full[_PROBES[empty]].argmax(axis=1)]
    values[empty] = values[source]
    return values


def _bands(values: np.ndarray) -> np.ndarray:
    rows = values.reshape(BANDS, BAND_ROWS) * _ODD[:BAND_ROWS]
    return _mix(rows.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _ODD[-1]).view(np.int64)


def _rarest(shingles: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, bool]:
    """The shingles of which linked sets share some, and whether common ones would be among them.

    All sets are put in one order, by hash with the common shingles last. Of two sets that
    share ``need`` shingles, the first ``size - need + k`` of each share ``k``. Common
    shingles are left out of the result.
    """
    need = -(-len(shingles) * percent // 100)
    length = len(shingles) - need + min(SHARED, need)
    codes = shingles.astype(np.uint32)
    if len(common):
        at = np.minimum(np.searchsorted(common, codes), len(common) - 1)
        codes = codes[common[at] != codes]
    return codes[:length].view(np.int32), len(codes) < length


def _sketches(words: int, percent: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, rarest, crowded = [], [], [], [], []
            for text in batch.column("text"):
                s = shingle_set(text.as_py(), words)
                sizes.append(len(s))
                keys.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                bands.append(_bands(signature(s)) if len(s) else None)
                rare, full = _rarest(s, common, percent)
                rarest.append(rare)
                crowded.append(full)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(rarest, pa.list_(pa.int32())), pa.array(crowded)],
                ["doc_id", "n_shingles", "set_key", "bands", "rarest", "crowded"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                             ["doc_id", "shingles"])
    return run


def _counts(words: int, parts: int):
    """How many texts of a batch hold each shingle, one row for each of ``parts`` equal ranges of codes."""
    starts = np.arange(1, parts, dtype=np.uint64) * np.uint64(1 << 32) // np.uint64(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words).astype(np.uint32) for text in batch.column("text")]
            codes, held = np.unique(np.concatenate([np.empty(0, np.uint32), *sets]), return_counts=True)
            ends = [0, *np.searchsorted(codes, starts.astype(np.uint32)), len(codes)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(parts), pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes.view(np.int32))),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(held.astype(np.int32)))],
                ["part", "codes", "held"])
    return run


def _often(table: pa.Table) -> pa.Table:
    """The codes that COMMON documents hold, of one range."""
    codes, held = (np.concatenate([c.flatten().to_numpy() for c in table[name].chunks]) for name in ("codes", "held"))
    order = np.argsort(codes, kind="stable")
    codes, held = codes[order], held[order]
    firsts = np.flatnonzero(np.diff(codes, prepend=codes[:1] - 1)) if len(codes) else np.empty(0, np.int64)
    totals = np.add.reduceat(held.astype(np.int64), firsts) if len(codes) else firsts
    return pa.table({"code": pa.array(codes[firsts[totals >= COMMON]], pa.int32())})


def _common_shingles(rows: DataFrame, words: int) -> np.ndarray:
    """Sorted codes of the shingles that at least COMMON documents hold, counted in all documents.

    A code is the low half of a shingle's hash, by which documents are joined later. The
    codes are dealt by range, so each task counts a bounded part of them.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = rows.mapInArrow(_counts(words, 1 + size // COUNTED), "part int, codes array<int>, held array<int>")
    found = counts.groupBy("part").applyInArrow(_often, "code int").toArrow()
    return np.sort(found.column("code").to_numpy().view(np.uint32))


def _labelled(docs: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Add each document's ``component``: its group's, or its own id."""
    return docs.withColumn("component", F.col("doc_id")) if groups is None else docs.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole sets are similar."""
    both = F.size(F.array_intersect("_sa", "_sb"))
    return staged(
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_sa")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_sb")), "b")
        .filter(both * 100 >= (F.size("_sa") + F.size("_sb") - both) * percent).select("a", "b"), "confirmed")


def _links_of_blocks(percent: int):
    """Compare all documents of two blocks (or of one), except those that are in one group by then."""
    def run(table: pa.Table) -> pa.Table:
        ids, block = table["doc_id"].to_numpy(), table["block"].to_numpy()
        component = table["component"].to_numpy().copy()
        sets = table["shingles"].combine_chunks()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        ends = np.cumsum(sizes)
        codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
        held = np.zeros(codes.max() + 1, np.int32)
        second, a, b = np.flatnonzero(block == block.max()), [], []
        for i in np.flatnonzero(block == block.min()):
            near = second[(component[second] != component[i]) & (
                np.minimum(sizes[second], sizes[i]) * 100 >= np.maximum(sizes[second], sizes[i]) * percent)]
            if not len(near):
                continue
            own = codes[ends[i] - sizes[i]:ends[i]]
            held[own] = 1
            both = np.add.reduceat(held[codes], ends - sizes)[near]
            held[own] = 0
            linked = near[both * 100 >= (sizes[near] + sizes[i] - both) * percent]
            joined, first = np.unique(component[linked], return_index=True)
            a += [ids[i]] * len(first)
            b += ids[linked[first]].tolist()
            component[np.isin(component, joined)] = component[i]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _crowded_links(docs: DataFrame, rows: DataFrame, groups: DataFrame | None, words: int, percent: int) -> DataFrame:
    """Links between the groups of documents that consist of common shingles, all compared block by block.

    Linked sets differ in size by less than one step of a geometric scale, so a block holds
    documents of one step and meets the blocks of the same and the next steps only.
    """
    def step(size):
        return F.floor(F.log(size.cast("double")) / -log(percent / 100 - 1e-9)).alias("step")

    crowded = staged(docs.filter("crowded").select("doc_id", "n_shingles").distinct(), "crowded")
    blocks = crowded.groupBy(step(F.col("n_shingles"))).agg(F.ceil(F.count("*") / BLOCK).alias("_blocks"))
    others = blocks.select("step", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("part")).select(
        F.struct("step", "part").alias("_other"), F.explode(F.array(*[F.col("step") + d for d in (-1, 0, 1)])).alias("step"))
    sets = rows.join(crowded.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(
        _sets(words), "doc_id long, shingles array<long>").filter(F.size("shingles") > 0)
    placed = _labelled(sets, groups).withColumn("step", step(F.size("shingles"))).join(blocks, "step").withColumn(
        "_own", F.struct("step", F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).alias("part"))).join(others, "step")
    block = F.xxhash64("_own").alias("block")
    return staged(placed.select("doc_id", "shingles", "component", block, F.least("_own", "_other").alias("_one"),
                                F.greatest("_own", "_other").alias("_two")).groupBy("_one", "_two").applyInArrow(
        _links_of_blocks(percent), "a long, b long"), "confirmed")


def _rare_links(docs: DataFrame, rows: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the groups of documents that share some of their rarest shingles."""
    listed = _labelled(docs.select("doc_id", "n_shingles", "rarest"), groups).select(
        "doc_id", "n_shingles", "component", F.explode("rarest").alias("shingle")).repartition("shingle")
    one, two = (listed.select("shingle", F.col("doc_id").alias(x), F.col("n_shingles").alias(f"_n{x}"),
                              F.col("component").alias(f"_c{x}")) for x in "ab")
    less = F.least("_na", "_nb")
    pairs = staged(one.join(two, "shingle").filter(
        (F.col("a") < F.col("b")) & (F.col("_ca") != F.col("_cb")) & (less * 100 >= F.greatest("_na", "_nb") * percent))
        .groupBy("a", "b").agg(F.count("*").alias("_shared"), F.min(less).alias("_n"))
        .filter(F.col("_shared") >= F.least(F.lit(SHARED), F.ceil(F.col("_n") * percent / 100))).select("a", "b"), "pairs")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = staged(rows.join(ids, "doc_id", "left_semi").mapInArrow(_sets(words), "doc_id long, shingles array<long>"),
                  "shingles")
    return _confirmed(pairs, sets, percent)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the least id that can be reached, for every end of ``links`` (``a``, ``b``).

    Each round takes the least label among the neighbours and then the label's own label,
    so the distance covered doubles. Labels are written after each round.
    """
    both = staged(links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a")), "links")
    labels = both.groupBy("id").agg(F.least(F.col("id"), F.min("other")).alias("component"))
    labels, moved = staged(labels, "labels"), 1
    while moved:
        near = both.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(
            F.min("component").alias("_near"))
        lower = labels.join(near, "id").select("id", F.least("component", "_near").alias("_to"),
                                               F.col("component").alias("_from"))
        above = labels.select(F.col("id").alias("_to"), F.col("component").alias("_above"))
        stepped = staged(lower.join(above, "_to").select(
            "id", F.least("_to", "_above").alias("component"), "_from"), "labels")
        moved = stepped.filter("component < _from").count()
        labels = stepped.drop("_from")
    return labels


def _joined(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """The groups after ``links`` have joined some of them.

    Every document stands for its group, and of several links to a document only that from
    the least stays; the others' ends are linked with each other instead, mostly once for
    many documents. So what is joined grows with the documents, not with their links.
    """
    if groups is not None:
        for end in ("a", "b"):
            links = links.join(groups.select(F.col("id").alias(end), F.col("component").alias("_group")), end, "left").withColumn(
                end, F.coalesce("_group", end)).drop("_group")
    between = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()
    least = between.withColumn("_least", F.min("a").over(Window.partitionBy("b")))
    few = least.select(F.col("_least").alias("a"), F.explode(F.array("a", "b")).alias("b")).filter("a < b").distinct()
    if groups is not None:
        few = few.union(groups.filter("component < id").select("component", "id"))
    return components(few)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Each document's ``doc_id``, ``n_shingles`` and ``component_id``, the least id it is linked with.

    Two documents are linked if their shingle sets share at least ``similar_percent`` of
    their union; links chain. ``docs`` has ``doc_id`` and ``text``; other columns are left
    out. Null and empty texts have no shingles and stand alone. Rows without a doc_id have
    no component. Rows with one doc_id are one document that is linked by any of its texts.

    Equal sets are first reduced to their least doc_id, so any number of copies costs one
    document. In each bucket of equal bands, documents are compared with one centre
    instead of with each other, which bounds the candidates by the size of the buckets;
    buckets that still hold several groups get other centres in further rounds. Every
    link is confirmed on whole sets. This joins most groups cheaply; what is still apart is
    then compared exactly. Linked sets share some of their rarest shingles, so documents
    are joined on those. Documents that have too few rare ones are compared with each other.
    """
    rows = docs.select("doc_id", "text")
    sketches = staged(rows.mapInArrow(
        _sketches(shingle_words, similar_percent, _common_shingles(rows, shingle_words)),
        "doc_id long, n_shingles long, set_key binary, bands array<long>, rarest array<int>, crowded boolean"), "sketches")
    known = sketches.filter("doc_id is not null and n_shingles > 0")
    firsts = staged(known.groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "sets")
    different = known.join(firsts.select(F.col("first_id").alias("doc_id"), "set_key"), ["doc_id", "set_key"])
    buckets = staged(different.select("doc_id", "n_shingles", F.explode("bands").alias("bucket")), "buckets")
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("_n")).filter("_n > 1").select("bucket")
    buckets = staged(buckets.join(shared, "bucket").distinct(), "buckets")
    ids = buckets.select("doc_id").distinct()
    sets = staged(rows.join(ids, "doc_id", "left_semi").mapInArrow(_sets(shingle_words), "doc_id long, shingles array<long>"),
                  "shingles")

    # Sets that have a document in common belong together, however different they are.
    own = known.select("doc_id", "set_key").join(firsts, "set_key").select(F.col("first_id").alias("b"), F.min("first_id").over(
        Window.partitionBy("doc_id")).alias("a"))
    same = staged(own.filter("a < b").distinct(), "same")
    groups = None if same.isEmpty() else _joined(None, same)
    for turn in range(ROUNDS):
        open_rows = _labelled(buckets, groups)
        order = F.col("doc_id") if turn == 0 else F.xxhash64("doc_id", "bucket", F.lit(turn))
        centres = open_rows.groupBy("bucket").agg(
            F.min(F.struct(order.alias("order"), "doc_id", "n_shingles", "component")).alias("centre"),
            F.min("component").alias("_least"), F.max("component").alias("_most")).filter("_least < _most")
        pairs = open_rows.join(centres, "bucket").filter(
            (F.col("component") != F.col("centre.component"))
            & (F.least("n_shingles", "centre.n_shingles") * 100
               >= F.greatest("n_shingles", "centre.n_shingles") * similar_percent)).select(
            F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b")).distinct()
        confirmed = _confirmed(pairs, sets, similar_percent)
        if confirmed.isEmpty():
            break
        groups = _joined(groups, confirmed)
    for compare in (_crowded_links, _rare_links):
        confirmed = compare(different, rows, groups, shingle_words, similar_percent)
        if not confirmed.isEmpty():
            groups = _joined(groups, confirmed)

    firsts = _labelled(firsts.withColumnRenamed("first_id", "doc_id"), groups).select(
        "set_key", F.col("component").alias("component_id"))
    by_row = sketches.select("doc_id", "n_shingles", "set_key").join(firsts, "set_key", "left")
    return by_row.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                         .alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by 4-word shingles; the least doc_id of a group is kept."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicate_groups(documents, shingle_words=4).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
