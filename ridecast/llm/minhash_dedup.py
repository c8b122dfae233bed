"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document is the set of its distinct shingles (runs of words, A-Z lower-cased).
Two permutations give the whole signature: the first scatters the shingles over
32-bit positions, the second is applied after shifting the positions
circularly by 0, 1, 2, ...; the least value per shift is one coordinate.

Documents that agree on all coordinates of a band meet in a bucket.  Instead of
all pairs of a bucket, each member and the smallest one are paired, then those
unlike it with the smallest among them, until the bucket is used up; pairs with
similar signatures join documents into families.  Within a family every
pair is compared on the full sets: a task counts all intersections of a block
of documents with matrix products and returns one row per document, the least
id that it is connected to.  Large families are spread over blocks, two of
which meet in each task, so no task holds a whole family.

Equal sets count as one document throughout.  At a similarity of 0.8, two
documents share none of the 40 bands with a probability of 1e-7.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm import words as w
from ridecast.llm.components import components
from ridecast.llm.storage import stored

BANDS, ROWS = 40, 5
#: Of 192 one-bit coordinates, so many are equal at least in documents with a similarity of 0.8 (six deviations below the mean).
LEAST_EQUAL_BITS = 148
#: Documents in a block of a large family, and rows that a task compares.
BLOCK_ROWS, GROUP_ROWS = 400, 500
#: Bucket members that a task pairs after the first pass.
REST_ROWS = 50_000
#: Up to so many family members are sent to every task that reads texts, so no text is shuffled that is in no family.
BROADCAST_ROWS = 1_000_000
#: Shingles whose occurrences are multiplied at once.
COLUMNS = 4096


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted codes of each text's distinct shingles, and where each text's begin.

    A text with fewer than ``size`` words has one shingle, all its words; one
    without words has none.
    """
    words = w.split_words(texts, w.LOWER)
    codes, count = w.word_codes(words), np.diff(words.first)
    sizes = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], sizes)
    shingles = np.zeros(len(at), np.uint64)
    for length in range(1, size + 1):
        found = np.repeat(count == length if length < size else count >= size, sizes)
        if found.any():
            shingles[found] = w.gram_codes(codes, length)[at[found]]
    for a, b in zip(bounds[:-1], bounds[1:]):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[bounds[:-1][sizes > 0]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _permuted(places: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers."""
    places = places ^ (places >> np.uint32(16))
    places *= np.uint32(0x7FEB352D)
    places ^= places >> np.uint32(15)
    places *= np.uint32(0x846CA68B)
    places ^= places >> np.uint32(16)
    return places


def signatures(codes: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Circulant MinHash coordinates of each set, one row per shift.  Every set needs a member."""
    places = codes.astype(np.uint32)
    return np.stack([np.minimum.reduceat(_permuted(places + np.uint32(shift)), bounds[:-1]) for shift in range(length)])


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for block in w.chunks(batches, 1, 1 << 19):
        codes, bounds = shingle_sets(block.column(1), size)
        full = np.diff(bounds) > 0
        starts = bounds[:-1][full]
        count = len(block)
        sums, bands, bits = np.zeros((2, count), np.int64), np.zeros((count, BANDS), np.int64), np.zeros((count, 3), np.int64)
        if len(starts):
            sums[0, full] = np.add.reduceat(codes, starts).view(np.int64)
            sums[1, full] = np.add.reduceat(w.mix(codes), starts).view(np.int64)
            values = signatures(codes, np.append(starts, len(codes)), BANDS * ROWS)
            keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(starts), 1)
            for row in range(ROWS):
                keys = w.mix(keys * np.uint64(0xD1342543DE82EF95) + values[row::ROWS])
            bands[full] = keys.T.view(np.int64)
            bits[full] = np.ascontiguousarray(np.packbits((values[:192] & 1).astype(np.uint8).T, axis=1)).view(np.int64)
        lists = lambda x: pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
        yield pa.RecordBatch.from_arrays(
            [block.column(0), pa.array(np.diff(bounds)), pa.array(sums[0]), pa.array(sums[1]), lists(bands), lists(bits)],
            ["id", "n", "sum1", "sum2", "bands", "bits"],
        )


def _connected(ids: np.ndarray, codes: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each document of a block, the least id that links of the block lead to."""
    counts = np.diff(bounds)
    row = np.repeat(np.arange(len(ids)), counts)
    order = np.argsort(codes, kind="stable")
    codes, row = codes[order], row[order]
    new = np.append(True, codes[1:] != codes[:-1])
    lone = new & np.append(new[1:], True)
    row, column = row[~lone], np.cumsum(new & ~lone)[~lone] - 1
    shared = np.zeros((len(ids), len(ids)), np.float32)
    for low in range(0, column[-1] + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        part = np.zeros((len(ids), COLUMNS), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        shared += part @ part.T
    linked = 100 * shared.astype(np.int64) >= percent * (counts[:, None] + counts - shared.astype(np.int64))
    least = ids
    while True:
        found = np.where(linked, least, np.iinfo(np.int64).max).min(axis=1)
        if (found == least).all():
            return least
        least = found


def _compare(group: pa.Table, size: int, percent: int) -> pa.Table:
    """Connect the documents of each cell: one block of a family, or two."""
    group = group.sort_by([("family", "ascending"), ("low", "ascending"), ("high", "ascending")]).combine_chunks()
    cells = np.stack([group[c].to_numpy() for c in ("family", "low", "high")])
    ids = group["id"].to_numpy()
    codes, bounds = shingle_sets(group["text"].chunk(0), size)
    starts = np.flatnonzero(np.append(True, (cells[:, 1:] != cells[:, :-1]).any(axis=0)))
    least = [
        _connected(ids[a:b], codes[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], percent)
        for a, b in zip(starts, np.append(starts[1:], len(ids)))
    ]
    least = np.concatenate(least)
    return pa.table({"a": ids[least < ids], "b": least[least < ids]})


def _pair_rest(group: pa.Table) -> pa.Table:
    """Pair the smallest id of each bucket with those like it, then the smallest of the others, until none is left."""
    group = group.sort_by([("key", "ascending"), ("id", "ascending")]).combine_chunks()
    keys, ids = group["key"].to_numpy(), group["id"].to_numpy()
    bits = np.stack([group[name].to_numpy() for name in ("bits0", "bits1", "bits2")], axis=1).view(np.uint64)
    links = [np.zeros((2, 0), np.int64)]
    while len(ids):
        first = np.append(True, keys[1:] != keys[:-1])
        hub = np.flatnonzero(first)[np.cumsum(first) - 1]
        like = 192 - np.bitwise_count(bits ^ bits[hub]).sum(axis=1, dtype=np.int64) >= LEAST_EQUAL_BITS
        links.append(np.stack([ids[hub], ids])[:, like & ~first])
        keys, ids, bits = keys[~like], ids[~like], bits[~like]
    a, b = np.unique(np.concatenate(links, axis=1), axis=1)
    return pa.table({"a": a, "b": b})


def _cells(families: DataFrame) -> DataFrame:
    """``id``, ``family``, ``low`` and ``high`` (the blocks that meet), and ``part``, the task group of a cell."""
    blocks = families.groupBy("component").agg(F.count("*").alias("members")).withColumn("blocks", 1 + F.floor((F.col("members") - 1) / BLOCK_ROWS))
    rows = blocks.agg(F.sum(F.col("members") * F.greatest(F.lit(1), F.col("blocks") - 1))).first()[0] or 0
    placed = families.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    # each block meets every other one; a family of one block stays by itself
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("blocks = 1 or other != block")
    cells = placed.select("id", F.col("component").alias("family"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return cells.withColumn("part", F.pmod(F.xxhash64("family", "low", "high"), F.lit(1 + rows // GROUP_ROWS)))


def _links(texts: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect the documents of each family as all its links would."""
    cells = stored(_cells(families), "family-cells")
    if cells.count() <= BROADCAST_ROWS:
        cells = F.broadcast(cells)
    return texts.join(cells, "id").groupBy("part").applyInArrow(lambda group: _compare(group, size, percent), "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Returns ``id``, ``n_shingles`` (size of the set) and ``component_id``, the
    smallest id that links lead to, one row for each row with an id.  A text
    without words (or null) has no shingles and is linked with nothing.  Ids
    should be unique: of rows that share one, each is judged by its own text.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    sketches = stored(texts.mapInArrow(partial(_sketch, size=size), "id long, n long, sum1 long, sum2 long, bands array<long>, bits array<long>"), "minhash")
    equal = sketches.where("n > 0").groupBy("n", "sum1", "sum2").agg(F.min("id").alias("first"))
    rows = sketches.select("id", "n", "sum1", "sum2").join(equal, ["n", "sum1", "sum2"]).select("id", "n", "first")
    distinct = sketches.join(equal.select(F.col("first").alias("id")), "id", "left_semi")

    entries = distinct.select("id", F.explode("bands").alias("key"))
    buckets = entries.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("many")).where("many > 1")
    members = stored(entries.join(buckets, "key").where("id != hub"), "shared-buckets")
    bits = distinct.select("id", "bits")
    pairs = members.select("hub", "id").distinct().join(bits, "id").join(bits.select(F.col("id").alias("hub"), F.col("bits").alias("hub_bits")), "hub")
    equal_bits = sum((64 - F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("hub_bits")[i])) for i in range(3)), F.lit(0))
    pairs = stored(pairs.where(equal_bits >= LEAST_EQUAL_BITS).select("hub", "id"), "similar-pairs")
    # members unlike the smallest of their bucket can still be like each other
    rest = members.where("many > 2").join(pairs, ["hub", "id"], "left_anti").select("key", "id").join(bits, "id")
    rest = stored(rest.select("key", "id", *(F.col("bits")[i].alias(f"bits{i}") for i in range(3))), "bucket-rest")
    part = F.pmod(F.xxhash64("key"), F.lit(1 + rest.count() // REST_ROWS))
    others = rest.groupBy(part.alias("part")).applyInArrow(_pair_rest, "a long, b long")
    families = components(pairs.select(F.col("hub").alias("a"), F.col("id").alias("b")).unionByName(others))

    final = components(_links(texts, families, size, percent)).withColumnRenamed("id", "first")
    placed = rows.join(final, "first", "left").select("id", "n", F.coalesce("component", "first").alias("component_id"))
    empty = sketches.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return placed.unionByName(empty).withColumnRenamed("n", "n_shingles")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share 80 % of their two-word shingles, and the one document each keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = near_duplicates(docs, size=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
