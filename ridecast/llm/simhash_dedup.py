"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

A document's fingerprint has 64 bits; each is the majority of that bit over the
hashes of all its word shingles.  Similar documents have fingerprints that differ
in few bits.

The tree files the distinct fingerprints by their Hamming distance from a vantage
point.  Level k measures it within byte k, and distances within bytes add up to
the whole distance.  So by the triangle inequality, two fingerprints that differ
in at most two bits lie in rings whose numbers differ by two in total, over all
levels.  Each leaf is a shard.  A fingerprint is stored in its own shard and
visits the others within that bound, of each two shards only one way, so every
pair within reach meets once and is compared exactly.

The number of shards does not depend on the data.  A shard with many
fingerprints is dealt over several tasks, and all its visitors go to each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm import words as w
from ridecast.llm.components import components
from ridecast.llm.storage import stored

REACH = 2
#: Hashes of shingles as the majority vote counts them.
SEED = 42
#: Rows that a task compares, and fingerprints of one shard that it holds at most.
GROUP_ROWS, SHARD_ROWS = 500_000, 20_000
#: Pairs compared at once, and links kept before they are thinned out.
PAIRS, LINKS = 1 << 21, 1 << 20


def fingerprints(texts: pa.Array, size: int) -> np.ndarray:
    """The fingerprint of each text: zero without words; fewer than ``size`` words are one shingle."""
    from xxhash import xxh64_intdigest

    words = w.split_words(texts, w.LOWER)
    # all words with one separator each, as a space
    data = words.data.copy()
    data[words.ends] = 32
    edges = np.zeros(len(data) + 1, np.int8)
    edges[words.starts] += 1
    edges[words.ends + 1] -= 1
    keep = np.cumsum(edges[:-1], dtype=np.int8) > 0
    ends = np.cumsum(words.ends - words.starts + 1) - 1
    starts = ends - (words.ends - words.starts)
    text, count = data[keep].tobytes(), np.diff(words.first)
    shingles = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    first = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], shingles)
    last = np.minimum(first + size, np.repeat(words.first[1:], shingles)) - 1
    codes = np.fromiter((xxh64_intdigest(text[a:b], SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())), np.uint64, len(first))
    found = np.zeros(len(count), np.uint64)
    full = shingles > 0
    if full.any():
        bits = np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.add.reduceat(bits, bounds[:-1][full], axis=0, dtype=np.int32)
        found[full] = np.packbits(2 * votes > shingles[full, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return found


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for block in w.chunks(batches, 1):
        yield pa.RecordBatch.from_arrays([block.column(0), pa.array(fingerprints(block.column(1), size).view(np.int64))], ["id", "fingerprint"])


def _path(fingerprint) -> "F.Column":
    """The shard of a fingerprint: its ring on each level, four bits a level, from 2 so that neighbours stay above zero."""
    ring = lambda k: F.bit_count(F.shiftrightunsigned(fingerprint, 8 * k).bitwiseAND(F.lit(255))).cast("long") + 2
    return sum((F.shiftleft(ring(k), 4 * k) for k in range(1, 8)), ring(0))


def _steps() -> list[int]:
    """From a shard to those within reach, of each two opposite ones only the greater, and 0 to itself."""
    level = [1 << 4 * k for k in range(8)]
    near = [a * x for a in (1, 2) for x in level] + [y + a * x for x, y in combinations(level, 2) for a in (1, -1)]
    return [0, *near]


def _thinned(links: list[np.ndarray]) -> np.ndarray:
    """Links that connect the same nodes, one per node at most: to the least that it reaches."""
    a, b = np.concatenate(links, axis=1)
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[a], least[b])
        found = least.copy()
        np.minimum.at(found, least[a], low)
        np.minimum.at(found, least[b], low)
        found = found[found]
        if (found == least).all():
            break
        least = found
    moved = least != np.arange(len(nodes))
    return np.stack([nodes[moved], nodes[least[moved]]])


def _meet(group: pa.Table) -> pa.Table:
    """Compare the visitors of each shard with its fingerprints, and these with each other."""
    group = group.sort_by([("shard", "ascending"), ("slice", "ascending"), ("own", "descending")]).combine_chunks()
    shard, part, own = (group[c].to_numpy() for c in ("shard", "slice", "own"))
    codes, ids = group["fingerprint"].to_numpy().view(np.uint64), group["id"].to_numpy()
    begins = np.flatnonzero(np.append(True, (shard[1:] != shard[:-1]) | (part[1:] != part[:-1])))
    sizes = np.diff(np.append(begins, len(ids)))
    stop = np.repeat(begins + np.add.reduceat(own.astype(np.int64), begins), sizes)
    row = np.arange(len(ids))
    # a stored fingerprint meets those after it, a visitor all
    start = np.where(own == 1, row + 1, np.repeat(begins, sizes))
    total = np.cumsum(stop - start)
    links, at = [np.zeros((2, 0), np.int64)], 0
    while at < len(row):
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + PAIRS, "right")))
        count = (stop - start)[at:to]
        left = np.repeat(row[at:to], count)
        right = np.arange(len(left)) + np.repeat(start[at:to] - (np.cumsum(count) - count), count)
        near = np.bitwise_count(codes[left] ^ codes[right]) <= REACH
        links.append(np.stack([ids[left[near]], ids[right[near]]]))
        if sum(x.shape[1] for x in links) > LINKS:
            links = [_thinned(links)]
        at = to
    a, b = _thinned(links)
    return pa.table({"a": a, "b": b})


def near_fingerprints(table: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the ids of all fingerprints that differ in at most two bits.

    ``table`` has ``id`` and ``fingerprint``, both long, and each fingerprint once.  The links
    are some of those pairs, or lead from an id to the least that such pairs reach.
    """
    filed = table.withColumn("home", _path(F.col("fingerprint")))
    full = filed.groupBy("home").count().where(F.col("count") > SHARD_ROWS)
    full = stored(full.select(F.col("home").alias("shard"), (1 + F.floor(F.col("count") / SHARD_ROWS)).alias("slices")), "full-shards")
    steps = F.explode(F.array(*[F.lit(x).cast("long") for x in _steps()]))
    visits = filed.select("id", "fingerprint", "home", steps.alias("step")).select("id", "fingerprint", (F.col("home") + F.col("step")).alias("shard"), (F.col("step") == 0).alias("stays"))
    slices = F.coalesce("slices", F.lit(1))
    visits = visits.join(full, "shard", "left").select("*", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice"))
    own = F.col("stays") & (F.col("slice") == F.pmod(F.xxhash64("fingerprint"), slices))
    groups = 1 + table.count() * len(_steps()) // GROUP_ROWS
    part = F.pmod(F.xxhash64("shard", "slice"), F.lit(groups))
    return visits.select("id", "fingerprint", "shard", "slice", own.cast("int").alias("own")).groupBy(part).applyInArrow(_meet, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints over ``size``-word shingles differ in at most two bits.

    Returns ``id``, ``fingerprint`` (long) and ``component_id``, the smallest id that
    such links lead to, one row for each row with an id.  Words are separated by
    white space, with A-Z lower-cased, and repeated shingles count each time.  A
    null text or one without words has the fingerprint 0 and is linked like any
    other.  Ids should be unique: rows that share one are grouped by their own
    texts, and the id may tie these groups together.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    rows = stored(texts.mapInArrow(partial(_sketch, size=size), "id long, fingerprint long"), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    links = near_fingerprints(distinct.withColumnRenamed("first", "id"))
    found = components(links).withColumnRenamed("id", "first")
    groups = distinct.join(found, "first", "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    # many documents may share a fingerprint, so each group has several keys
    salts = 8
    groups = groups.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
    return salted.join(groups, ["fingerprint", "salt"]).select("id", "fingerprint", "component_id")


def fingerprint_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint over three-word shingles of every document, and the group of near-duplicates it is in."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(docs, size=3).select(F.col("id").alias("doc_id"), text.alias("fingerprint"), "component_id")
