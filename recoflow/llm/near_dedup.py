"""Near-duplicate groups of documents by MinHash bands and odd sketches.

A document is the set of its word shingles; two documents are linked when
their sets' Jaccard similarity reaches a threshold, and a group is everything
that links connect. The search works on different sets only, however many
copies share one:

1. Every set gets MinHash samples. Runs of samples form band keys; similar sets
   share at least one. All samples are also folded into an odd sketch, a bitmap
   in which each sample flips one bit. The number of bits in which two sketches
   differ tells how many samples differ, so most unlike pairs are dropped
   without touching the sets.
2. In each band bucket all sets are compared with one of them only. Links are
   confirmed on the full sets and joined to components.
3. What is left are buckets that still hold several components. Their sets
   outside the largest component are compared with all others, block by block,
   and a confirmed link merges two components. No list of pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.llm.rows import text_hash
from recoflow.llm.words import chunks, mix, shingle_sets
from recoflow.operators.clustering import connected_components
from recoflow.operators.tables import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# A pair at 80 % similarity shares no band with a chance of (1 - 0.8**5)**32, 3 in a million.
BANDS, BAND_ROWS = 32, 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
# Shingles of the sets of a block, about 1 MB.
BLOCK_SHINGLES = 100_000
# Rows of 64 bits in the filter of wanted texts: at most 8 MB are broadcast.
FILTER_ROWS = 1 << 19

_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 64, SAMPLES, dtype=np.uint64) | np.uint64(1)


def _signatures(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(band keys, odd sketches) of sets that are not empty."""
    samples = np.empty((len(first) - 1, SAMPLES), dtype=np.uint64)
    product = np.empty_like(hashes)
    for i, multiplier in enumerate(_MULTIPLIERS):
        np.multiply(hashes ^ multiplier, multiplier, out=product)
        samples[:, i] = np.minimum.reduceat(product, first[:-1])
    samples = mix(samples + np.arange(SAMPLES, dtype=np.uint64))
    bands = np.zeros((len(samples), BANDS), dtype=np.uint64)
    for row in range(BAND_ROWS):
        bands = mix(bands * np.uint64(31) + samples[:, row::BAND_ROWS])
    bit = (samples >> np.uint64(20)) % np.uint64(SKETCH_BITS)
    at = np.arange(len(samples))[:, None] * SKETCH_BITS + bit.astype(np.int64)
    flips = np.bincount(at.ravel(), minlength=len(samples) * SKETCH_BITS).reshape(-1, SKETCH_BITS)
    return bands, np.packbits(flips & 1, axis=1).view(np.uint64)


def _rows(values: np.ndarray) -> pa.Array:
    """A matrix as a column of equally long lists."""
    flat = np.ascontiguousarray(values).view(np.int64).ravel()
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), flat)


def _set_keys(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Two sums that together name a set: 128 bits."""
    totals = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(v)]) for v in (hashes, mix(hashes))]
    return [(t[first[1:]] - t[first[:-1]]).view(np.int64) for t in totals]


def sketch_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, ref, n, k1, k2, bands, sketch) of every document.

    ``ref`` finds the document's text again: its id, or a hash of the text
    where the id is null. bands and sketch are null for texts without words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                rows = batch.slice(a, b - a)
                hashes, first = shingle_sets(rows.column("text"), shingle_words)
                n = np.diff(first)
                bands, sketches = np.zeros((b - a, BANDS), np.uint64), np.zeros((b - a, SKETCH_BITS // 64), np.uint64)
                if len(hashes):
                    full = n > 0
                    bands[full], sketches[full] = _signatures(hashes, np.append(first[:-1][full], len(hashes)))
                yield pa.record_batch(
                    [rows.column("doc_id"), rows.column("text_hash"), rows.column("ref"), pa.array(n, pa.int64()),
                     *map(pa.array, _set_keys(hashes, first)), _rows(bands), _rows(sketches)],
                    names=["doc_id", "text_hash", "ref", "n", "k1", "k2", "bands", "sketch"])

    return (_with_ref(docs).mapInArrow(run, "doc_id long, text_hash long, ref long, n long, k1 long, k2 long, "
                                            "bands array<long>, sketch array<long>"))


def _with_ref(docs: DataFrame) -> DataFrame:
    doc_id = F.col("doc_id").cast("long")
    return docs.select(doc_id.alias("doc_id"), text_hash().alias("text_hash"),
                       F.coalesce(doc_id, text_hash()).alias("ref"), "text")


def likely_wanted(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most rows whose ref is not in ``wanted``, by a Bloom filter of one bit per ref."""
    place = F.pmod(F.xxhash64("ref"), F.lit(FILTER_ROWS * 64))
    row, bit = F.floor(place / 64).alias("row"), (place % 64).cast("int")
    bits = wanted.groupBy(row).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    return (texts.select("*", row, bit.alias("bit")).join(F.broadcast(bits), "row")
            .where(F.getbit("bits", "bit") == 1).select(*texts.columns))


def _full_sets(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles) of the given sets, from one text of each; ``nodes`` has node, ref, k1, k2, repeated.

    Sets are far larger than what names them, so they stay where their texts
    are read if ``nodes`` can be broadcast. If not, a filter first drops most of
    the texts that no node needs, and the others are shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                rows = batch.slice(a, b - a)
                hashes, first = shingle_sets(rows.column("text"), shingle_words)
                k1, k2 = _set_keys(hashes, first)
                sets = pa.ListArray.from_arrays(pa.array(first, pa.int32()), hashes.view(np.int64))
                meant = (k1 == rows.column("k1").to_numpy()) & (k2 == rows.column("k2").to_numpy())
                yield pa.record_batch([rows.column("node"), rows.column("repeated"), sets],
                                      names=["node", "repeated", "shingles"]).filter(pa.array(meant))

    texts = likely_wanted(_with_ref(docs).select("ref", "text"), nodes)
    texts = texts.join(nodes, "ref").select("node", "repeated", "k1", "k2", "text")
    sets = materialize(texts.mapInArrow(run, "node long, repeated boolean, shingles array<long>"))
    once = materialize(sets.where("repeated").select("node", "shingles").dropDuplicates(["node"]))
    return sets.where("not repeated").select("node", "shingles").unionByName(once)


def _sketch_limit(percent: int) -> int:
    """Most bits in which the sketches of two sets at the threshold differ, but for one pair in 100,000."""
    similar = percent / 100
    differ = SAMPLES * (1 - similar) + 4.5 * sqrt(SAMPLES * similar * (1 - similar))
    mean = SKETCH_BITS / 2 * (1 - exp(-4 * differ / SKETCH_BITS))
    return round(mean + 2 * sqrt(mean / 2))


def _may_be_similar(a: Column, b: Column, percent: int) -> Column:
    """Whether sizes and odd sketches of two structs (n, sketch) allow the similarity."""
    bits = sum((F.bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    return ((F.least(a["n"], b["n"]) * 100 >= F.greatest(a["n"], b["n"]) * percent)
            & (bits <= _sketch_limit(percent)))


def _is_similar(a: Column, b: Column, percent: int) -> Column:
    common = F.size(F.array_intersect(a["shingles"], b["shingles"]))
    return common * 100 >= (F.size(a["shingles"]) + F.size(b["shingles"]) - common) * percent


def _links_to_first(shared: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (u, v) of the sets of each bucket with the bucket's first one."""
    about = nodes.select("node", F.struct("n", "sketch").alias("about"))
    pairs = shared.where("node <> first").select("node", "first").distinct()
    pairs = (pairs.join(about, "node").withColumnRenamed("about", "a")
             .join(about.select(F.col("node").alias("first"), F.col("about").alias("b")), "first"))
    pairs = materialize(pairs.where(_may_be_similar(F.col("a"), F.col("b"), percent)).select("node", "first"))
    full = pairs.join(sets.select("node", F.struct("shingles").alias("a")), "node")
    firsts = materialize(pairs.select(F.col("first").alias("node")).distinct()).join(sets, "node").select(
        F.col("node").alias("first"), F.struct("shingles").alias("b"))
    return full.join(firsts, "first").where(_is_similar(F.col("a"), F.col("b"), percent)).select(
        F.col("node").alias("u"), F.col("first").alias("v"))


def _links_left(shared: DataFrame, labels: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) between components that share a bucket but no link yet."""
    members = materialize(shared.select("band", "node").join(labels, "node")
                          .join(nodes.select("node", "n", "sketch"), "node"))
    parts = members.groupBy("band", "component").agg(
        F.count("*").alias("m"), F.sum("n").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"))
    mixed = parts.groupBy("band").agg(
        F.max(F.struct("m", "component"))["component"].alias("main"), F.count("*").alias("parts"),
        F.sum("m").alias("m"), F.sum("n").alias("n"), F.bit_xor("x").alias("x")).where("parts > 1")
    # Similar sets meet in several buckets; of buckets with the same members one is enough.
    mixed = mixed.groupBy("x", "m", "n").agg(F.min(F.struct("band", "main")).alias("one")).select(
        "one.band", "one.main", F.ceil(F.col("n") / BLOCK_SHINGLES).alias("blocks"))
    members = members.join(mixed, "band").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    members = materialize(members)
    visitors = (members.where("component <> main")
                .select("band", F.struct("node", "component", "n", "sketch").alias("a"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")))

    def other(h: Column) -> Column:
        return (h["component"] != F.col("a")["component"]) & _may_be_similar(F.col("a"), h, percent)

    homes = members.groupBy("band", "block").agg(
        F.collect_list(F.struct("node", "component", "n", "sketch")).alias("homes"))
    visits = materialize(visitors.join(homes, ["band", "block"]).where(F.exists("homes", other))
                         .select("band", "block", "a.node", "a.component", "a.n"))
    # Visitors come in blocks too, so the two blocks that a task compares are both small.
    parts = materialize(visits.groupBy("band", "block").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts")))
    visits = visits.join(parts, ["band", "block"]).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    hosts = materialize(members.select("band", "block", "node", "component").join(parts, ["band", "block"]))
    wanted = hosts.select("node").union(visits.select("node")).distinct()
    sets = materialize(sets.join(materialize(wanted), "node", "left_semi"))
    hosts = hosts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    place = ["band", "block", "part"]
    met = visits.select(*place, "node", "component", F.lit(True).alias("visits")).unionByName(
        hosts.select(*place, "node", "component", F.lit(False).alias("visits")))
    return (met.join(sets, "node").drop("node").groupBy(*place)
            .applyInArrow(lambda rows: similar_components(rows, percent), "u long, v long"))


def similar_components(rows: pa.Table, percent: int) -> pa.Table:
    """Links (u, v) between components of which a visitor and a host are similar.

    ``rows`` has component, shingles and visits, which is true for visitors. The
    shingles that a visitor shares with each host are counted in one pass over
    the hosts' shingles.
    """
    own, visiting, own_first = _flat_sets(rows.filter(rows.column("visits")))
    theirs, components, first = _flat_sets(rows.filter(pc.invert(rows.column("visits"))))
    known, theirs = np.unique(theirs, return_inverse=True)
    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
    found = known[at] == own
    held = np.zeros(len(known), dtype=bool)
    sizes = np.diff(first)
    links = set()
    for component, a, b in zip(visiting.tolist(), own_first[:-1].tolist(), own_first[1:].tolist()):
        mine = at[a:b][found[a:b]]
        held[mine] = True
        common = np.add.reduceat(held[theirs], first[:-1], dtype=np.int64)
        held[mine] = False
        similar = common * 100 >= (sizes + (b - a) - common) * percent
        links.update((component, other) for other in set(components[similar].tolist()) if other != component)
    u, v = zip(*links) if links else ((), ())
    return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})


def _flat_sets(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shingles, components, first) of a table of sets that are not empty."""
    sets = rows.column("shingles").combine_chunks()
    first = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
    return sets.flatten().to_numpy(), rows.column("component").to_numpy(), first


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents whose shingle sets are linked, directly or through others.

    One row per document: doc_id, n_shingles, component_id (the smallest id of
    the group), text_hash, and kept, true for the document with that id. Null and empty
    texts link with nothing. A null id comes after all others. Rows that repeat
    an id and a text count as one document and are kept or dropped together.
    """
    sketches = materialize(sketch_documents(docs, shingle_words))
    same = sketches.where("n > 0").groupBy("k1", "k2").agg(
        F.min("doc_id").alias("doc_id"), F.min("ref").alias("ref"), F.first("n").alias("n"),
        F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    nodes = materialize(same.withColumn("node", F.monotonically_increasing_id()))
    bands = nodes.select("node", F.explode("bands").alias("band"))
    firsts = materialize(bands.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("m"))
                         .where("m > 1").drop("m"))
    shared = materialize(bands.join(firsts, "band"))
    refs = sketches.groupBy("ref").agg((F.count("*") > 1).alias("repeated"))
    met = materialize(nodes.select("node", "ref", "k1", "k2").join(shared.select("node").distinct(), "node")
                      .join(refs, "ref"))
    sets = _full_sets(docs, met, shingle_words)
    links = materialize(_links_to_first(shared, nodes, sets, percent))
    labels = materialize(connected_components(nodes.select(F.col("node").alias("vertex")), links)
                         .withColumnRenamed("vertex", "node"))
    more = materialize(_links_left(shared, labels, nodes, sets, percent))
    merged = connected_components(labels.select(F.col("component").alias("vertex")), more).select(
        F.col("vertex").alias("component"), F.col("component").alias("group"))
    grouped = labels.join(merged, "component").join(nodes.select("node", "doc_id", "k1", "k2"), "node")
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    groups = materialize(grouped.join(smallest, "group").select("k1", "k2", "component_id"))
    alone = sketches.where("n = 0").select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"), "text_hash")
    return (sketches.where("n > 0").join(groups, ["k1", "k2"])
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id", "text_hash").unionByName(alone)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by runs of four words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4).drop("text_hash")
