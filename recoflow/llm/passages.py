"""Find passages that documents share, with small changes, by collinear chaining.

1. Seeds: of every window of word runs the one with the smallest hash is kept,
   so two documents that share enough words in a row share a seed.
2. Every seed is joined with one occurrence of it, its source, so the number of
   matches grows with the text and not with the square of a passage's copies.
3. Matches of a document with one source document are chained in the order in
   which both texts have them. A chain pays for the gaps it bridges; the best
   predecessor of each match comes from a Fenwick tree of prefix maxima.
4. Each chain is aligned word by word from its first seed outwards, which gives
   the passage's true ends and drops chance matches. One seed is enough to
   start from, as changes can leave a short passage no second one. Neighbouring pieces that
   come from different sources are put together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoflow.llm.words import chunks, shingle_hashes, split_words, text_buffers
from recoflow.operators.tables import materialize

# Short and dense enough that passages with every seventh word changed still share a seed.
SEED_WORDS, WINDOW = 5, 8
PASSAGE_WORDS = 50
# Aligned pieces count from so many words on, and with so many of their words alike.
PIECE_WORDS, ALIKE = 15, 0.7
# Chaining in bytes of text: what a seed is worth, and what a byte of gap costs.
SEED_GAIN, GAP_COST = 40.0, 0.1
# Text around a chain in which its ends are looked for, and the most words one side may have more at a change.
MARGIN, SHIFT = 400, 8


def _select_seeds(hashes: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of every window within a text."""
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    least = hashes[:n].copy()
    for shift in range(1, window):
        np.minimum(least, hashes[shift:shift + n], out=least)
    least[text[:n] != text[window - 1:]] = 0
    highest = np.zeros(len(hashes), dtype=np.uint64)
    for shift in range(window):
        np.maximum(highest[shift:shift + n], least, out=highest[shift:shift + n])
    chosen = highest == hashes
    chosen[1:] &= hashes[1:] != hashes[:-1]
    return np.flatnonzero(chosen)


def seeds(keyed: DataFrame) -> DataFrame:
    """(seed, doc, at) from rows (doc, text); ``at`` is the byte where the seed's first word starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                words = split_words(batch.column("text").slice(a, b - a))
                hashes, first = shingle_hashes(words, SEED_WORDS)
                chosen = _select_seeds(hashes, first, WINDOW)
                text = np.searchsorted(first, chosen, side="right") - 1
                word = chosen - first[text] + words.first[text]
                _, offsets = text_buffers(batch.column("text").slice(a, b - a))
                yield pa.record_batch(
                    [pa.array(hashes[chosen].view(np.int64)), batch.column("doc").slice(a, b - a).take(pa.array(text)),
                     pa.array(words.starts[word] - offsets[text], pa.int32())], names=["seed", "doc", "at"])

    return keyed.select("doc", "text").mapInArrow(run, "seed long, doc long, at int")


def chain(matches: list[tuple[int, int]], least: int = 2) -> list[list[tuple[int, int]]]:
    """Split matches (place in the text, place in the source) into chains of at least ``least`` that rise in both places.

    The score of a chain is what its seeds are worth less the cost of its gaps.
    Because the cost is a sum over both texts, the best predecessor of a match
    is a prefix maximum over the source's places.
    """
    matches = sorted(set(matches))
    ranks = {b: i + 1 for i, b in enumerate(sorted({b for _, b in matches}))}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(ranks) + 1)
    scores, before, waiting = [], [], []
    for k, (a, b) in enumerate(matches):
        while waiting and matches[waiting[0]][0] < a:  # matches at the same place cannot follow each other
            done = waiting.pop(0)
            value, i = (scores[done] + GAP_COST * sum(matches[done]), done), ranks[matches[done][1]]
            while i < len(tree):
                tree[i] = max(tree[i], value)
                i += i & -i
        best, i = (float("-inf"), -1), ranks[b] - 1
        while i:
            best = max(best, tree[i])
            i -= i & -i
        gain = best[0] - GAP_COST * (a + b)
        scores.append(SEED_GAIN + max(gain, 0.0))
        before.append(best[1] if gain > 0 else -1)
        waiting.append(k)
    chains, used = [], set()
    for k in sorted(range(len(matches)), key=lambda k: -scores[k]):
        found = []
        while k >= 0 and k not in used:
            used.add(k)
            found.append(matches[k])
            k = before[k]
        if len(found) >= least:
            chains.append(found[::-1])
    return chains


def _extend(a: list[int], b: list[int], i: int, j: int, step: int) -> tuple[int, int, int]:
    """Follow two word lists from (i, j) as long as they agree but for small changes: last places, words alike."""
    last, alike = (i - step, j - step), 0

    def agree(i: int, j: int) -> bool:
        return 0 <= i < len(a) and 0 <= j < len(b) and a[i] == b[j]

    while 0 <= i < len(a) and 0 <= j < len(b):
        if a[i] == b[j]:
            last, alike = (i, j), alike + 1
            i, j = i + step, j + step
            continue
        for da, db in _SHIFTS:
            x, y = i + da * step, j + db * step
            if agree(x, y) and agree(x + step, y + step):
                i, j = x, y
                break
        else:
            break
    return *last, alike


_SHIFTS = sorted(((da, db) for da in range(SHIFT + 1) for db in range(SHIFT + 1) if da + db),
                 key=lambda s: (max(s), abs(s[0] - s[1])))


def find_chains(matches: DataFrame) -> DataFrame:
    """Chains of the rows (doc, matches) as byte ranges: doc, source, a_from, a_to, b_from, b_to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, found in zip(batch.column("doc").to_pylist(), batch.column("matches")):
                by_source = defaultdict(list)
                source, b, a = (found.values.field(name).to_pylist() for name in ("source", "b", "a"))
                for s, y, x in zip(source, b, a):
                    by_source[s].append((x, y))
                rows += [(doc, s, c[0][0], c[-1][0], c[0][1], c[-1][1])
                         for s, own in by_source.items() for c in chain(own, 1)]
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                  names=["doc", "source", "a_from", "a_to", "b_from", "b_to"])

    return matches.mapInArrow(run, "doc long, source long, a_from long, a_to long, b_from long, b_to long")


def align(pairs: DataFrame) -> DataFrame:
    """Aligned pieces (doc_id, source_id, doc, start, stop, words) of rows with the texts around both ends of a chain.

    a, b: the texts as bytes. a_at, b_at: where the chain's first seed starts in
    them. a_skip: where ``a`` starts in its document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [split_words(batch.column(name)) for name in ("a", "b")]
            begins = [text_buffers(batch.column(name))[1] for name in ("a", "b")]
            rows = []
            for k, places in enumerate(zip(batch.column("a_at").to_pylist(), batch.column("b_at").to_pylist())):
                lists, starts = [], []
                for side, offset, place in zip(sides, begins, places):
                    low, high = side.first[k], side.first[k + 1]
                    lists.append(side.hashes[low:high].tolist())
                    starts.append(int(np.searchsorted(side.starts[low:high], offset[k] + place)))
                i, j, right = _extend(*lists, *starts, 1)
                x, y, left = _extend(*lists, starts[0] - 1, starts[1] - 1, -1)
                x, y = (x, y) if left else starts
                words = i - x + 1
                if words >= PIECE_WORDS and left + right >= ALIKE * max(words, j - y + 1):
                    low = sides[0].first[k]
                    rows.append((k, int(sides[0].starts[low + x] - begins[0][k]), int(sides[0].ends[low + i] - begins[0][k]), words))
            row, start, stop, words = (pa.array(c, pa.int64()) for c in (list(zip(*rows)) or [[]] * 4))
            skip = batch.column("a_skip").take(row).to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                [batch.column("doc_id").take(row), batch.column("source_id").take(row), batch.column("doc").take(row),
                 pa.array(start.to_numpy() + skip), pa.array(stop.to_numpy() + skip), words],
                names=["doc_id", "source_id", "doc", "start", "stop", "words"])

    return pairs.mapInArrow(run, "doc_id long, source_id long, doc long, start long, stop long, words long")


def _surroundings(keyed: DataFrame, chains: DataFrame) -> DataFrame:
    """The texts around both sides of each chain; every document's text is moved once."""
    sides = [chains.select("chain", F.lit(name == "doc").alias("own"), F.col(name).alias("key"),
                           F.greatest(F.col(low) - MARGIN, F.lit(0)).alias("skip"), F.col(low).alias("low"),
                           F.col(high).alias("high"))
             for name, low, high in (("doc", "a_from", "a_to"), ("source", "b_from", "b_to"))]
    wanted = materialize(sides[0].unionByName(sides[1]))
    part = F.substring(F.col("text").cast("binary"), F.col("skip").cast("int") + 1,
                       (F.col("high") - F.col("skip") + MARGIN).cast("int"))
    slices = keyed.join(wanted, keyed["doc"] == wanted["key"]).select(
        "chain", "own", F.struct("doc_id", "doc", "skip", (F.col("low") - F.col("skip")).alias("at"), part.alias("part")).alias("s"))
    both = slices.groupBy("chain").agg(F.first(F.when(F.col("own"), F.col("s")), True).alias("a"),
                                       F.first(F.when(~F.col("own"), F.col("s")), True).alias("b"))
    return both.select("a.doc_id", F.col("b.doc_id").alias("source_id"), "a.doc", F.col("a.skip").alias("a_skip"),
                       F.col("a.part").alias("a"), F.col("a.at").alias("a_at"), F.col("b.part").alias("b"),
                       F.col("b.at").alias("b_at"))


def _put_together(pieces: DataFrame, least_words: int) -> DataFrame:
    """Join pieces of a document that touch or overlap; words in overlaps count once."""
    order = Window.partitionBy("doc").orderBy("start", "stop", "source_id")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce((F.col("start") > F.col("reached") + 2).cast("int"), F.lit(1))
    added = F.greatest(F.col("stop") - F.greatest("start", F.coalesce("reached", "start")), F.lit(0))
    return (pieces.withColumn("reached", reached).withColumn("fresh", F.col("words") * added / (F.col("stop") - F.col("start")))
            .withColumn("passage", F.sum(new).over(order)).groupBy("doc", "passage")
            .agg(F.min("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("stop").alias("stop"),
                 F.round(F.sum("fresh")).cast("long").alias("words"), F.sort_array(F.collect_set("source_id")).alias("source_ids"))
            .where(F.col("words") >= least_words).select("doc_id", "start", "stop", "words", "source_ids"))


def repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """One row per passage of at least ``least_words`` words that another place has too.

    doc_id, start and stop (bytes of the UTF-8 text), words, source_ids (the
    documents it was matched with; the document itself if it repeats itself). Of
    all places that share a passage one is the source and has no row of its own.
    Null and short texts have no passages, nor is one word over and over a passage. Rows that repeat an id and a text
    count as one document.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("doc"))
    found = materialize(seeds(keyed))
    sources = materialize(found.groupBy("seed").agg(F.min(F.struct("doc", "at")).alias("s"), F.count("*").alias("n"))
                          .where("n > 1").select("seed", F.col("s.doc").alias("source"), F.col("s.at").alias("b")))
    matches = found.join(sources.hint("merge"), "seed").where("doc <> source or at <> b")
    by_doc = matches.groupBy("doc").agg(F.collect_list(F.struct("source", "b", F.col("at").alias("a"))).alias("matches"))
    chains = materialize(find_chains(by_doc).withColumn("chain", F.monotonically_increasing_id()))
    return _put_together(materialize(align(_surroundings(keyed, chains))), least_words)


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of over 50 words that documents share."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
