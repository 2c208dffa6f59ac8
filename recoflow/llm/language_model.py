"""Text quality as perplexity under a model of trusted text.

Each language has a model of pairs of words. The chance of a word after another
one is made of how often trusted text has the two together, and of the chance of
the word by itself, which counts like ``BACKOFF`` pairs. There is one count for
each pair that trusted text has, so the counts grow with it. They are never
together in one place: the pairs of all documents are dealt out to shards by the
pair, meet the counts of the same pairs there, and what each shard finds is added
up by text.

The most frequent words of a language are its vocabulary. All others are spelled
out: their cost follows from how often trusted text has the same runs of four
bytes within words. Every byte counts as itself, so letters of any script are
told apart. A language has as many runs as its letters allow, so vocabularies and
runs take a few megabytes a language. Languages are read in blocks whose
vocabularies fit in memory together.

A document is accepted up to a limit taken from quantiles of the trusted documents
of its language. For that limit, a trusted document is judged by the pairs of the
others only, as if it were new.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoflow.llm.near_dedup import likely_wanted
from recoflow.llm.words import CHUNK_BYTES, Words, chunks, distinct_per_text, mix, split_words
from recoflow.operators.tables import materialize

# Bytes in a run, at most four: a run's number has 32 bits.
ORDER = 4
# Languages whose models are in memory at once. Further ones are scored in blocks of as many.
BLOCK_LANGUAGES = 100
ANY_LANGUAGE = ""
# Short texts tell little: the mean cost of a text counts as if it had so many more words of typical cost.
TYPICAL_WORDS = 30
# Words of a language that are not spelled out; two of their numbers fit in 32 bits.
VOCABULARY = 65_535
# So many pairs' worth of what is known of a word by itself joins the counts of the pairs it ends.
BACKOFF = 2
# A shard takes about so many bytes of text; few texts still make several shards.
SHARD_BYTES, MIN_SHARDS = 100_000_000, 16
# Bytes of text whose words are spelled together: each takes about fifty bytes of memory then.
SPELLED_BYTES = 1_000_000
# Costs are added up as whole parts of a bit, so that their order doesn't matter.
_PARTS = 1024

_SMALL = np.arange(256, dtype=np.uint32)
_SMALL[65:91] += 32


class Spelling(NamedTuple):
    """Chances of the last byte of every run of up to ``ORDER`` bytes that trusted text has.

    runs: sorted numbers by ``_named``, of runs and of what comes before their last byte.
    chances: of the last byte of a run; or of any byte that never follows there.
    """

    runs: np.ndarray
    chances: np.ndarray


class Model(NamedTuple):
    """What is known of a language but for its pairs of words.

    spelling: the chances of letters. words: sorted hashes of the
    vocabulary after a 0, which stands for all other words. counts: how often
    trusted text has each. bits: the cost of each by itself.
    """

    spelling: Spelling
    words: np.ndarray
    counts: np.ndarray
    bits: np.ndarray


def letter_runs(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(runs, first): the runs that end at each byte of the chosen words and at a space after each word.

    Spaces stand before a word too, so its runs don't depend on other words. Capitals count as small letters.
    """
    starts, sizes = words.starts[chosen], words.ends[chosen] - words.starts[chosen] + 1
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
    letters = _SMALL[words.data[np.minimum(at + np.repeat(starts, sizes), len(words.data) - 1)]]
    letters[first[1:] - 1] = 32
    runs = letters.copy()
    for place in range(1, ORDER):
        before = np.full(len(letters), 32, np.uint32)
        before[place:] = letters[:-place]
        before[at < place] = 32
        runs |= before << np.uint32(8 * place)
    return runs, first


def count_runs(trusted: DataFrame) -> DataFrame:
    """(lang, run, n): how often each run occurs in the words of rows (lang, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _by_language(batches):
            words = split_words(rows.column("text"))
            _, at, times = np.unique(words.hashes, return_index=True, return_counts=True)
            runs, first = letter_runs(words, at)
            found, which = np.unique(runs, return_inverse=True)
            n = np.bincount(which, np.repeat(times, np.diff(first)), len(found)).astype(np.int64)
            yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)),
                                   pa.array(n)], names=["lang", "run", "n"])

    return trusted.mapInArrow(run, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _named(runs: np.ndarray, length: int, before: bool = False) -> np.ndarray:
    """Numbers that tell apart runs of all lengths, and what comes ``before`` the last byte of such runs."""
    return runs.astype(np.uint64) | np.uint64(length + ORDER * before << 32)


def _last(runs: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of runs."""
    return runs & np.uint32((1 << 8 * length) - 1)


def spell(runs: np.ndarray, counts: np.ndarray) -> Spelling:
    """Chances by interpolated modified Kneser-Ney smoothing, from distinct runs of ``ORDER`` bytes and their counts."""
    levels = [(runs, counts)]
    for length in range(ORDER - 1, 0, -1):
        levels.append(np.unique(_last(levels[-1][0], length), return_counts=True))
    names, chances, shorter, chance = [], [], np.zeros(1, np.uint32), np.full(1, 1 / 256)
    for length, (found, n) in enumerate(reversed(levels), 1):
        n1, n2, n3, n4 = ((n == k).sum() for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        discounts = np.clip([0, 1 - 2 * y * n2 / max(n1, 1), 2 - 3 * y * n3 / max(n2, 1), 3 - 4 * y * n4 / max(n3, 1)],
                            [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])
        cut = discounts[np.minimum(n, 3)]
        before, which = np.unique(found >> np.uint32(8), return_inverse=True)
        total = np.bincount(which, n)
        left = np.bincount(which, cut) / total
        chance = (n - cut) / total[which] + left[which] * chance[np.searchsorted(shorter, _last(found, length - 1))]
        names += [_named(found, length), _named(before, length, before=True)]
        chances += [chance, left]
        shorter = found
    order = np.argsort(np.concatenate(names))
    return Spelling(np.concatenate(names)[order], np.concatenate(chances)[order].astype(np.float32))


def run_bits(runs: np.ndarray, spelling: Spelling) -> np.ndarray:
    """Cost in bits of the last byte of every run."""
    runs, which = np.unique(runs, return_inverse=True)
    chance = np.full(len(runs), 1 / 256)

    def look_up(names: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
        at = np.minimum(np.searchsorted(spelling.runs, names), len(spelling.runs) - 1)
        return np.where(spelling.runs[at] == names, spelling.chances[at], otherwise)

    for length in range(1, ORDER + 1) if len(spelling.runs) else ():
        part = _last(runs, length)
        chance = look_up(_named(part, length), chance * look_up(_named(part >> np.uint32(8), length, before=True), 1.0))
    return -np.log2(chance)[which]


def _by_language(batches: Iterator[pa.RecordBatch],
                 max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[str, pa.RecordBatch]]:
    """The rows of each model, a few megabytes of text at a time."""
    for batch in batches:
        for a, b in chunks(batch.column("text"), max_bytes):
            rows = batch.slice(a, b - a)
            for lang in rows.column("lang").unique().to_pylist():
                yield lang, rows.filter(pc.equal(rows.column("lang"), lang))


def count_words(trusted: DataFrame) -> DataFrame:
    """(lang, word, n, docs): how often each word occurs in rows (lang, text), and in how many of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _by_language(batches):
            words = split_words(rows.column("text"))
            found, n = np.unique(words.hashes, return_counts=True)
            _, docs = np.unique(distinct_per_text(words.hashes, words.first)[0], return_counts=True)
            yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)),
                                   pa.array(n, pa.int64()), pa.array(docs, pa.int64())], names=["lang", "word", "n", "docs"])

    return (trusted.mapInArrow(run, "lang string, word long, n long, docs long")
            .groupBy("lang", "word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def vocabularies(words: DataFrame, size: int = VOCABULARY) -> DataFrame:
    """(lang, word, n) of the most frequent words of each language, and the n of all others as word 0.

    A word that only one document has is no part of a vocabulary. Of words that
    are equally frequent, all or none are.
    """
    shared = F.col("docs") > 1
    above = Window.partitionBy("lang").orderBy(F.desc("n"))
    levels = (words.where(shared).groupBy("lang", "n").count().withColumn("above", F.sum("count").over(above))
              .where(F.col("above") <= size).groupBy("lang").agg(F.min("n").alias("least")))
    word = F.when(shared & (F.col("n") >= F.col("least")), F.col("word")).otherwise(0)
    return words.join(F.broadcast(levels), "lang", "left").groupBy("lang", word.alias("word")).agg(F.sum("n").alias("n"))


def train(trusted: DataFrame, block_languages: int = BLOCK_LANGUAGES) -> list[tuple[list[str], Broadcast]]:
    """Models from rows (lang, text), in blocks of languages: (languages, models by language).

    The first block also has the common model, under ``ANY_LANGUAGE``.
    """
    runs, words = materialize(count_runs(trusted)), materialize(count_words(trusted))
    own = F.col("lang") != ANY_LANGUAGE
    langs = sorted(row["lang"] for row in runs.where(own).select("lang").distinct().collect())
    common = F.lit(ANY_LANGUAGE).alias("lang")
    all_runs = runs.groupBy("run").agg(F.sum("n").alias("n")).select(common, "run", "n")
    all_words = words.groupBy("word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).select(
        common, "word", "n", "docs")

    def smooth(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("run")
        spelling = spell(rows.column("run").to_numpy().astype(np.uint32), rows.column("n").to_numpy())
        return pa.table({"lang": rows.column("lang")[:1], "runs": pa.array([spelling.runs.tobytes()]),
                         "chances": pa.array([spelling.chances.tobytes()])})

    blocks = []
    for start in range(0, max(len(langs), 1), block_languages):
        names = langs[start:start + block_languages]
        here = F.col("lang").isin(names)
        its_runs = runs.where(here) if start else runs.where(here).unionByName(all_runs)
        its_words = words.where(here) if start else words.where(here).unionByName(all_words)
        # As Arrow columns: rows of objects would take the driver many times the memory of the models.
        smoothed = its_runs.groupBy("lang").applyInArrow(smooth, "lang string, runs binary, chances binary").toArrow()
        spellings = {lang.as_py(): Spelling(np.frombuffer(runs.as_buffer(), np.uint64), np.frombuffer(chances.as_buffer(), np.float32))
                     for lang, runs, chances in zip(*smoothed.columns)}
        known = vocabularies(its_words).toArrow()
        known = {lang: known.filter(pc.equal(known.column("lang"), lang))
                 for lang in known.column("lang").unique().to_pylist()}
        models = {lang: _model(spellings.get(lang), known.get(lang)) for lang in [*names, *([] if start else [ANY_LANGUAGE])]}
        blocks.append((names, trusted.sparkSession.sparkContext.broadcast(models)))
    return blocks


def _model(spelling: Spelling | None, vocabulary: pa.Table | None) -> Model:
    """A model of the chances of letters and of rows (word, n); without trusted text all bytes are equally likely."""
    spelling = spelling or Spelling(np.zeros(0, np.uint64), np.zeros(0, np.float32))
    words, n = np.zeros(1, np.uint64), np.zeros(1)
    if vocabulary is not None:
        words = np.append(words, vocabulary.column("word").to_numpy().view(np.uint64))
        n = np.append(n, vocabulary.column("n").to_numpy())
    words, place = np.unique(words, return_inverse=True)
    counts = np.bincount(place, n)
    counts[0] += 1
    return Model(spelling, words, counts, -np.log2(counts / counts.sum()))


def read_words(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(numbers, bits, first): for each word of each text, its number in the vocabulary and its cost.

    The cost of a word after another one of the vocabulary is that of a pair
    that trusted text doesn't have; ``pair_gains`` tells how much less the others cost.
    """
    words = split_words(texts)
    numbers = np.searchsorted(model.words, words.hashes, side="right") - 1
    numbers[model.words[numbers] != words.hashes] = 0
    bits = model.bits[numbers]
    other = np.flatnonzero(numbers == 0)
    if len(other):
        _, at, which = np.unique(words.hashes[other], return_index=True, return_inverse=True)
        runs, first = letter_runs(words, other[at])
        bits[other] += np.add.reduceat(run_bits(runs, model.spelling), first[:-1])[which]
    second = _second_words(numbers, words.first)
    bits[second] += np.log2(1 + model.counts[numbers[second - 1]] / BACKOFF)
    return numbers, bits, words.first


def _second_words(numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places of words that follow another one in their text, both in the vocabulary."""
    paired = numbers > 0
    paired[1:] &= numbers[:-1] > 0
    paired[first[:-1][first[:-1] < len(numbers)]] = False
    return np.flatnonzero(paired)


def pair_gains(pairs: np.ndarray, owner: np.ndarray, texts: int, known: np.ndarray, counts: np.ndarray,
               bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much less the pairs of each text cost because trusted text has them, in parts of a bit.

    The second result leaves out what the text itself may have added to the counts.
    """
    at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
    seen = known[at] == pairs
    found, own = np.unique(owner[seen].astype(np.uint64) << np.uint64(32) | at[seen].astype(np.uint64), return_counts=True)
    owner, at = (found >> np.uint64(32)).astype(np.int64), (found & np.uint64(0xFFFFFFFF)).astype(np.int64)
    alone = BACKOFF * 2.0 ** -bits[known[at] & np.uint32(0xFFFF)]
    return tuple(np.bincount(owner, np.rint(_PARTS * own * np.log2(1 + n / alone)), texts).astype(np.int64)
                 for n in (counts[at], np.maximum(counts[at] - own, 0)))


def _deal_pairs(texts: DataFrame, shared: Broadcast, shards: dict[str, int]) -> DataFrame:
    """(lang, shard, refs, sizes, pairs): the pairs of words of rows (lang, text, ref), by shard.

    A row has the pairs of some texts, one text after another: ``sizes`` tells how many each has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _by_language(batches):
            model = shared.value[lang]
            words = split_words(rows.column("text"))
            numbers = np.searchsorted(model.words, words.hashes, side="right") - 1
            numbers[model.words[numbers] != words.hashes] = 0
            second = _second_words(numbers, words.first)
            if not len(second):
                continue
            owner = np.searchsorted(words.first, second, side="right") - 1
            pairs = (numbers[second - 1] << 16 | numbers[second]).astype(np.uint32)
            shard = (mix(pairs.astype(np.uint64)) % np.uint64(shards.get(lang, MIN_SHARDS))).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            shard, owner, pairs = shard[order], owner[order], pairs[order]
            begins = np.flatnonzero(np.append(True, (shard[1:] != shard[:-1]) | (owner[1:] != owner[:-1])))
            names, at = np.unique(shard[begins], return_index=True)
            of_texts = pa.array(np.append(at, len(begins)), pa.int32())
            of_pairs = pa.array(np.append(begins[at], len(pairs)), pa.int32())
            yield pa.record_batch(
                [pa.array([lang] * len(names), pa.string()), pa.array(names),
                 pa.ListArray.from_arrays(of_texts, rows.column("ref").take(pa.array(owner[begins]))),
                 pa.ListArray.from_arrays(of_texts, pa.array(np.diff(np.append(begins, len(pairs))), pa.int32())),
                 pa.ListArray.from_arrays(of_pairs, pa.array(pairs.view(np.int32)))],
                names=["lang", "shard", "refs", "sizes", "pairs"])

    return texts.select("lang", "text", "ref").mapInArrow(
        run, "lang string, shard int, refs array<long>, sizes array<int>, pairs array<int>")


def _shard_gains(trusted: DataFrame, texts: DataFrame, shared: Broadcast) -> DataFrame:
    """(ref, gain, gain_by_others) of each text in each shard, from two results of ``_deal_pairs``."""
    def run(key: tuple[pa.Scalar, ...], ours: pa.Table, theirs: pa.Table) -> pa.Table:
        bits = shared.value[key[0].as_py()].bits
        known, counts = np.unique(_flat(ours.column("pairs")).view(np.uint32), return_counts=True)
        found = [(np.zeros(0, np.int64),) * 3]
        for row in theirs.to_batches(max_chunksize=1) if len(known) else ():
            refs, sizes, pairs = (_flat(row.column(name)) for name in ("refs", "sizes", "pairs"))
            owner = np.repeat(np.arange(len(refs)), sizes)
            found.append((refs, *pair_gains(pairs.view(np.uint32), owner, len(refs), known, counts, bits)))
        refs, gain, by_others = map(np.concatenate, zip(*found))
        refs, once = np.unique(refs, return_index=True)
        return pa.table({"ref": refs, "gain": gain[once], "gain_by_others": by_others[once]})

    return trusted.select("lang", "shard", "pairs").groupBy("lang", "shard").cogroup(
        texts.groupBy("lang", "shard")).applyInArrow(run, "ref long, gain long, gain_by_others long")


def _flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """All items of a column of lists."""
    return pc.list_flatten(column).to_numpy()


def _word_costs(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """(doc_id, own_lang, ref, words, parts): the words of each document and their cost by ``read_words``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _by_language(batches, SPELLED_BYTES):
            _, bits, first = read_words(rows.column("text"), shared.value[lang])
            total = np.concatenate([[0], np.cumsum(np.rint(bits * _PARTS).astype(np.int64))])
            yield pa.record_batch([*(rows.column(name) for name in ("doc_id", "own_lang", "ref")),
                                   pa.array(np.diff(first), pa.int64()), pa.array(np.diff(total[first]), pa.int64())],
                                  names=["doc_id", "own_lang", "ref", "words", "parts"])

    kept = texts.select("doc_id", "own_lang", "ref")
    return texts.select("doc_id", "own_lang", "ref", "lang", "text").mapInArrow(
        run, kept.schema.add("words", "long").add("parts", "long"))


def word_costs(docs: DataFrame, trusted: DataFrame, blocks: list[tuple[list[str], Broadcast]]) -> DataFrame:
    """(doc_id, lang, ref, words, bits, bits_by_others) of every document, from models of rows (lang, text).

    ``ref`` stands for the language and text. Documents in a language without
    trusted text are read by the common model.
    """
    named = [name for names, _ in blocks for name in names]
    model = F.when(F.col("lang").isin(named), F.col("lang")).otherwise(ANY_LANGUAGE)
    texts = docs.select("doc_id", F.col("lang").alias("own_lang"), _text_ref().alias("ref"), model.alias("lang"), "text")
    sizes = {row["lang"]: row["size"] for row in
             texts.groupBy("lang").agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size")).collect()}
    shards = {lang: max(MIN_SHARDS, -(-size // SHARD_BYTES)) for lang, size in sizes.items()}
    trusted = trusted.withColumn("ref", F.lit(0).cast("long"))
    costs, gains = [], []
    for i, (names, shared) in enumerate(blocks):
        here = F.col("lang").isin(names if i else [*names, ANY_LANGUAGE])
        ours = trusted.where(F.col("lang").isin(names))
        if not i and ANY_LANGUAGE in sizes:
            ours = ours.unionByName(trusted.withColumn("lang", F.lit(ANY_LANGUAGE)))
        costs.append(_word_costs(texts.where(here), shared))
        gains.append(_shard_gains(_deal_pairs(ours, shared, shards), _deal_pairs(texts.where(here), shared, shards), shared))
    gained = reduce(DataFrame.unionByName, gains).groupBy("ref").agg(
        F.sum("gain").alias("gain"), F.sum("gain_by_others").alias("gain_by_others"))
    left = [((F.col("parts") - F.coalesce(gain, F.lit(0))) / _PARTS).alias(name)
            for gain, name in ((F.col("gain"), "bits"), (F.col("gain_by_others"), "bits_by_others"))]
    return reduce(DataFrame.unionByName, costs).join(gained, "ref", "left").select(
        "doc_id", F.col("own_lang").alias("lang"), "ref", "words", *left)


def _text_ref() -> F.Column:
    return F.xxhash64("lang", "text")


def text_quality(docs: DataFrame, trusted_ids: DataFrame, columns: list[str],
                 block_languages: int = BLOCK_LANGUAGES) -> DataFrame:
    """The given columns of every document, and perplexity, highest (the limit) and accepted.

    ``columns`` must hold lang. Columns of ``docs`` with the names of new ones are left out.

    ``trusted_ids`` has the doc_id of documents known to be good. Documents
    without words have no perplexity and are not accepted. Every language with trusted text has a model
    and a limit of its own; the others have those of all trusted documents.
    """
    trusted_ids = trusted_ids.select("doc_id").where("doc_id is not null").distinct()
    # Merged at every size: the trusted documents grow with the corpus, so their ids are never broadcast. Spark would
    # move a semi-join ahead of the filter, and shuffle all texts.
    wanted = trusted_ids.select(F.col("doc_id").alias("ref"))
    likely = likely_wanted(docs.select(F.col("doc_id").alias("ref"), "lang", "text"), wanted)
    trusted = materialize(likely.join(wanted.hint("merge"), "ref").select(
        F.coalesce("lang", F.lit(ANY_LANGUAGE)).alias("lang"), "text"))
    costs = materialize(word_costs(docs, trusted, train(trusted, block_languages)))
    judges = costs.where("words > 0").join(trusted_ids.hint("merge"), "doc_id", "left_semi")
    typical = _by_lang_and_common(judges, F.sum("bits_by_others") / F.sum("words"), "typical")
    limits = _by_lang_and_common(_with_value(judges, typical, "typical").withColumn(
        "perplexity", _perplexity("bits_by_others")), _limit(), "highest")
    scores = _with_value(_with_value(costs, typical, "typical"), limits, "highest").groupBy("ref").agg(
        F.max(_perplexity("bits")).alias("perplexity"), F.max("highest").alias("highest"))
    columns = [c for c in columns if c not in ("perplexity", "highest", "common", "accepted")]
    found = scores.select(F.struct("ref", "perplexity", "highest").alias("score"))
    row = docs.select(F.struct(*columns).alias("row"), _text_ref().alias("ref"))
    return (row.join(found, F.col("ref") == F.col("score.ref"))
            .select("row.*", "score.perplexity", "score.highest",
                    F.coalesce(F.col("score.perplexity") <= F.col("score.highest"), F.lit(False)).alias("accepted")))


def _by_lang_and_common(judges: DataFrame, value: F.Column, name: str) -> tuple[DataFrame, DataFrame]:
    """``value`` of the trusted documents of each language, and of all."""
    own = judges.where(F.col("lang") != ANY_LANGUAGE).groupBy("lang").agg(value.alias(name))
    return materialize(own), materialize(judges.agg(value.alias("common")))


def _with_value(rows: DataFrame, values: tuple[DataFrame, DataFrame], name: str) -> DataFrame:
    """``rows`` with the value of their language, or else the common one."""
    own, common = values
    return (rows.join(F.broadcast(own), "lang", "left").crossJoin(F.broadcast(common))
            .withColumn(name, F.coalesce(name, "common")).drop("common"))


def _perplexity(bits: str) -> F.Column:
    """Null without words."""
    typical = F.coalesce("typical", F.col(bits) / F.col("words"))
    mean = (F.col(bits) + TYPICAL_WORDS * typical) / (F.col("words") + TYPICAL_WORDS)
    return F.when(F.col("words") > 0, F.pow(F.lit(2.0), mean))


def _limit() -> F.Column:
    """A limit beyond nearly all trusted documents: the upper quartile plus eight times its distance from the median."""
    median, upper = (F.percentile_approx("perplexity", q, 10_000) for q in (0.5, 0.75))
    return (upper + 8 * (upper - median)).alias("highest")


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents labelled as good."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The perplexity of every document, and whether it is accepted."""
    return text_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), trusted_documents(spark, tables_dir),
                        ["doc_id", "lang"])
