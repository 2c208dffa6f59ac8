"""Pack documents into fixed-length training sequences with a controlled mixture.

Every source has a queue of its documents' tokens. The queues take turns
(deficit round-robin): in each window of ``window_sequences`` sequences a queue
may send its quantum of tokens, and the fraction of a token it could not send
is carried to its next turn. All turns laid end to end form one line of tokens,
which is cut every ``length`` tokens, so every sequence but the last is full.

A turn's place on that line follows from the queues' totals alone. Tasks
therefore pack their own documents at once, in any order, and deficits carry
over from window to window and from partition to partition without any task
seeing the others' tokens. No token is moved between tasks.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoflow.llm.words import chunks, split_words, text_buffers
from recoflow.operators.tables import materialize

SEQUENCE_LENGTH = 2048
WINDOW_SEQUENCES = 64
END_ID = 1
# What a task tokenizes, and places, at a time: bytes of text and tokens.
TEXT_BYTES = 1_000_000
PLACED_TOKENS = 500_000
# Queues with a place of their own, those with a weight first; smaller sources beyond them share one.
OWN_QUEUES = 1000
PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids array<int>"
_UNIT = 1 << 20
# Letters before U+0250 are composed already and have one lower-case letter each, but for U+0130.
_LATIN = re.compile("[A-Za-z\\xaa\\xb5\\xba\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u012f\\u0131-\\u024f]+")
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
# Byte-level tokenizers write bytes without a visible sign of their own as the letters from U+0100 on.
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SHOWN) if b != 32}


class WordTokenizer:
    """Tokenize texts word by word, each distinct word once.

    Right for tokenizers whose pieces never cross white space and do not
    depend on it, which always end a piece between a letter or digit and a mark,
    with lower-case byte-level vocabularies. Plain words go straight
    to the merge model, all others through the whole tokenizer.
    """

    # Words kept with their ids, at most, before a new start: about 30 MB.
    REMEMBERED = 1_000_000

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self._forget()

    def _forget(self) -> None:
        """Hashes of known words, in order, and where the ids of each lie in ``ids``."""
        self.known = np.zeros(0, np.uint64)
        self.begins, self.sizes, self.ids = (np.zeros(0, np.int32) for _ in range(3))

    def _encode(self, joined: bytes) -> tuple[np.ndarray, np.ndarray]:
        """(ids, sizes) of words with a space between them."""
        text = joined.decode()
        words = text.split(" ")
        lowered = text.lower().encode().decode("latin-1").translate(_BYTE_LETTERS).split(" ")
        plain, tokenize = _LATIN.fullmatch, self.model.tokenize
        found = [[t.id for t in tokenize(letters)] if plain(word) else None for word, letters in zip(words, lowered)]
        others = [i for i, ids in enumerate(found) if ids is None]
        for start in range(0, len(others), 1000):
            some = others[start:start + 1000]
            for i, e in zip(some, self.tokenizer.encode_batch_fast([words[i] for i in some], add_special_tokens=False)):
                found[i] = e.ids
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()), sizes

    def _learn(self, hashes: np.ndarray, joined: bytes) -> None:
        """Add words that are not known yet, in the order of their hashes."""
        ids, sizes = self._encode(joined)
        at = np.searchsorted(self.known, hashes)
        begins = len(self.ids) + np.cumsum(sizes, dtype=np.int32) - sizes
        self.known, self.begins, self.sizes = (np.insert(old, at, new) for old, new in (
            (self.known, hashes), (self.begins, begins), (self.sizes, sizes)))
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets) of all texts, each followed by ``end_id``."""
        # Case and marks matter together only in the names of special tokens, such as <|endoftext|>.
        special = b"<|" in text_buffers(texts)[0].tobytes()
        words = split_words(texts, keep_case=special, marks_apart=not special)
        distinct, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.REMEMBERED:
            self._forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            data = words.data.tobytes()
            spans = zip(words.starts[at[new]].tolist(), words.ends[at[new]].tolist())
            self._learn(distinct[new], b" ".join([data[a:b] for a, b in spans]))
        place = np.searchsorted(self.known, distinct)
        lengths = self.sizes[place][inverse]
        before = np.concatenate([[0], np.cumsum(lengths)])
        source = np.arange(before[-1]) + np.repeat(self.begins[place][inverse] - before[:-1], lengths)
        offsets = before[words.first] + np.arange(len(words.first))
        ids = np.full(offsets[-1], end_id, dtype=np.int32)
        kept = np.ones(len(ids), dtype=bool)
        kept[offsets[1:] - 1] = False
        ids[kept] = self.ids[source]
        return ids, offsets


def tokenize(docs: DataFrame, definition: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, queue, part, before, ids): the token ids of every document.

    ``definition`` is a tokenizer's JSON text. ``queue`` is the source, ""
    for null. ``before`` counts the tokens of the same queue that precede the
    document in its task, ``part``. Null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = WordTokenizer(shared.value)
        part = TaskContext.get().partitionId()
        sent: dict[str, int] = {}
        for batch in batches:
            for a, b in chunks(batch.column("text"), TEXT_BYTES):
                rows = batch.slice(a, b - a)
                ids, offsets = tokenizer.encode(rows.column("text"), end_id)
                before = []
                for queue, n in zip(rows.column("queue").to_pylist(), np.diff(offsets).tolist()):
                    before.append(sent.get(queue, 0))
                    sent[queue] = before[-1] + n
                yield pa.record_batch([
                    rows.column("doc_id"), rows.column("queue"), pa.array([part] * (b - a), pa.int32()),
                    pa.array(before, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids),
                ], names=["doc_id", "queue", "part", "before", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("queue"), "text")
            .mapInArrow(run, "doc_id long, queue string, part int, before long, ids array<int>"))


class Turns:
    """Where each queue's tokens lie on the common line of tokens.

    totals: tokens per queue. quanta: what a queue may send in a turn, in
    units of 1 / 2**20 token.
    """

    def __init__(self, totals: list[int], quanta: list[int]):
        self.totals, self.quanta = totals, quanta
        self.places: dict[int, list[int]] = {}

    def sent(self, queue: int, turn: int) -> int:
        return min(self.totals[queue], turn * self.quanta[queue] // _UNIT)

    def round(self, turn: int) -> list[int]:
        """First place on the line of each queue's tokens of this turn."""
        if turn in self.places:
            return self.places[turn]
        if len(self.places) > 4096:
            self.places.clear()
        now = [self.sent(q, turn) for q in range(len(self.totals))]
        place, places = sum(now), []
        for queue, n in enumerate(now):
            places.append(place)
            place += self.sent(queue, turn + 1) - n
        self.places[turn] = places
        return places

    def pieces(self, queue: int, start: int, n: int, length: int) -> Iterator[tuple[int, int, int]]:
        """(tokens, sequence, offset) of each piece of the n tokens from ``start`` of the queue."""
        end, turn = start + n, start * _UNIT // self.quanta[queue]
        while start < end:
            while self.sent(queue, turn + 1) <= start:
                turn += 1
            place = self.round(turn)[queue] + start - self.sent(queue, turn)
            take = min(end, self.sent(queue, turn + 1)) - start
            take = min(take, length - place % length)
            yield take, place // length, place % length
            start += take


def mixture_turns(totals: Mapping[str, int], weights: Mapping[str, float] | None, window: int) -> Turns:
    """Turns that give every queue its share of each window.

    Without ``weights`` the shares are those of the corpus, so that all queues
    end together. With them, a queue that runs dry leaves its place to the
    others; a queue without a weight shares what the corpus has of it.
    """
    total = max(sum(totals.values()), 1)
    shares = {q: (weights or {}).get(q, n / total) for q, n in totals.items()}
    scale = sum(shares.values()) or 1.0
    quanta = [max(1, round(shares[q] / scale * window * _UNIT)) for q in totals]
    return Turns(list(totals.values()), quanta)


def pack(tokens: DataFrame, length: int = SEQUENCE_LENGTH, window_sequences: int = WINDOW_SEQUENCES,
         weights: Mapping[str, float] | None = None,
         finish: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch, schema: str = PIECES) -> DataFrame:
    """Place the rows of a stored ``tokenize`` result in sequences.

    One row per piece of a document: doc_id, start (its document's tokens
    before it), doc_tokens, sequence_id, offset, ids. Each token lies in one
    piece; offsets have no gap. Rows that repeat an id are packed each. ``finish``
    may turn each batch of pieces into one of another ``schema`` before it leaves
    its task.
    """
    parts = materialize(tokens.groupBy("queue", "part").agg(F.sum(F.size("ids")).alias("n")))
    weighted = list(weights or {})
    most = max(OWN_QUEUES, len(weighted))
    by_queue = parts.groupBy("queue").agg(F.sum("n").alias("n")).orderBy(
        F.col("queue").isin(weighted).desc(), F.desc("n"), "queue")
    own = {r["queue"]: r["n"] for r in by_queue.limit(most).collect()}
    rest = parts.where(~F.col("queue").isin(list(own))).agg(F.sum("n")).first()[0] if len(own) == most else 0
    totals = own | ({"\0rest": rest} if rest else {})
    turns = mixture_turns(totals, weights, length * window_sequences)
    number = F.coalesce(F.element_at(F.create_map(*chain.from_iterable(
        (F.lit(q), F.lit(i)) for i, q in enumerate(totals))), F.col("queue")), F.lit(len(own))) if own else F.lit(0)
    earlier = Window.partitionBy("lane").orderBy("part", "queue").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.withColumn("lane", number).select(
        "queue", "part", "lane", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column("ids")
        rows = []
        for i, (lane, at, n) in enumerate(zip(batch.column("lane").to_pylist(), batch.column("at").to_pylist(),
                                              ids.value_lengths().to_pylist())):
            start = 0
            for take, sequence, offset in turns.pieces(lane, at, n, length):
                rows.append((i, start, take, n, sequence, offset))
                start += take
        row, start, take, n, sequence, offset = np.array(rows, dtype=np.int64).reshape(-1, 6).T
        edges = pa.array(np.concatenate([[0], np.cumsum(take)]), pa.int32())
        return finish(pa.record_batch([
            batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(n), pa.array(sequence),
            pa.array(offset), pa.ListArray.from_arrays(edges, ids.flatten()),
        ], names=["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = np.concatenate([[0], np.cumsum(batch.column("ids").value_lengths().to_numpy())])
            start = 0
            while start < len(batch):
                end = max(start + 1, int(np.searchsorted(before, before[start] + PLACED_TOKENS, side="right")) - 1)
                yield place(batch.slice(start, end - start))
                start = end

    placed = tokens.join(bases, ["queue", "part"]).select(
        "doc_id", "lane", (F.col("base") + F.col("before")).alias("at"), "ids")
    return placed.mapInArrow(run, schema)


def read_tokenizer(path: str) -> str:
    """A tokenizer's definition as text, checked to be JSON."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    json.loads(text)
    return text


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, **options) -> DataFrame:
    """Tokenize and pack all documents; see ``pack`` for the options and columns."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(materialize(tokenize(docs, read_tokenizer(path))), **options)


def piece_checksums(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Replace the ids of each piece by their number and the CRC-32 of their 32-bit little-endian form."""
    ids = pieces.column("ids")
    flat = ids.flatten().to_numpy().astype("<u4")
    edges = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
    sums = [zlib.crc32(flat[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    return pa.record_batch([
        pieces.column("doc_id"), pieces.column("start"), pa.array(np.diff(edges), pa.int64()), pa.array(sums, pa.int64()),
        pieces.column("doc_tokens"), pieces.column("sequence_id"), pieces.column("offset"),
    ], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies in the training sequences."""
    return pack_documents(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), finish=piece_checksums,
        schema="doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
