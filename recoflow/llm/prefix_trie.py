"""The trie of shared beginnings of conversations, to see what prefix caching saves.

Conversations are sorted by their turns, so those with a common beginning are
neighbours, and the number of turns that neighbours share tells where they
part. Each task takes these numbers in descending order and joins the
neighbours' groups with a union-find; every join makes a branching node, and the
turns between two joins the nodes in between. Nodes that may go on in another
task's rows are handed on as totals and added up across tasks.

A turn is known by a digest of its role and text. One conversation's digests
lie in one row, at about 30 bytes a turn. Null role or text counts as empty.
Turns are ordered by number, null first; turns of one number by their digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recoflow.operators.tables import materialize

TURNS_PER_TASK = 50_000
# key and parent_key name nodes that other tasks may know too; ids are the conversations that end at such a node.
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, key binary, parent_key binary, ids string, part long")
NO_ENDS = hashlib.sha256().hexdigest()


@dataclass(slots=True)
class Group:
    """Neighbours that share ``depth`` turns: a node whose children are known, and what lies below it.

    first, last: numbers of its first and last distinct conversation. below:
    places of its children in the list of finished nodes.
    """

    depth: int
    first: int
    last: int
    conv_id: int
    size: int
    children: int = 0
    leaves: int = 0
    saved: int = 0
    below: list[int] = field(default_factory=list)


def _prefix_keys(path: list[bytes], depth: int) -> list[bytes]:
    """A name for each beginning of 0 to ``depth`` turns."""
    total, keys = hashlib.md5(), []
    for k in range(depth + 1):
        if k:
            total.update(path[k - 1])
        keys.append(total.digest())
    return keys


class Forest:
    """The nodes of one task's sorted conversations.

    before, after: how many turns its first conversation shares with the last
    one of the task before, and its last with the first one of the task after;
    -1 for none. Nodes up to these depths are shared with other tasks.
    """

    def __init__(self, part: int, before: int, after: int):
        self.part, self.before, self.after = part, before, after
        self.groups: list[Group] = []
        # Of each distinct conversation: its union-find parent, turns shared with the one before it, number of
        # turns, bytes of the turns it adds, and digest of its ids.
        self.parents: list[int] = []
        self.shared: list[int] = []
        self.lengths: list[int] = []
        self.sizes: list[list[int]] = []
        self.ends: list[str] = []
        self.nodes: list[list] = []

    def read(self, rows: Iterator[tuple]) -> None:
        """Take sorted (path, conv_id) rows; equal conversations become one with several ids."""
        path: list[bytes] = []
        for turns, copies in groupby(rows, itemgetter(0)):
            members = [conv_id for _, conv_id in copies]
            i, previous, path = len(self.groups), path, [turn["digest"] for turn in turns]
            shared = next((k for k, (a, b) in enumerate(zip(previous, path)) if a != b), len(previous)) if i else 0
            ids = ",".join(map(str, members))
            self.groups.append(Group(len(path), i, i, members[0], len(members)))
            self.parents.append(i)
            self.shared.append(shared)
            self.lengths.append(len(path))
            self.sizes.append([turn["bytes"] for turn in turns[shared:]])
            self.ends.append(hashlib.sha256(ids.encode()).hexdigest())
            if not i:
                self.first_ids, self.keys = ids, _prefix_keys(path, self.before)
        self.last, self.last_ids, self.last_keys = len(self.groups) - 1, ids, _prefix_keys(path, self.after)

    def root(self, i: int) -> int:
        while self.parents[i] != i:
            self.parents[i] = self.parents[self.parents[i]]
            i = self.parents[i]
        return i

    def finish(self, group: Group) -> None:
        """Write down the group's node and move the group up to the node's parent."""
        depth, first = group.depth, group.first
        known = first == 0 and depth <= self.before
        goes_on = group.last == self.last and depth <= self.after
        key = self.keys[depth] if known else self.last_keys[depth] if goes_on else None
        digest, ids = NO_ENDS, None
        if self.lengths[first] == depth:
            digest = self.ends[first]
            if known or goes_on and first == self.last:
                ids = self.first_ids if first == 0 else self.last_ids
        size = self.sizes[first][depth - 1 - self.shared[first]] if depth else 0
        group.leaves += not group.below and not goes_on
        group.saved += (group.size - (not known)) * size
        for child in group.below:
            self.nodes[child][2] = None if key else group.conv_id
            self.nodes[child][9] = key
        self.nodes.append([group.conv_id, depth, None, group.size, group.children, group.leaves, group.saved, digest,
                           key, None, ids, self.part])
        group.depth, group.children, group.below = depth - 1, int(not known), [len(self.nodes) - 1]

    def join(self) -> None:
        """Merge neighbours from the deepest common beginning to the root."""
        for i in sorted(range(1, len(self.groups)), key=self.shared.__getitem__, reverse=True):
            a, b = self.root(i - 1), self.root(i)
            left, right = self.groups[a], self.groups[b]
            for group in (left, right):
                while group.depth > self.shared[i]:
                    self.finish(group)
            left.last, left.conv_id, left.size = right.last, min(left.conv_id, right.conv_id), left.size + right.size
            left.children, left.leaves, left.saved = (
                left.children + right.children, left.leaves + right.leaves, left.saved + right.saved)
            left.below += right.below
            self.parents[b] = a
        while self.groups[0].depth >= 0:
            self.finish(self.groups[0])


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path): every conversation with the digests and text sizes of its turns in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("digest"),
        F.octet_length(text).alias("bytes")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("t", F.lit(None)))
    return rows.groupBy("conv_id").agg(F.transform(
        F.array_sort(F.collect_list("t")), lambda t: F.struct(t["digest"], t["bytes"])).alias("path"))


def _task_edges(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each task's part of the sorted conversations, the turns its ends share with the parts beside it."""
    ends = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    previous = F.lag("last").over(Window.orderBy("part"))
    parted = F.array_position(F.zip_with("previous", "first", lambda a, b: a["digest"].eqNullSafe(b["digest"])), False)
    rows = (ends.withColumn("previous", previous)
            .select("part", F.when(parted > 0, parted - 1).otherwise(F.size("first")).alias("shared"),
                    F.col("previous").isNull().alias("start")).orderBy("part").collect())
    before = [-1 if row["start"] else row["shared"] for row in rows]
    return {row["part"]: edges for row, edges in zip(rows, zip(before, before[1:] + [-1]))}


def _merge(nodes: DataFrame) -> DataFrame:
    """Add up the nodes that several tasks know, and tell their children which conversation names them."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        for key, portions in groupby(rows, itemgetter(0)):
            total, between = hashlib.sha256(), b""
            for _, ids in portions:
                total.update(between + ids.encode())
                between = b","
            yield pa.record_batch([pa.array([key], pa.binary()), pa.array([total.hexdigest()])], names=["key", "ends"])

    ends = (nodes.where("ids is not null").select("key", "ids", "part").repartition("key")
            .sortWithinPartitions("key", "part").select("key", "ids").mapInArrow(digest, "key binary, ends string"))
    totals = nodes.where("key is not null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))).alias("ends_sha256"),
        F.max("parent_key").alias("parent_key"))
    shared = materialize(totals.join(ends, "key", "left").withColumn(
        "ends_sha256", F.coalesce("ends", "ends_sha256", F.lit(NO_ENDS))).drop("ends"))
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    own = nodes.where("key is null")
    below = own.where("parent_key is not null").drop("parent_conv_id").unionByName(shared, allowMissingColumns=True)
    return own.where("parent_key is null").select(columns).unionByName(
        below.join(parents, "parent_key", "left").select(columns))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                turns_per_task: int = TURNS_PER_TASK) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name
    further conv_ids, which have no turns. A node is named by its depth in
    turns and the smallest conv_id that begins with it, and its parent likewise.
    n_convs: conversations that begin with it. n_children, n_leaves: nodes
    right below it, and childless ones in its subtree, itself included.
    saved_tokens: bytes of text in its subtree that a cache of beginnings
    spares, as all conversations of a node but one find its last turn there.
    ends_sha256: digest of the ascending ids of the conversations that end
    there. An empty table has no rows.
    """
    sequences = materialize(_sequences(turns, conversations))
    total = sequences.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    ordered = materialize(
        sequences.repartitionByRange(1 + total // turns_per_task, "path", "conv_id")
        .select("path", "conv_id", F.spark_partition_id().alias("part")))
    edges = _task_edges(ordered)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        for part, some in groupby(rows, itemgetter(2)):
            forest = Forest(part, *edges[part])
            forest.read(row[:2] for row in some)
            forest.join()
            for start in range(0, len(forest.nodes), 10_000):
                values = zip(*forest.nodes[start:start + 10_000])
                yield pa.record_batch([pa.array(v, t) for v, t in zip(values, types)], names=names)

    fields = [f.split() for f in NODES.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = [name for name, _ in fields], [kinds[kind] for _, kind in fields]
    return _merge(materialize(
        ordered.repartitionById(max(edges, default=0) + 1, "part").sortWithinPartitions("part", "path", "conv_id")
        .select("path", "conv_id", "part").mapInArrow(run, NODES)))
