"""Prefix trie over conversations: which conversations begin alike, and how much text that saves.

A node stands for one distinct sequence of first turns.  Most sequences belong
to a single conversation, and a count-min sketch over digests proves that for
nearly all of them.  Their nodes need no comparison and are written where the
conversation is.  Only digests that the sketch can't tell apart from shared
ones are grouped, exactly.

The smallest member of a node is its owner.  Whoever owns a node owns all
nodes further down its own path, so one depth for each conversation says what
it owns, and sums over subtrees become sums over members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.words import mix
from candlewick.session import stored

#: Bytes of a digest; different sequences never share one in practice.
DIGEST_BYTES = 16

#: Rows of the sketch; each digest is counted once in each.
ROWS = 3

#: Counters that travel together when the sketches of all tasks are added up.
BLOCK = 1 << 15

#: Counters in a row: four for each prefix, but no more than this.  The bits that every task gets
#: then take 12.5 MB.  With more than some 30 million prefixes the sketch proves fewer of them
#: single, and more are grouped than needed; results stay the same.
MOST_COUNTERS = 1 << 25

#: Nodes with more members go to every task when members look up the owner: one in as many prefixes at most.
MANY_MEMBERS = 100_000

#: Conversations whose numbers are joined before the numbers of a node are hashed in order.
NUMBERS_AT_ONCE = 4096


@dataclass
class Trie:
    """The nodes, and the node that each conversation ends at.

    ``nodes``: conv_id (owner), depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_words, n_ends (members with no more turns).
    ``ends``: conv_id, node_conv_id, depth; only for nodes with several members.
    """

    nodes: DataFrame
    ends: DataFrame


def turn_lists(turns: DataFrame, others: DataFrame | None) -> DataFrame:
    """One row per conversation with the digests and word counts of its turns, in order; texts stay where they are."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(" "), role, text)
    digest = F.unhex(F.left(F.sha2(content, 256), F.lit(2 * DIGEST_BYTES)))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    own = F.struct("turn", role.alias("role"), digest.alias("digest"), words.alias("words"))
    rows = turns.select("conv_id", own.alias("own"))
    if others is not None:
        rows = rows.unionByName(others.select("conv_id"), allowMissingColumns=True)
    lists = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("own")).alias("own"))
    return lists.select("conv_id", F.col("own.digest").alias("digests"), F.col("own.words").alias("words"))


def prefix_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the digests of turns into those of prefixes, joined in one value, and word counts into running sums."""
    for batch in batches:
        joined, sums = [], []
        for turns, words in zip(batch.column("digests").to_pylist(), batch.column("words").to_pylist(), strict=True):
            own = [b""]
            for turn in turns:
                own.append(blake2b(own[-1] + turn, digest_size=DIGEST_BYTES).digest())
            joined.append(b"".join(own))
            sums.append([0, *accumulate(words)])
        columns = [batch.column("conv_id"), pa.array(joined, pa.binary()), pa.array(sums, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "prefixes", "sums"])


def places_of(prefixes: pa.Array, width: int) -> np.ndarray:
    """The counters of each prefix in a column of joined digests, one in each row of the sketch."""
    halves = np.frombuffer(b"".join(prefixes.to_pylist()), np.uint64).reshape(-1, 2)
    rows = [mix(halves[:, 0] + np.uint64(row) * halves[:, 1]) % np.uint64(width) + np.uint64(row * width) for row in range(ROWS)]
    return np.stack(rows).astype(np.int64)


def block_row(block: int, counts: np.ndarray) -> pa.RecordBatch:
    """One block of counters, each 0, 1 or 2 (two or more), as bits."""
    bits = [pa.array([np.packbits(counts == times).tobytes()], pa.binary()) for times in (1, 2)]
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), *bits], names=["block", "once", "more"])


def shared_counters(paths: DataFrame, width: int) -> np.ndarray:
    """Bits that tell which counters of the count-min sketch reached two.

    Tasks count on their own.  Blocks of counters are then added up in many
    tasks, and only one bit for each counter reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ROWS * width, np.uint8)
        for batch in batches:
            for row in places_of(batch.column("prefixes"), width):
                places, times = np.unique(row, return_counts=True)
                counts[places] = np.minimum(counts[places] + times, 2)
        blocks = counts.reshape(-1, BLOCK)
        for block in np.flatnonzero(blocks.any(axis=1)).tolist():
            yield block_row(block, blocks[block])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, more = (np.unpackbits(np.frombuffer(row[name], np.uint8)) for name in ("once", "more"))
                total[row["block"]] = np.minimum(total.get(row["block"], 0) + once + 2 * more, 2)
        for block, counts in total.items():
            yield block_row(block, counts)

    schema = "block long, once binary, more binary"
    blocks = paths.select("prefixes").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    shared = np.zeros((ROWS * width // BLOCK, BLOCK // 8), np.uint8)
    for row in blocks.select("block", "more").collect():
        shared[row.block] = np.frombuffer(row.more, np.uint8)
    return shared.ravel()


def screened(paths: DataFrame) -> DataFrame:
    """Add ``length`` and ``shared``, the number of turns in which other conversations may begin alike."""
    prefixes = paths.agg(F.sum(F.octet_length("prefixes"))).first()[0] or 0
    width = min(MOST_COUNTERS, BLOCK * (1 + 4 * prefixes // DIGEST_BYTES // BLOCK))
    sent = paths.sparkSession.sparkContext.broadcast(shared_counters(paths, width))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = places_of(batch.column("prefixes"), width)
            counted = (sent.value[places // 8] >> (7 - places % 8).astype(np.uint8)) & 1
            single = np.append(np.flatnonzero(~counted.all(axis=0)), places.shape[1])
            lengths = batch.column("sums").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) - 1
            first = np.cumsum(lengths) - lengths
            shared = np.minimum(single[np.searchsorted(single, first)] - first, lengths)
            columns = [*batch.columns, pa.array(lengths, pa.int32()), pa.array(shared, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "length", "shared"])

    kind = paths.schema["conv_id"].dataType.simpleString()
    return paths.mapInArrow(screen, f"conv_id {kind}, prefixes binary, sums array<long>, length int, shared int")


def prefix(depth: Column) -> Column:
    """The digest of the first ``depth`` turns: nothing for the root, null above it."""
    return F.when(depth >= 0, F.substring("prefixes", F.greatest(depth - 1, F.lit(0)) * DIGEST_BYTES + 1, F.when(depth > 0, DIGEST_BYTES).otherwise(0)))


def at_each_depth(paths: DataFrame, fields: Callable[[Column], list[Column]]) -> DataFrame:
    """One row per conversation and depth that may be shared, the root's included."""
    steps = F.transform(F.sequence(F.lit(0), "shared"), lambda depth: F.struct(depth.alias("depth"), prefix(depth).alias("node"), *fields(depth)))
    return paths.select("conv_id", F.explode(steps).alias("step")).select("conv_id", "step.*")


def with_owner(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``node_conv_id``, the owner of each row's ``node``.

    A node that very many rows may look up is sent to them, so that they needn't meet in one task.
    """
    known = [F.col("node"), F.col("conv_id").alias("node_conv_id")]
    large = F.broadcast(groups.filter(F.col("n_convs") > MANY_MEMBERS).select(known))
    small = groups.filter(F.col("n_convs") <= MANY_MEMBERS).select(known)
    return rows.join(large, "node").unionByName(rows.join(large, "node", "left_anti").join(small, "node"))


def conversation_trie(turns: DataFrame, others: DataFrame | None = None) -> Trie:
    """The prefix trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, then by role and a digest of the
    text.  A null role or text counts as empty, and repeated turns count each.
    ``others`` (conv_id) may name conversations that have no turns; they end at
    the root, whose depth is 0.  A null ``conv_id`` is a conversation, too, and
    never owns what it shares.  Other columns are ignored.  Without any
    conversation there are no nodes, not even a root.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    lists = turn_lists(turns, others).mapInArrow(prefix_digests, f"conv_id {kind}, prefixes binary, sums array<long>")
    paths = stored(screened(stored(lists, "trie-paths")), "trie-screened")

    def place(depth: Column) -> list[Column]:
        last = F.col("shared") == depth
        more = F.col("length") > depth
        return [prefix(depth - 1).alias("parent"), (~more).cast("long").alias("ends"), (last & more).cast("long").alias("tails")]

    counts = [F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("ends").alias("n_ends"), F.sum("tails").alias("tails")]
    owners = stored(at_each_depth(paths, place).groupBy("node", "parent", "depth").agg(*counts), "trie-groups")
    children = owners.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    groups = owners.join(children, "node", "left").withColumn("n_children", F.col("tails") + F.coalesce("children", F.lit(0)))

    owned = groups.groupBy(F.col("conv_id").alias("owner")).agg(
        F.min("depth").alias("owned_from"), F.max(F.col("n_children") == 0).alias("owns_leaf")
    )
    judged = paths.join(owned, F.col("conv_id").eqNullSafe(F.col("owner")), "left").withColumns(
        {
            "owned_from": F.coalesce("owned_from", F.col("shared") + 1),
            "leaf": (F.col("length") > F.col("shared")) | F.coalesce("owns_leaf", F.lit(False)),
        }
    )

    def below(depth: Column) -> list[Column]:
        copied = F.get("sums", F.greatest(F.col("owned_from") - 1, F.lit(0))) - F.get("sums", F.greatest(depth - 1, F.lit(0)))
        return [F.greatest(copied, F.lit(0)).alias("saved"), F.col("leaf").cast("long").alias("leaf")]

    sums = at_each_depth(judged, below).filter("saved > 0 or leaf > 0").groupBy("node")
    groups = groups.join(sums.agg(F.sum("saved").alias("saved_words"), F.sum("leaf").alias("n_leaves")), "node", "left")
    parents = with_owner(groups.filter("depth > 0").withColumnsRenamed({"node": "own", "parent": "node"}), owners)
    last = with_owner(paths.select("conv_id", "length", "shared", prefix(F.col("shared")).alias("node")), owners)

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "n_ends"]
    root = groups.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast(kind))
    shared = root.select(columns).unionByName(parents.withColumnRenamed("node_conv_id", "parent_conv_id").select(columns))
    tails = last.filter("length > shared").withColumn("depth", F.explode(F.sequence(F.col("shared") + 1, F.col("length"))))
    tails = tails.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") == F.col("shared") + 1, F.col("node_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"),
        (F.col("depth") < F.col("length")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_words"),
        (F.col("depth") == F.col("length")).cast("long").alias("n_ends"),
    )
    nodes = shared.fillna(0, ["n_leaves", "saved_words"]).unionByName(tails)
    ends = last.filter("length = shared").select("conv_id", "node_conv_id", F.col("shared").alias("depth"))
    return Trie(nodes, ends)


def number_list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending numbers of all conversations that end at a node, joined by commas.

    Numbers are joined in blocks first.  The blocks of a node then pass a
    running hash in order, so no task holds them all.  A null number is left out.
    """
    block = F.floor(F.col("conv_id") / NUMBERS_AT_ONCE).alias("block")
    numbers = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("numbers")
    blocks = ends.filter("conv_id is not null").groupBy("node_conv_id", "depth", block).agg(numbers)
    kind = ends.schema["node_conv_id"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (node, depth), own in groupby(rows, lambda row: (row["node_conv_id"], row["depth"])):
            running = sha256(next(own)["numbers"].encode())
            for row in own:
                running.update(b"," + row["numbers"].encode())
            yield pa.RecordBatch.from_pylist([{"node_conv_id": node, "depth": depth, "ends_sha256": running.hexdigest()}], made)

    made = pa.schema([("node_conv_id", pa.int64()), ("depth", pa.int32()), ("ends_sha256", pa.string())])
    ordered = blocks.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "block")
    return ordered.mapInArrow(digests, f"node_conv_id {kind}, depth int, ends_sha256 string")
