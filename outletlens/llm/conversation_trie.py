"""What conversations have in common from their first turn on, as a tree of shared beginnings.

Every turn gets a 16-byte id from its role and text, so a conversation is a string of
fixed-width ids.  These strings are sorted over all tasks, and each task builds an adaptive
radix tree of its range; tree nodes stand for bytes, and only depths of whole turns count.
A beginning that reaches into the next range is known there by its neighbour's first string:
both tasks return their share of it, and the shares add up.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens.llm.corpus import stored
from outletlens.llm.group_index import ASKS, search_in_groups
from outletlens.llm.radix_tree import Node, common_length, insert
from outletlens.operators.lookup import small_side

TURN_BYTES = 16
SEQUENCES_PER_TREE = 20_000
NOTHING_ENDS = hashlib.sha256().hexdigest()

SEQUENCE = "key binary, lengths array<int>, n long, conv_id long, ends string"
SHARE = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends string")
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name
    further ``conv_id``s that have no turns.  Turns go by number, null first, turns of one
    number by role and text in a fixed order; repeated rows are turns of their own.  Null roles
    and texts count as empty, rows without a ``conv_id`` as none.  Without conversations the
    result is empty.  Other columns are ignored.

    ``conv_id`` is the smallest conversation with this beginning and ``parent_conv_id`` that of
    the beginning one turn shorter; ``n_convs`` counts the conversations, ``n_children`` the
    beginnings one turn longer, ``n_leaves`` those of the subtree that nothing continues.
    ``saved_tokens`` is what storing each shared turn once saves in the subtree, in characters;
    ``ends_sha256`` digests the ids of the conversations that end here.
    """
    sequences = stored(_distinct(_sequences(turns, conversations)))
    trees = -(-sequences.count() // SEQUENCES_PER_TREE) or 1
    ranges = stored(sequences.repartitionByRange(trees, "key").withColumn("tree", F.spark_partition_id()))
    # One row per tree: where the ranges before and after it end and begin.
    order = Window.orderBy("tree")
    borders = ranges.groupBy("tree").agg(F.min("key").alias("first"), F.max("key").alias("last")).select(
        "tree", F.lit(True).alias(ASKS), F.lead("first").over(order).alias("key"),
        F.lag("last").over(order).alias("before"))
    rows = ranges.withColumn(ASKS, F.lit(False)).unionByName(borders, allowMissingColumns=True)
    shares = stored(search_in_groups(rows, ["tree"], _tree, _beginnings, SHARE))

    divided = stored(shares.where("node IS NOT NULL").groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in SUMS], F.max("ends").alias("ends")))
    parents = small_side(divided.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    whole = shares.where("node IS NULL")
    under_divided = whole.where("parent IS NOT NULL").drop("parent_conv_id").unionByName(
        divided, allowMissingColumns=True).join(parents, "parent", "left").withColumnRenamed("above", "parent_conv_id")
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, F.coalesce("ends", F.lit(NOTHING_ENDS)).alias("ends_sha256")]
    return whole.where("parent IS NULL").select(*columns).unionByName(under_divided.select(*columns))


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation as the string of its turns' ids, with the turns' lengths."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    ids = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    listed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).cast("long").alias("turn"),
                 ids.alias("id"), F.length(text).alias("length")).alias("turn"))
    if conversations is not None:
        listed = listed.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    # Nulls, which stand for conversations without turns, are not collected.
    by_conversation = listed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return by_conversation.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"),
                                  F.col("turns.length").alias("lengths"))


def _distinct(sequences: DataFrame) -> DataFrame:
    """Equal conversations as one row: how many, the smallest id, and a digest of all ids in order.

    The ids of a group are read in order and never held together, however many there are.
    """
    def merge(batches):
        key, lengths, n, first, digest = None, None, 0, None, None

        def row():
            return key, lengths, n, first, digest.hexdigest()

        for batch in batches:
            done, at = [], 0
            for found, same in groupby(batch["key"]):
                size = sum(1 for _ in same)
                ids = batch["conv_id"].iloc[at:at + size]
                text = ",".join(map(str, ids)).encode()
                if found != key:
                    if key is not None:
                        done.append(row())
                    key, lengths, n, first, digest = found, batch["lengths"].iloc[at], 0, ids.iloc[0], hashlib.sha256()
                else:
                    text = b"," + text
                digest.update(text)
                n, at = n + size, at + size
            if done:
                yield pd.DataFrame(done, columns=["key", "lengths", "n", "conv_id", "ends"])
        if key is not None:
            yield pd.DataFrame([row()], columns=["key", "lengths", "n", "conv_id", "ends"])

    return (sequences.select("key", "lengths", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInPandas(merge, SEQUENCE))


def _tree(rows: pd.DataFrame) -> tuple[Node, pd.DataFrame]:
    rows = rows.sort_values("key", ignore_index=True)
    root = Node(b"")
    for number, key in enumerate(rows["key"]):
        insert(root, key, number)
    return root, rows


def _beginnings(tree: tuple[Node, pd.DataFrame], border: pd.DataFrame) -> pd.DataFrame:
    """This range's share of every beginning in it.

    A beginning also found in a neighbouring range carries an id (``node``) under which its
    shares meet.  Its turn is then counted as stored, and it as someone's child or as a leaf,
    in the last range that has it.
    """
    root, rows = tree
    keys, lengths = rows["key"].tolist(), rows["lengths"].tolist()
    counts, lowest, digests = rows["n"].tolist(), rows["conv_id"].tolist(), rows["ends"].tolist()
    before, after = border["before"].iloc[0], border["key"].iloc[0]
    last_row = len(keys) - 1
    held_before = -1 if before is None else common_length(before, keys[0]) // TURN_BYTES
    held_after = -1 if after is None else common_length(after, keys[-1]) // TURN_BYTES

    visits, at = [(root, 0, -1)], 0
    while at < len(visits):
        node, start, _ = visits[at]
        visits += [(child, start + len(node.path), at) for child in node.below()]
        at += 1
    # Per visited node: conversations, smallest id, first and last row, leaves, saved characters, topmost beginnings.
    sums = [[0, None, last_row, 0, 0, 0, []] for _ in visits]
    out, parents, closed = [], [], []
    for at in range(len(visits) - 1, -1, -1):
        node, start, above = visits[at]
        n, low, first, last, leaves, saved, tops = sums[at]
        end = start + len(node.path)
        own = node.value
        if own is not None:
            n, low = n + counts[own], lowest[own] if low is None else min(low, lowest[own])
            first, last = min(first, own), max(last, own)
        for depth in range(end // TURN_BYTES, start // TURN_BYTES if at else -1, -1):
            goes_on = last == last_row and depth <= held_after
            length = lengths[last][depth - 1] if depth else 0
            leaves += not tops and not goes_on
            saved += int(length) * (n - (not goes_on))
            name = None
            if goes_on or (first == 0 and depth <= held_before):
                name = hashlib.md5(keys[last][:depth * TURN_BYTES]).digest()
            ends = digests[own] if own is not None and depth * TURN_BYTES == end else None
            for top in tops:
                parents[top] = len(out)
            out.append((name, low, depth, n, sum(closed[top] for top in tops), leaves, saved, ends))
            tops = [len(out) - 1]
            parents.append(-1)
            closed.append(not goes_on)
        if above >= 0:
            up = sums[above]
            up[0] += n
            up[1] = low if up[1] is None else min(up[1], low)
            up[2], up[3] = min(up[2], first), max(up[3], last)
            up[4] += leaves
            up[5] += saved
            up[6] += tops
    found = pd.DataFrame(out, columns=["node", "conv_id", "depth", *SUMS, "ends"])
    at = np.array(parents)
    found["parent"] = [out[p][0] if p >= 0 else None for p in parents]
    known = pd.array(found["conv_id"].to_numpy()[at], dtype="Int64")
    known[(at < 0) | found["parent"].notna().to_numpy()] = pd.NA
    found["parent_conv_id"] = known
    return found[["node", "parent", "conv_id", "depth", "parent_conv_id", *SUMS, "ends"]]
