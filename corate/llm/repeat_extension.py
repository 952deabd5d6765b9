"""Extend the repeats found within shards to all maximal repeats of the full corpus.

A shard holds only a segment of each text, so it can find where maximal repeats may start but not
where they end. The suffixes at these positions are sorted incrementally, one chunk of bytes per
pass. Suffixes with the same prefix so far form a node of the LCP interval tree. Each pass fetches
the next chunk of every suffix (its tail) and scans each node's distinct tails as a suffix array. A
repeat ends where its occurrences diverge. Occurrences that share a full tail continue as a new
node, provided that they are not all preceded by the same byte.

Identical tails are aggregated before the scan, and a node with too many distinct tails uses a
smaller step. As a result, no task collects all occurrences of a passage, however frequent it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count_distinct,
    expr,
    least,
    lit,
    nvl,
    size,
    struct,
    xxhash64,
)

from corate.llm.arrays import row_indices, run_start_mask, common_prefix_length
from corate.llm.columns import DIGEST_BYTES, digest
from corate.llm.suffix_array import SuffixArray, maximal_repeats
from corate.llm.tasks import SLICE_SIZE, map_batches, map_groups
from corate.plans.lookup import lookup_join, salted_lookup_join
from corate.plans.scratch import materialize, scratch_scope, stores_result

# Growth factor of the step size per pass, and the maximum step size in bytes.
_WIDENING, _LONGEST_STEP = 8, 2**20
_NODE_BYTES = 2**25

_CURSOR_COLUMNS = ["start", "node", "done", "step"]
_TAILS_SCHEMA = "digest binary, copies bigint, start bigint, node binary, step bigint, left int, tail binary"
_SCAN_SCHEMA = "branch binary, head binary, repeats array<struct<repeat_id: string, length: bigint>>"


@stores_result
def extend_repeats(texts: DataFrame, window: int, node_tails: int) -> DataFrame:
    """Return ``digest, start, repeats``, listing each repeat's ``repeat_id, length`` at ``start``.

    A position's repeats may be split across several rows. ``texts`` has one row per ``digest``,
    with its ``data``, its ``copies`` and an array ``start`` of candidate positions. If one
    occurrence of a ``window``-byte substring is listed, all of its occurrences must be listed.
    ``node_tails`` limits the number of distinct tails scanned together.
    """
    initial_state = "binary(NULL) AS node", "0L AS done", f"{2 * window}L AS step"
    cursors = texts.selectExpr("digest", "explode(start) AS start", *initial_state)
    heads = texts.selectExpr("digest AS node", "data AS head").limit(0)
    results = []
    while not results or not cursors.isEmpty():
        with scratch_scope(texts.sparkSession) as retain:
            tails = _split_skewed_nodes(
                materialize(_read_tails(cursors, texts, window)), node_tails
            )
            tails = tails.withColumn("branch", digest(concat("node", "tail")))
            scanned = retain(_scan_nodes(tails, heads))
            branch_results = scanned.selectExpr(
                "branch", "bigint(length(head)) AS done", "repeats"
            )
            occurrences = tails.select("branch", "digest", "start", "step")
            # Branches list the same repeats many times, so small files may expand to gigabytes.
            salt_key = struct("digest", "start")
            results.append(
                retain(
                    salted_lookup_join(occurrences, branch_results, "branch", salt_key)
                )
            )
        heads = scanned.selectExpr("branch AS node", "head").dropna()
        next_step = least(col("step") * _WIDENING, lit(_LONGEST_STEP))
        cursors = (
            results[-1].dropna().withColumns({"node": col("branch"), "step": next_step})
        )
    combined = reduce(DataFrame.union, results)
    return combined.filter(size("repeats") > 0).select("digest", "start", "repeats")


def _read_tails(cursors: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Fetch each cursor's next ``step`` bytes and the byte ``left`` of its start (-1 if none)."""

    def extract_tails(text: dict) -> Iterator[tuple]:
        data = text["data"]
        for start, node, matched, step in map(
            itemgetter(*_CURSOR_COLUMNS), text["places"]
        ):
            node = (
                node
                or hashlib.sha256(data[start : start + window]).digest()[:DIGEST_BYTES]
            )
            left = data[start - 1] if start else -1
            tail = data[start + matched : start + matched + step]
            yield text["digest"], text["copies"], start, node, step, left, tail

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            max_step = batch["places"].flatten().field("step").to_numpy().max()
            rows = (row for text in batch.to_pylist() for row in extract_tails(text))
            while chunk := list(islice(rows, 1 + SLICE_SIZE // max_step)):
                yield tuple(zip(*chunk))

    cursors_by_text = cursors.groupBy("digest").agg(
        collect_list(struct(*_CURSOR_COLUMNS)).alias("places")
    )
    return map_batches(
        texts.drop("start").join(cursors_by_text.hint("merge"), "digest"),
        _TAILS_SCHEMA,
        process_batches,
    )


def _split_skewed_nodes(tails: DataFrame, node_tails: int) -> DataFrame:
    """Halve each skewed node's step until it fits. Step 1 always fits, having at most 256 bytes."""

    def check_size_limits(df: DataFrame) -> DataFrame:
        n_tails = count_distinct(xxhash64(truncated_tail))
        fits = (col("step") == 1) | (n_tails <= node_tails) & (
            n_tails * col("step") <= _NODE_BYTES
        )
        return df.groupBy("node", "step").agg(fits.alias("fits"))

    truncated_tail = expr("substring(tail, 1, step)")
    salt_key = struct("digest", "start")
    skewed_nodes = materialize(
        check_size_limits(tails).filter("NOT fits").select("node")
    )
    if skewed_nodes.isEmpty():
        return tails
    halved_steps = expr(
        "explode(transform(sequence(1, length(bin(step)) - 1), n -> step >> n))"
    )
    candidates = check_size_limits(
        lookup_join(tails, skewed_nodes, "node", salt_key).withColumn(
            "step", halved_steps
        )
    )
    reduced_steps = materialize(
        candidates.filter("fits").groupBy("node").agg(F.max("step").alias("shorter"))
    )
    adjusted = lookup_join(tails, reduced_steps, "node", salt_key, "left").withColumn(
        "step", nvl("shorter", "step")
    )
    return adjusted.withColumn("tail", truncated_tail)


def _scan_nodes(tails: DataFrame, heads: DataFrame) -> DataFrame:
    """Return the repeats that end in each ``branch``, and its ``head`` if it can be extended.

    A branch is one distinct tail of a node. A node's head is the prefix matched so far.
    """

    def scan_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        rows = batch.sort_by([("node", "ascending"), ("tail", "ascending")]).to_pylist()
        node_results = (
            _scan_node(list(group)) for _, group in groupby(rows, itemgetter("node"))
        )
        if scanned := [row for node_rows in node_results for row in node_rows]:
            yield tuple(zip(*scanned))

    branches = tails.groupBy("node", "branch", "step", "tail").agg(
        F.sum("copies").alias("copies"),
        F.min("left").alias("least"),
        F.max("left").alias("most"),
    )
    rows = branches.unionByName(heads, allowMissingColumns=True)
    return map_groups(
        rows.withColumn("key", xxhash64("node")), "key", _SCAN_SCHEMA, scan_batch
    )


def _scan_node(rows: list[dict]) -> Iterator[tuple]:
    """Scan one node's rows, sorted by tail. The head row, if any, has a null tail and is last."""
    head = rows.pop()["head"] if rows[-1]["tail"] is None else b""
    copies, min_left, max_left = np.array(
        list(map(itemgetter("copies", "least", "most"), rows))
    ).T
    # A tail with multiple occurrences gets two entries: for its min and its max preceding byte.
    entries = row_indices(1 + (copies > 1))
    left = np.where(run_start_mask(entries), min_left[entries], max_left[entries])
    left = np.where(left < 0, -1 - np.arange(len(left)), left)
    tails = [np.frombuffer(row["tail"], np.uint8) for row in rows]
    # Count the head as one shared symbol, so that a repeat can end where the tails begin.
    lcp = np.array(
        [
            0,
            *(
                1 + common_prefix_length(tails[a], tails[b])
                for a, b in pairwise(entries)
            ),
        ]
    )

    open_heads = [None] * len(rows)
    completed_repeats = [[] for _ in rows]
    suffixes = SuffixArray(entries, np.zeros_like(entries), lcp, left)
    for length, first, stop in maximal_repeats(suffixes, 1):
        content = head + rows[entries[first]]["tail"][: length - 1]
        if length - 1 == rows[0]["step"]:
            open_heads[entries[first]] = content
            continue
        repeat = hashlib.sha256(content).hexdigest(), len(content)
        for repeats in completed_repeats[entries[first] : entries[stop - 1] + 1]:
            repeats.append(repeat)
    return (
        (row["branch"], *result)
        for row, *result in zip(rows, open_heads, completed_repeats)
        if any(result)
    )
