"""Near-duplicate documents by bottom-k sketches of their word shingles.

Two documents are linked if the Jaccard similarity of their shingle sets is
at least ``threshold``; groups are the connected components of the links.

1. One hash function turns each shingle into a number. A document's sketch
   is its ``SKETCH`` smallest ones, and documents with equal sets become one
   node.
2. Inverted lists hold the nodes by retained value. Two linked nodes share at
   least ``SHARED`` retained values (with a chance of error below 1e-5), so a
   node need only be listed under its rarest ones: a passage that stands in
   very many documents makes no long lists unless it is most of their text.
3. Each list names a pivot, the member whose values are the most common:
   in a group of edited copies this is the version nearest to the original.
   All members that share a pivot are compared as one group. Large groups are
   cut into blocks that are compared pair by pair in separate tasks.
4. Within a group, sketches estimate the similarity of each pair and full sets
   confirm it. A pair whose members are connected already is skipped, so a
   group gives at most one link per member, never all its pairs.

Nulls and texts without words have no shingles and are linked with nothing.
Rows without an id are returned with null ``component_id`` and are kept.
Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.tables import written
from postlens.llm.text_arrays import Texts, again, chunks, mix, windows, within
from postlens.operators.components import connected_components

SKETCH = 64
SHARED = 32
SLOT_BITS = 20
SLACK = 0.25
BLOCK_NODES = 1000
BLOCK_SHINGLES = 2_000_000


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, as hashes of 63 bits, and where each text's begin.

    A text with fewer than ``size`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    words = texts.lowered().words()
    hashes, counts = words.hashes(), words.counts
    values, at = windows(hashes, words.first, size)
    owners = words.owners()[at]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        whole, _ = windows(hashes[(words.first[short][:, None] + np.arange(n)).ravel()], np.arange(len(short) + 1) * n, n)
        values, owners = np.concatenate([values, whole]), np.concatenate([owners, short])
    order = np.argsort(owners, kind="stable")
    values, owners = values[order] >> np.uint64(1), owners[order]
    new = ~again(within(values, owners))
    return values[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def _set_hashes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])[first]
        return (mix(np.diff(sums) + np.diff(first).astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.int64)))


def _shingled(size: int, most: int | None):
    """Per document: id, text hash, set size, set hash, and the ``most`` smallest shingles (all if None) in ascending order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                values, first = shingle_sets(Texts.of(part.column("text")), size)
                kept = []
                for a, b in zip(first[:-1], first[1:], strict=True):
                    own = values[a:b]
                    if most and len(own) > most:
                        own = np.partition(own, most)[:most]
                    kept.append(np.sort(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(np.diff(first)), pa.array(_set_hashes(values, first)), _lists(kept)],
                    ["doc_id", "text_hash", "n_shingles", "node", "shingles"],
                )

    return run


SHINGLED = "doc_id long, text_hash long, n_shingles long, node long, shingles array<long>"


def _common_slots(nodes: DataFrame) -> np.ndarray:
    """How often retained values occur, summed by their first ``SLOT_BITS`` bits: an array of fixed size."""
    values = nodes.select(F.explode("shingles").alias("value"))
    counts = values.groupBy(F.shiftright("value", 63 - SLOT_BITS).alias("slot")).count().toArrow()
    slots = np.zeros(1 << SLOT_BITS, np.float32)
    slots[counts["slot"].to_numpy()] = counts["count"].to_numpy()
    return slots


def _entries(slots, threshold: float):
    """Rows of the inverted lists: each node under its rarest retained values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = slots.value
        for batch in batches:
            sketches = batch.column("shingles")
            flat, offsets = sketches.flatten().to_numpy(), sketches.offsets.to_numpy()
            offsets = offsets - offsets[0]
            values, repeats, central = [], [], []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                own = flat[a:b]
                counts = often[own >> (63 - SLOT_BITS)]
                needed = min(SHARED, int(np.ceil(threshold * len(own))))
                rarest = own[np.argsort(counts, kind="stable")[: len(own) - needed + 1]]
                values.append(rarest)
                repeats.append(len(rarest))
                central.append(float(counts.mean()))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(values) if values else np.zeros(0, np.int64)),
                    pa.array(np.repeat(batch.column("node").to_numpy(), repeats)),
                    pa.array(np.repeat(np.array(central, np.float64), repeats)),
                ],
                ["value", "node", "central"],
            )

    return run


def link_group(ids: np.ndarray, flat: np.ndarray, offsets: np.ndarray, lead: int, threshold: float) -> list[tuple[int, int]]:
    """Links that connect the sets of one group as all its pairs of at least ``threshold`` would.

    Set ``i`` is ``flat[offsets[i]:offsets[i + 1]]``, ascending and not empty;
    ``lead`` is the set to compare first.
    """
    n, sizes = len(ids), np.diff(offsets)
    distinct, codes = np.unique(flat, return_inverse=True)
    none = len(distinct)
    at = offsets[:-1, None] + np.arange(SKETCH)
    sketch = np.where(at < offsets[1:, None], codes[np.minimum(at, len(codes) - 1)], none)
    last = np.where(sizes > SKETCH, sketch[:, -1], none - 1)  # a sketch says nothing about values beyond its last
    mark, labels, links = np.zeros(none + 1, np.uint8), np.arange(n), []
    for x in [lead, *(i for i in range(n) if i != lead)]:
        open_ = (labels != labels[x]) & (np.minimum(sizes, sizes[x]) >= threshold * np.maximum(sizes, sizes[x]))
        if not open_.any():
            continue
        own = codes[offsets[x] : offsets[x + 1]]
        mark[own] = 1
        near = np.flatnonzero(open_)
        cut = np.minimum(last[near], last[x])[:, None]
        theirs = sketch[near]
        both = (mark[theirs].astype(bool) & (theirs <= cut)).sum(1)
        union = (theirs <= cut).sum(1) + np.searchsorted(own, cut[:, 0], side="right") - both
        near = near[both >= (threshold - SLACK) * union]
        if len(near):
            common = np.add.reduceat(mark[codes], offsets[:-1], dtype=np.int64)[near]
            # In whole hundredths, so that a similarity equal to the threshold counts.
            linked = near[100 * common >= round(100 * threshold) * (sizes[near] + sizes[x] - common)]
            _, one = np.unique(labels[linked], return_index=True)
            links += [(int(ids[x]), int(ids[y])) for y in linked[one]]
            labels[np.isin(labels, labels[linked])] = labels[x]
        mark[own] = 0
    return links


def _linked(threshold: float):
    def run(group: pa.Table) -> pa.Table:
        ids = group["node"].to_numpy()
        sets = group["shingles"].combine_chunks()
        sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
        flat, offsets = sets.flatten().to_numpy(), sets.offsets.to_numpy()
        lead = int(np.argmax(ids == group["pivot"][0].as_py()))
        links = link_group(ids, flat, offsets - offsets[0], lead, threshold)
        return pa.table({"u": pa.array([a for a, _ in links], pa.int64()), "v": pa.array([b for _, b in links], pa.int64())})

    return run


def _groups(nodes: DataFrame, slots, threshold: float) -> DataFrame:
    """``(pivot, node)``: the nodes to compare with each other, the pivot among them."""
    entries = nodes.select("node", "shingles").mapInArrow(_entries(slots, threshold), "value long, node long, central double")
    pivots = (
        entries.groupBy("value")
        .agg(F.count("*").alias("n"), F.max(F.struct("central", "node")).alias("top"))
        .where("n > 1")
        .select("value", F.col("top.node").alias("pivot"))
    )
    return entries.select("value", "node").join(pivots, "value").select("pivot", "node").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the smallest id in the document's group, and ``kept``
    marks the document that has it.
    """
    return _judged(docs, id_col, text_col, words, threshold).drop("text_hash")


def _judged(docs: DataFrame, id_col: str, text_col: str, words: int, threshold: float) -> DataFrame:
    """The rows of ``near_duplicates`` with a hash of the text, which tells rows of one id apart."""
    text = F.col(text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    sketched = written(texts.mapInArrow(_shingled(words, SKETCH), SHINGLED), "sketches")
    nodes = written(
        sketched.where("n_shingles > 0 and doc_id is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("shingles").alias("shingles")),
        "nodes",
    )
    slots = docs.sparkSession.sparkContext.broadcast(_common_slots(nodes))
    groups = written(_groups(nodes, slots, threshold), "groups")

    # Only documents that share a list with another one are cut into shingles again.
    compared = nodes.select("node", "doc_id").join(groups.select("node").distinct(), "node", "left_semi")
    again_ = texts.join(compared.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = again_.mapInArrow(_shingled(words, None), SHINGLED).select("node", "n_shingles", "shingles")
    sets = written(sets.where("n_shingles > 0").dropDuplicates(["node"]), "sets")

    blocks = (
        groups.join(sets.select("node", "n_shingles"), "node")
        .groupBy("pivot")
        .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
        .select("pivot", F.ceil(F.greatest(F.col("n") / BLOCK_NODES, F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        groups.join(blocks, "pivot")
        .select("pivot", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("pivot", "node", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .join(sets.select("node", "shingles"), "node")
    )
    links = dealt.groupBy("pivot", "a", "b").applyInArrow(_linked(threshold), "u long, v long")
    links = written(links, "links")

    ends = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    labels = connected_components(ends, links).join(nodes.select("node", "doc_id"), "node")
    smallest = labels.groupBy("component").agg(F.min("doc_id").alias("linked_id"))
    linked = labels.join(smallest, "component").select("node", "linked_id")
    component = nodes.select("node", "doc_id").join(linked, "node", "left")
    component = component.select("node", F.coalesce("linked_id", "doc_id").alias("smallest"))
    return (
        sketched.select("doc_id", "text_hash", "n_shingles", "node")
        .join(component, "node", "left")
        .select(
            "doc_id",
            "text_hash",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: float = 0.75) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    Of rows that repeat an id with the same text, one stays; with different texts, each is
    judged by its own. Rows without an id all stay.
    """
    found = _judged(docs, id_col, text_col, words, threshold)
    dropped = found.where(~F.col("kept")).select(F.col("doc_id").alias("_dropped_id"), F.col("text_hash").alias("_dropped_hash")).distinct()
    same = (docs[id_col] == F.col("_dropped_id")) & (F.xxhash64(docs[text_col]) == F.col("_dropped_hash"))
    left = docs.join(dropped, same, "left_anti")
    repeated = found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias(id_col))
    if repeated.isEmpty():
        return left
    once = left.join(repeated, id_col, "left_semi").dropDuplicates([id_col, text_col])
    return left.join(repeated, id_col, "left_anti").unionByName(once)
