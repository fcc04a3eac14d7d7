"""How the tokens of two vocabularies line up over a corpus.

1. Documents are shuffled by their full text, so that each distinct text is cut
   into tokens and aligned once, however many copies it has.
2. Both vocabularies cut the same bytes. Places where tokens of both end divide a
   text into groups, and a pair of tokens is linked if they share bytes. Neither
   vocabulary merges over a space behind other characters, so alignment goes from
   space to space and each distinct piece is aligned once per task.
3. A linked pair counts once for each document that holds it: texts give their pairs
   with the number of their copies as weight.
4. Each text's measures over these counts are joined to the ids of its documents.

The counts are one row per pair of ids, a number bounded by the vocabularies and
not by the corpus. They are written as sorted blocks to shared storage, and tasks
look their pairs up block by block, so neither the driver nor a task holds them all.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.distinct_pieces import MOST_PIECES, Lists, byte_level_tokenizer
from postlens.llm.shared_files import read_file, write_file
from postlens.llm.tables import written
from postlens.llm.text_arrays import chunks
from postlens.llm.word_tokens import Codes
from postlens.session import new_work_dir

MOST_PAIRS = 1_000_000
CHUNK_BYTES = 1 << 20
BLOCK_PAIRS = 1_000_000
#: A text with more than this share of all documents has its rows dealt out to several tasks.
HOT = 1000

_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
_SPACES = re.compile(r"\s ")
_COUNT = np.dtype([("pair", "<i8"), ("count", "<i8"), ("best", "?")])


@dataclass(frozen=True)
class Pair:
    """The files of a byte-level vocabulary for the ``tokenizers`` library (A) and of a ``sentencepiece`` model (B)."""

    a: str
    b: str


class Aligner:
    """Aligns texts by their distinct pieces."""

    def __init__(self, files: Pair, most_pieces: int = MOST_PIECES):
        import sentencepiece

        self._most = most_pieces
        self._a, a_bytes = byte_level_tokenizer(files.a)
        self._b = sentencepiece.SentencePieceProcessor(model_file=files.b)
        self.width = self._b.get_piece_size()
        names = [self._b.id_to_piece(i) for i in range(self.width)]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError(f"{files.b}: has pieces that reach over a space")
        self._space = self._b.piece_to_id("▁")
        b_bytes = [bytes([int(n[3:5], 16)]) if self._b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self._bytes = a_bytes, b_bytes
        self._lengths = tuple(np.array([len(x) for x in own]) for own in self._bytes)
        # Every id as text with what may follow it: another id of its side, the other side, or the next group.
        self._words = np.array([f"{i}{mark}" for i in range(max(len(a_bytes), self.width)) for mark in ",|;"], object)
        self.link_type = np.int32 if len(a_bytes) * self.width < 1 << 31 else np.int64
        self._reset()

    def _reset(self) -> None:
        self._codes, self.links = Codes(), Lists(self.link_type)
        self._measures = np.zeros((0, 4), np.int64)
        self._groups: list[str] = []

    def _pieces(self, text: str) -> list[str]:
        """The text behind a space, cut before spaces; each piece without its first space."""
        text = " " + text
        if _SPACES.search(text):
            return [p[1:] for p in _BEFORE_SPACE.split(text)]
        return text.split(" ")[1:]

    def align(self, texts: list[str]) -> Iterator[tuple[list[int], str | None, np.ndarray]]:
        """For each text ``[n_a, n_b, n_groups]``, its groups as text, and the pair of every link.

        Texts that a vocabulary doesn't give back unchanged have zeros, no groups and no links.
        """
        if len(self._codes) > self._most:
            self._reset()
        codes = [np.fromiter(map(self._codes.__getitem__, own), np.int64, len(own)) for own in map(self._pieces, texts)]
        if len(self._codes) > len(self.links):
            self._align_new(list(self._codes)[len(self.links) :])
        for own in codes:
            sums = self._measures[own].sum(0).tolist()
            if sums[3]:
                yield [0, 0, 0], None, np.zeros(0, self.link_type)
            else:
                yield sums[:3], ";".join(map(self._groups.__getitem__, own.tolist())), self.links.of(own)[0]

    def _align_new(self, pieces: list[str]) -> None:
        spaced = [" " + p for p in pieces]
        a = [e.ids for e in self._a.encode_batch_fast(spaced, add_special_tokens=False)]
        b = [ids or [self._space] for ids in self._b.encode(pieces, num_threads=1)]
        data = [p.encode() for p in spaced]
        changed = np.zeros(len(pieces), bool)
        for names, ids in zip(self._bytes, (a, b), strict=True):
            if b"".join(map(names.__getitem__, chain.from_iterable(ids))) != b"".join(data):
                changed |= [b"".join(map(names.__getitem__, own)) != whole for own, whole in zip(ids, data, strict=True)]
        for k in np.flatnonzero(changed):
            a[k], b[k] = [], []
        ids_a, ids_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        n_a, n_b = (np.array([len(own) for own in ids]) for ids in (a, b))

        # Each stretch between two ends of any token lies in one token of each side: one link.
        ends_a, ends_b = np.cumsum(self._lengths[0][ids_a]), np.cumsum(self._lengths[1][ids_b])
        size = int(ends_a[-1]) + 1 if len(ends_a) else 1
        is_a, is_b = np.zeros(size, bool), np.zeros(size, bool)
        is_a[ends_a], is_b[ends_b] = True, True
        ends = np.flatnonzero(is_a | is_b)
        at_a, at_b = is_a[ends], is_b[ends]
        links = ids_a[np.cumsum(at_a) - at_a] * self.width + ids_b[np.cumsum(at_b) - at_b]
        common = at_a & at_b
        bounds = np.cumsum(np.where(changed, 0, [len(d) for d in data]))
        stops = np.searchsorted(ends, bounds, side="right")
        n_links = np.diff(stops, prepend=0)
        groups = np.concatenate([[0], np.cumsum(common)])[stops]
        self.links.extend(links, n_links)
        self._measures = np.concatenate([self._measures, np.stack([n_a, n_b, np.diff(groups, prepend=0), changed], 1)])

        # The ids of each group in a row, first those of A, then those of B.
        group_ends = ends[common]
        group_a, group_b = np.searchsorted(group_ends, ends_a), np.searchsorted(group_ends, ends_b)
        through_a = np.searchsorted(ends_a, group_ends, side="right")
        before_b = np.concatenate([[0], np.searchsorted(ends_b, group_ends, side="right")])
        words = np.empty(len(ids_a) + len(ids_b), object)
        last_a, last_b = is_b[ends_a], is_a[ends_b]
        words[np.arange(len(ids_a)) + before_b[group_a]] = self._words[ids_a * 3 + last_a]
        words[np.arange(len(ids_b)) + through_a[group_b]] = self._words[ids_b * 3 + 2 * last_b]
        words, at = words.tolist(), 0
        for n in (n_a + n_b).tolist():
            self._groups.append("".join(words[at : at + n])[:-1])
            at += n


def _int_lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))


ALIGNED = "text_key binary, copies long, n_a long, n_b long, n_groups long, groups string"


def _aligned(files: Pair, digests: bool):
    """Every distinct text's alignment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(files, MOST_PIECES)
        for whole in batches:
            for batch in chunks(whole, "text", CHUNK_BYTES):
                rows = list(aligner.align(batch.column("text").to_pylist()))
                groups = [hashlib.sha256(g.encode()).hexdigest() if digests and g is not None else g for _, g, _ in rows]
                counts = np.array([n for n, *_ in rows], np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_key"), batch.column("copies"), *map(pa.array, counts), pa.array(groups, pa.string()), _int_lists([x for *_, x in rows])],
                    ["text_key", "copies", "n_a", "n_b", "n_groups", "groups", "links"],
                )

    return run


def _link_lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    links = batch.column("links")
    return links.flatten().to_numpy(), np.diff(links.offsets.to_numpy())


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and the number of each value among them."""
    found = pa.array(values).dictionary_encode()
    return found.dictionary.to_numpy().astype(np.int64), found.indices.to_numpy()


def _summed(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(np.concatenate(pairs), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` links."""
    for batch in batches:
        ends, start = np.cumsum(_link_lists(batch)[1]), 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _counted(most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(pair, count)``: in how many documents of this task each pair is linked."""
    pairs: list[np.ndarray] = []
    counts: list[np.ndarray] = []

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(counts[0])], ["pair", "count"])

    for batch in _slices(batches, most):
        flat, n = _link_lists(batch)
        distinct, place = _numbered(flat)
        found, at = np.zeros(len(distinct), np.int64), 0
        for size, copies in zip(n.tolist(), batch.column("copies").to_pylist(), strict=True):
            found[place[at : at + size]] += copies  # once for a pair, however often it stands there
            at += size
        pairs.append(distinct)
        counts.append(found)
        if sum(map(len, pairs)) > most:
            pairs, counts = ([x] for x in _summed(pairs, counts))
            if len(pairs[0]) > most // 2:
                yield rows()
                pairs, counts = [], []
    if pairs:
        pairs, counts = ([x] for x in _summed(pairs, counts))
        yield rows()


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """``(pair, count, best)``: the number of documents that link each pair, and whether no other pair of its A id has more."""
    counts = aligned.select("copies", "links").mapInArrow(partial(_counted, MOST_PAIRS), "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    counts = written(counts, "pair-counts")
    first = F.floor(F.col("pair") / width)
    highest = counts.groupBy(first.alias("a")).agg(F.max("count").alias("highest"))
    return counts.withColumn("a", first).join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def _blocks(counts: DataFrame) -> list[tuple[int, str]]:
    """Write the counts as sorted blocks; returns the first pair and the path of each, in order."""
    folder = new_work_dir(counts.sparkSession, "pair-blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, n, part = [], 0, 0, TaskContext.get().partitionId()

        def save() -> pa.RecordBatch:
            rows = np.concatenate(held)
            path = f"{folder}/{part:06d}-{n:06d}.counts"
            write_file(path, rows.tobytes())
            return pa.RecordBatch.from_pylist([{"first": int(rows["pair"][0]), "path": path}])

        for batch in batches:
            rows = np.empty(len(batch), _COUNT)
            for name in _COUNT.names:
                rows[name] = batch.column(name).to_numpy(zero_copy_only=False)
            held.append(rows)
            size += len(rows)
            if size >= BLOCK_PAIRS:
                yield save()
                held, size, n = [], 0, n + 1
        if size:
            yield save()

    ordered = counts.repartitionByRange("pair").sortWithinPartitions("pair")
    return sorted(map(tuple, ordered.mapInArrow(run, "first long, path string").collect()))


def _measured(blocks: list[tuple[int, str]], most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the links of each text. The pairs of many texts are looked up at once, one block after the other."""
    firsts = np.array([first for first, _ in blocks])

    for batch in _slices(batches, most):
        flat, n = _link_lists(batch)
        distinct, place = _numbered(flat)
        order = np.argsort(distinct)
        pairs, counts, best = distinct[order], np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        cuts = [*np.searchsorted(pairs, firsts).tolist(), len(pairs)]
        for (_, path), start, stop in zip(blocks, cuts[:-1], cuts[1:], strict=True):
            if start < stop:
                block = read_file(path).view(_COUNT)
                found = block[np.searchsorted(block["pair"], pairs[start:stop])]
                counts[order[start:stop]], best[order[start:stop]] = found["count"], found["best"]
        stops = np.concatenate([[0], np.cumsum(n)])
        sums = [pa.array(np.diff(np.concatenate([[0], np.cumsum(x[place])])[stops])) for x in (best, counts)]
        kept = batch.drop_columns(["links"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(n, pa.int64()), *sums], [*kept.schema.names, "n_links", "n_best", "count_sum"])


def aligned_documents(docs: DataFrame, files: Pair, id_col: str = "doc_id", text_col: str = "text", digests: bool = False) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for every row of ``docs``.

    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2,b3``, or is its SHA-256 with
    ``digests``. A link's count is the number of documents that hold its pair of ids;
    ``n_best`` is the number of links whose count is the highest of their A id, and ``count_sum``
    the sum over all links. Texts that are null or empty, or that a vocabulary doesn't give
    back unchanged, have zeros and an empty ``groups``. Repeated rows count as documents of
    their own and get equal results.
    """
    text = F.nullif(F.col(text_col).cast("string"), F.lit(""))
    distinct = docs.select(text.alias("text")).where("text is not null").groupBy("text").agg(F.count("*").alias("copies"))
    keyed = distinct.select(F.unhex(F.sha2("text", 256)).alias("text_key"), "copies", "text")
    aligner = Aligner(files)
    links = "int" if aligner.link_type is np.int32 else "long"
    aligned = written(keyed.mapInArrow(_aligned(files, digests), f"{ALIGNED}, links array<{links}>"), "aligned")
    blocks = _blocks(pair_counts(aligned, aligner.width))
    measures = aligned.mapInArrow(partial(_measured, blocks, MOST_PAIRS), f"{ALIGNED}, n_links long, n_best long, count_sum long")

    # Fewer than HOT texts can have more than a HOT-th of all documents each, so these may be broadcast.
    total = aligned.agg(F.sum("copies")).first()[0] or 1
    hot = F.broadcast(aligned.where(F.col("copies") * HOT > total).select("text_key", F.ceil(F.col("copies") * HOT / total).alias("parts")))
    own = F.xxhash64("doc_id")
    part = F.when(F.col("text_key").isNull(), F.pmod(own, F.lit(HOT))).otherwise(F.coalesce(F.pmod(own, F.col("parts")), F.lit(0)))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("text_key"))
    rows = rows.join(hot, "text_key", "left").select("doc_id", "text_key", part.alias("part"))
    dealt = measures.join(hot, "text_key", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return rows.join(dealt, ["text_key", "part"], "left").select("doc_id", *counts, F.coalesce("groups", F.lit("")).alias("groups"))
