"""Token ids of a corpus in compressed, searchable shard files.

Documents are put in the order of their ids, encoded with the ``tokenizers``
library and closed with an end id. Each shard is one file: a magic number, the
documents' ids and lengths, and a wavelet matrix over all their tokens, which
answers what stands at a place, how often a token occurs and where.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.shared_files import read_file, write_file
from postlens.llm.tables import written
from postlens.llm.wavelet import WaveletMatrix
from postlens.llm.word_tokens import Codes, Encoded, TextEncoder, byte_letters, gather, vocabulary
from postlens.session import new_work_dir

MAGIC = np.frombuffer(b"TOKWAVE1", np.uint8)
SHARD_TOKENS = 4_000_000
CALL_PIECES = 20_000


def library_encoder(path: str) -> Callable[[list[str]], Encoded]:
    """Encodes lists of normalised words with the tokenizer in file ``path``.

    The words are split here and each distinct piece is given to the library once, many in one call,
    with its bytes as the letters of the vocabulary, so the library's own
    normalising and splitting is switched off.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.normalizer = tokenizer.pre_tokenizer = None
    given = vocabulary(path)
    split, letters = regex.compile(given.split), dict(enumerate(byte_letters()))
    last = np.array([name.endswith(given.word_end) for name in given.names()])  # tokens that end a piece

    def encode(words: list[str]) -> Encoded:
        codes = Codes()
        pieces = [[codes[w]] if w.isalpha() else [codes[p] for p in split.findall(w)] for w in words]
        texts = [p if p.isascii() and p.isprintable() else p.encode().decode("latin-1").translate(letters) for p in codes]
        rows = [texts[k : k + CALL_PIECES] for k in range(0, len(texts), CALL_PIECES)]
        ids = [e.ids for e in tokenizer.encode_batch_fast(rows, is_pretokenized=True, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(ids), np.uint32)
        starts = np.concatenate([[0], np.flatnonzero(last[flat]) + 1])
        used = np.fromiter(chain.from_iterable(pieces), np.int64)
        out, ends = gather(flat, starts, used)
        first = np.concatenate([[0], np.cumsum([len(own) for own in pieces], dtype=np.int64)])
        return out, np.concatenate([[0], ends])[first]

    return encode


class Shard:
    """The content of one file: document ids (a null id is -1), where each document starts, and all tokens."""

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, tokens: WaveletMatrix):
        self.doc_ids, self.tokens = doc_ids, tokens
        self.starts = np.concatenate([[0], np.cumsum(lengths)])

    def to_bytes(self) -> bytes:
        head = np.concatenate([[len(self.doc_ids)], self.doc_ids, np.diff(self.starts)]).astype("<i8")
        return MAGIC.tobytes() + head.tobytes() + self.tokens.to_bytes()

    @classmethod
    def read(cls, path: str) -> Shard:
        data = read_file(path)
        if not np.array_equal(data[:8], MAGIC):
            raise ValueError(f"{path} is not a token shard")
        n = int(data[8:16].view("<i8")[0])
        head = data[16 : 16 + 16 * n].view("<i8")
        return cls(head[:n], head[n:], WaveletMatrix.from_bytes(data[16 + 16 * n :]))


def write_shards(
    docs: DataFrame, folder: str, vocabulary_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write all documents to shard files in ``folder``; returns ``(part, shard, path, n_tokens)``, one row per file.

    Files in the order of ``(part, shard)`` hold the documents in ascending
    order of their ids. Null ids come first; null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, size = TaskContext.get().partitionId(), 0, 0
        ids: list[int] = []
        held: list[np.ndarray] = []
        end = np.array([end_id], np.uint32)

        def save() -> pa.RecordBatch:
            path = f"{folder}/{part:06d}-{shard:06d}.tokens"
            lengths = np.array([len(x) + 1 for x in held])
            tokens = np.concatenate([y for x in held for y in (x, end)])
            write_file(path, Shard(np.array(ids, np.int64), lengths, WaveletMatrix.of(tokens)).to_bytes())
            return pa.RecordBatch.from_pylist([{"part": part, "shard": shard, "path": path, "n_tokens": len(tokens)}])

        encoder = TextEncoder(vocabulary(vocabulary_path), library_encoder(vocabulary_path))
        for batch, encoded in encoder.stream(batches):
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                ids.append(-1 if doc_id is None else doc_id)
                held.append(own)
                size += len(own) + 1
                if size >= SHARD_TOKENS:
                    yield save()
                    ids, held, size, shard = [], [], 0, shard + 1
        if ids:
            yield save()

    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = given.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return written(ordered.mapInArrow(run, "part long, shard long, path string, n_tokens long"), "shards")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
            shard = Shard.read(path)
            ids, starts = shard.tokens.all().astype("<u4"), shard.starts
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(shard.doc_ids, mask=shard.doc_ids == -1),
                    pa.array(starts[:-1] + before),
                    pa.array(np.diff(starts)),
                    pa.array(sums, pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def stored_documents(shards: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, read back from the files of :func:`write_shards`.

    ``start`` counts the ids of all documents before it.
    """
    earlier = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)  # one short row per file
    files = shards.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    dealt = files.repartition(max(1, shards.count()), "path")
    return dealt.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def new_store(docs: DataFrame, vocabulary_path: str, end_id: int) -> DataFrame:
    """:func:`write_shards` into a new folder under the shared checkpoint folder."""
    return write_shards(docs, new_work_dir(docs.sparkSession, "tokens"), vocabulary_path, end_id)
