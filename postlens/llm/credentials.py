"""Credentials in texts, told apart from examples that everybody copies.

Three kinds are always reported: ``assign`` (a password, secret, token or API
key set to a value of eight characters or more), ``access`` (access key ids)
and ``hex`` (runs of 32 or more hexadecimal digits). Long mixed strings that
stand alone, kind ``opaque``, might be keys or might be harmless. The corpus decides:
each candidate value is counted by the distinct owners (and documents) that
hold it. One that belongs to fewer than ``WIDELY`` owners looks like a live
credential and is reported; one copied by more is an example and is not.

Everything runs as Spark SQL expressions: ``split`` gives the text between the
matches, whose lengths give the positions. Values are summed per owner before
they meet, so a value that stands in every document makes no large group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.tables import written

WIDELY = 3


@dataclass(frozen=True)
class Kind:
    """A pattern, the group that holds the secret value, and the least length of that value."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


BASE = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Kind("access", r"AKIA[A-Z0-9]{12,}"),
    Kind("hex", r"[0-9a-f]{32,}"),
)
BLOCK = 256
OPAQUE = Kind("opaque", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[A-Z0-9_-]*[a-z])(?=[a-z0-9_-]*[A-Z])[A-Za-z0-9_-]{24,}")
KINDS = (*BASE, OPAQUE)


def _blocks(items: Column) -> Column:
    """An array cut into arrays of up to ``BLOCK``.

    Adding to a list or text copies it. Within blocks these stay short, so that texts with very
    many matches take no time that grows with their square.
    """

    def cut(whole: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / BLOCK).cast("int"))
        return F.when(F.size(whole) > 0, F.transform(firsts, lambda k: F.slice(whole, k * BLOCK + 1, BLOCK))).otherwise(F.slice(F.array(whole), 1, 0))

    return F.get(F.transform(F.array(items), cut), F.lit(0))  # as a variable, the array is computed once


def matches(text: Column, rank: int) -> Column:
    """All matches of ``KINDS[rank]``: start, rank, end (in code points, end exclusive) and the secret value."""
    kind = KINDS[rank]
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("match"))
    span = "struct<start: int, rank: int, end: int, value: string>"

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        value = F.regexp_extract(pair["match"], kind.pattern, kind.group) if kind.group else pair["match"]
        one = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), value.alias("value")).cast(span)
        return F.struct(end.alias("at"), F.array_append(state["spans"], one).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        start = F.struct(state["at"].alias("at"), none.alias("spans"))
        return F.aggregate(block, start, add, lambda r: F.struct(r["at"].alias("at"), F.concat(state["spans"], r["spans"]).alias("spans")))

    none = F.array().cast(f"array<{span}>")
    listed = F.aggregate(_blocks(F.filter(pairs, lambda p: p["match"].isNotNull())), F.struct(F.lit(0).alias("at"), none.alias("spans")), add_block)
    long_enough = F.filter(listed["spans"], lambda s: F.length(s["value"]) >= kind.least)
    return F.when(text.rlike(kind.pattern), long_enough).otherwise(none)


def _scanned(docs: DataFrame, id_col: str, text_col: str, owner_col: str) -> DataFrame:
    """Per row: id, a hash of the text, owner, and all candidate spans; an opaque one that touches another kind is left out."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        F.col(owner_col).cast("string").alias("owner"),
        F.concat(*(matches(text, rank) for rank in range(len(BASE)))).alias("base"),
        matches(text, len(BASE)).alias("opaque"),
    )
    alone = F.filter("opaque", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    return rows.select("doc_id", "text_hash", "owner", F.concat("base", alone).alias("spans"))


def found_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """``(doc_id, text_hash, spans)`` for every row; spans are sorted by start, then kind.

    A span is ``(start, rank, end, value, owners, documents)``; the last two
    say how many owners and documents hold its value. Null texts count as
    empty, and a null owner as one more owner. Repeated rows get equal results.
    """
    scanned = written(_scanned(docs, id_col, text_col, owner_col), "credentials")
    spans = scanned.select("doc_id", "text_hash", "owner", F.explode("spans").alias("s"))
    spans = spans.select("doc_id", "text_hash", "owner", "s.*", F.sha2("s.value", 256).alias("key"))
    by_owner = spans.groupBy("key", "owner").agg(F.count_distinct("doc_id").alias("documents"))
    spread = by_owner.groupBy("key").agg(F.count("*").alias("owners"), F.sum("documents").alias("documents"))
    judged = spans.join(spread, "key").where((F.col("rank") < len(BASE)) | (F.col("owners") < WIDELY))
    span = F.struct("start", "rank", "end", "value", "owners", "documents")
    listed = judged.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(F.array_sort(F.collect_set(span)).alias("found"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    none = F.array().cast(listed.schema["found"].dataType)
    return scanned.join(listed, same, "left").select("doc_id", "text_hash", F.coalesce("found", none).alias("spans"))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*(F.lit(k.name) for k in KINDS))
    one = lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])
    return F.array_join(F.transform(spans, one), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each secret value replaced by its kind in brackets; of an assignment the name stays."""
    names = F.array(*(F.lit(f"[{k.name}]") for k in KINDS))

    def add(state: Column, s: Column) -> Column:
        start = F.greatest(s["end"] - F.length(s["value"]), state["at"])
        kept = F.substring(state["near"], state["at"] - state["first"] + 1, start - state["at"])
        out = F.struct(s["end"].alias("at"), F.concat(state["out"], kept, F.get(names, s["rank"])).alias("out"), state["near"].alias("near"), state["first"].alias("first"))
        return F.when(s["end"] > state["at"], out).otherwise(state)

    def add_block(state: Column, block: Column) -> Column:
        near = F.substring(text, state["at"] + 1, F.array_max(F.transform(block, lambda s: s["end"])) - state["at"])
        start = F.struct(state["at"].alias("at"), F.lit("").alias("out"), near.alias("near"), state["at"].alias("first"))
        return F.aggregate(block, start, add, lambda r: F.struct(r["at"].alias("at"), F.concat(state["out"], r["out"]).alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(_blocks(spans), start, add_block, lambda r: F.concat(r["out"], F.substring(text, r["at"] + 1, F.length(text))))


def without_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """``docs`` with the reported credentials replaced in ``text_col``; all rows and columns stay."""
    found = found_credentials(docs, id_col, text_col, owner_col).where(F.size("spans") > 0).distinct()
    found = found.select(F.col("doc_id").alias("_found_id"), F.col("text_hash").alias("_found_hash"), F.col("spans").alias("_found_spans"))
    same = docs[id_col].eqNullSafe(F.col("_found_id")) & (F.xxhash64(docs[text_col]) == F.col("_found_hash"))
    clean = F.when(F.col("_found_id").isNull() & F.col("_found_spans").isNull(), docs[text_col]).otherwise(redacted(docs[text_col], F.col("_found_spans")))
    return docs.join(found, same, "left").select(*(clean.alias(c) if c == text_col else docs[c] for c in docs.columns))
