"""Find personal data, and the terms that give its owners away."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convene.llm.common import field, map_batches, read, slices, written

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A look behind for a digit changes no match, but a long number is then tried once, not from each of its digits.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A term: ASCII letters and digits and all other characters beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BREAKS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Terms that one pass over the texts looks for.
BLOCK_TERMS = 500_000

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """The check that card numbers pass."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, @, and a domain with a dot.

    Looks from each @ to both sides, so the time is linear in the text.
    """
    end = sign = 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        at = m.start()
        # No local part holds an @ or reaches into an address already found.
        low = max(end, text.rfind("@", sign, at) + 1)
        start = low + len(text[low:at].rstrip(LOCAL))
        sign = at
        if start < at:
            end = m.end()
            yield start, end


def personal_spans(text: str) -> list[Span]:
    """(kind, start, end) of e-mail addresses, IP addresses, card and phone numbers, in code points.

    Ordered by kind, then start. Matches of one kind don't overlap; those that
    fail their check (parts up to 255, Luhn, number of digits) are dropped.
    """
    spans = [("email", *x) for x in emails(text)]
    if "." in text:
        for m in ADDRESS.finditer(text):
            if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.group().split(".")):
                spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m.group())) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def entity(kind: str, value: str) -> int:
    """The person behind a value, however it is written, as a hash."""
    plain = value.lower() if kind == "email" else value if kind == "ip" else "".join(filter(str.isdigit, value))
    return xxhash.xxh64_intdigest(f"{kind}:{plain}") - (1 << 63)


def surroundings(text: str, spans: list[Span], window: int) -> Iterator[tuple[int, list[str], int]]:
    """For each span its entity, the terms around it, and a hash of them.

    ``window`` terms count on either side; personal data itself has no terms.
    """
    reach, blank, at = 24 * window, [], 0
    for _, a, b in sorted(spans, key=lambda x: x[1:]):
        if b > at:
            blank += [text[at:a], " " * (b - max(a, at))]
            at = b
    blank = "".join([*blank, text[at:]])
    for kind, start, end in spans:
        low = max(0, start - reach)
        part = blank[low:end + reach]
        before = TERM.findall(part[:start - low])[-window:]
        after = TERM.findall(part[end - low:])[:window]
        around = [lowered(x) for x in before + after]
        yield entity(kind, text[start:end]), around, xxhash.xxh64_intdigest(" ".join(around)) - (1 << 63)


def lowered(term: str) -> str:
    """A-Z in lower case, all else as it is."""
    return term.encode().lower().decode()


def revealing_terms(docs: DataFrame, text_col: str = "text", window: int = 10, support: int = 3,
                    generalise: float = 0.8, remove: float = 0.95) -> DataFrame:
    """Terms that give a protected entity away: ``term`` and ``action``, generalise or remove.

    Entities are the owners of the personal data found. How much a term t
    discloses of an entity e is their pointwise mutual information over the
    documents, PMI(e; t) = log p(e|t) / p(e), as a share of all there is to
    know, IC(e) = -log p(e). It counts only where e and t stand together, within
    ``window`` terms, in at least ``support`` documents with different
    surroundings, so neither copies of one text nor its own repeats prove
    anything. A term at ``generalise``
    of IC is replaced by its class, at ``remove`` it goes.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column(0).to_pylist():
                # A document counts once for each entity and term, with one of its contexts.
                held: dict[tuple[int, str], int] = {}
                for who, around, context in surroundings(text, personal_spans(text), window):
                    for t in {"", *around}:
                        held[who, t] = min(context, held.get((who, t), context))
                rows += [(*k, context) for k, context in held.items()]
            if rows:
                who, term, context = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(who, pa.int64()), pa.array(term, pa.string()), pa.array(context, pa.int64())],
                                                 names=["entity", "term", "context"])

    # The empty term stands for the entity itself.
    seen = map_batches(texts, near, "entity long, term string, context long") \
        .groupBy("entity", "term", "context").count() \
        .groupBy("entity", "term").agg(F.count("*").alias("contexts"), F.sum("count").alias("together")) \
        .where(F.col("contexts") >= support)
    seen = written(seen, "surroundings")
    pairs = seen.where("term <> ''").join(
        seen.where("term = ''").select("entity", F.col("together").alias("mentions")), "entity")
    frequency = written(_document_frequency(texts, pairs.select("term").distinct()), "term-frequency")
    total = docs.count()
    share = F.log(F.least(F.lit(1.0), F.col("together") / F.col("docs")) * total / F.col("mentions")) / F.log(total / F.col("mentions"))
    return pairs.where(F.col("mentions") < total).join(frequency, "term") \
        .groupBy("term").agg(F.max(share).alias("disclosure")).where(F.col("disclosure") >= generalise) \
        .select("term", F.when(F.col("disclosure") >= remove, "remove").otherwise("generalise").alias("action"))


def _blocks(terms: DataFrame) -> Iterator[list]:
    """All rows of a table of terms, in blocks small enough to ship to every task."""
    blocks = terms.count() // BLOCK_TERMS + 1
    for number in range(blocks):
        yield terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == number).collect()


def _document_frequency(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``term`` and ``docs``, the number of documents that have it."""
    terms = written(terms, "terms")
    out = texts.sparkSession.createDataFrame([], "term string, docs long")
    for block in _blocks(terms):
        if not block:
            continue
        shared = texts.sparkSession.sparkContext.broadcast({r["term"].encode() for r in block})

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            found: Counter[bytes] = Counter()
            for batch in slices(batches):
                for text in batch.column(0):
                    found.update(shared.value.intersection(text.as_py().encode().translate(BREAKS).split()))
            yield pa.RecordBatch.from_arrays([pa.array([x.decode() for x in found], pa.string()), pa.array(list(found.values()), pa.int64())],
                                             names=["term", "docs"])

        out = out.union(map_batches(texts, count, "term string, docs long"))
    return out.groupBy("term").agg(F.sum("docs").alias("docs"))


def generalised(term: str) -> str:
    """The class that stands for a term."""
    return "[NUMBER]" if any(map(str.isdigit, term)) else "[NAME]" if term[:1].isupper() else "[TERM]"


def sanitised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``id``, the safe ``text`` and its ``spans`` (kind, start, end in the old text) for every row.

    Personal data becomes its kind in brackets. Terms that disclose its owners,
    by :func:`revealing_terms` with ``options``, are generalised or removed
    wherever they occur outside personal data. Spans are ordered by kind, the
    base kinds first, then start. A null text counts as empty, repeated rows
    repeat their result, and an empty table gives no rows.
    """
    schema = T.StructType([field(docs, id_col, "id"), T.StructField("text", T.StringType()),
                           T.StructField("terms", T.ArrayType(T.StructType([
                               T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])))])
    listed = schema["terms"].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                      F.array().cast(listed).alias("terms"))
    for block in _blocks(written(revealing_terms(docs, text_col, **options), "revealing-terms")):
        if block:
            out = map_batches(out, _marker(out, {r["term"].encode(): r["action"] for r in block}), schema)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            safe, spans = [], []
            for text, marked in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                base = personal_spans(text)
                terms = [(x["kind"], x["start"], x["end"]) for x in marked]
                if terms:
                    covered = sorted((a, b) for _, a, b in base)
                    terms = [x for x in sorted(terms) if not any(a < x[2] and b > x[1] for a, b in covered)]
                safe.append(_replaced(text, base + terms))
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in base + terms])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(safe, pa.string()), pa.array(spans, SPANS)], names=["id", "text", "spans"])

    result = T.StructType([schema["id"], schema["text"], T.StructField("spans", schema["terms"].dataType)])
    return map_batches(out, replace, result)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _marker(docs: DataFrame, actions: dict[bytes, str]):
    """Adds the spans of the given terms to ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(actions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches):
            marked = batch.column(2).to_pylist()
            for spans, text in zip(marked, batch.column(1).to_pylist(), strict=True):
                if not known.keys().isdisjoint(text.encode().translate(BREAKS).split()):
                    spans += [{"kind": action, "start": m.start(), "end": m.end()} for m in TERM.finditer(text)
                              if (action := known.get(m.group().encode().lower()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(marked, SPANS)], names=["id", "text", "terms"])

    return run


def _replaced(text: str, spans: list[Span]) -> str:
    parts, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= end:
            parts += [text[end:start], "" if kind == "remove" else generalised(text[start:stop]) if kind == "generalise" else f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _of_kind(kind: str):
    return lambda x: x["kind"] == kind


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and revealing terms of every document, as counts and spans."""
    found = sanitised(read(spark, folder, "documents"))
    base = F.filter("spans", lambda x: x["kind"].isin(*KINDS))
    count = [F.size(F.filter("spans", _of_kind(k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(F.col("id").alias("doc_id"), *count, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
