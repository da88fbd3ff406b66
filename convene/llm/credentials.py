"""Find credentials: by strict patterns, and by a character network that has learned from what the patterns found."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convene.llm import charnet
from convene.llm.charnet import AFTER, BEFORE, PIECE, SIZE
from convene.llm.common import field, map_batches, read, slices, written

KINDS = ("assign", "access", "hex")
#: What the network adds.
SUSPECT = "suspect"
NAMED = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
NAMES = (b"passw", b"secret", b"token", b"api")
#: A longer run matches from its start only, and a part of it would be shorter still.
ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEX = re.compile(rb"(?<![0-9a-f])[0-9a-f]{16,}")
#: A candidate for the network: anything that could be a key or password of twelve characters or more.
CANDIDATE = re.compile(rb"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}")
#: Windows that are scored at once, and remembered.
SCORED, REMEMBERED = 4096, 200_000

Span = tuple[str, int, int]


def plain(text: str | None) -> bytes:
    """One byte for each code point, so that places agree; a question mark for those beyond ASCII."""
    return (text or "").encode("ascii", "replace")


def strict_spans(text: bytes) -> list[Span]:
    """(kind, start, end) of named secrets, access keys and long hexadecimal numbers, by start, then kind.

    Matches of one kind don't overlap; a named secret shorter than twelve
    characters is dropped, and nothing inside it is tried again.
    """
    low = text.lower()
    spans = [(0, m) for m in NAMED.finditer(text) if len(m[1]) >= 12] if any(x in low for x in NAMES) else []
    spans += [(1, m) for m in ACCESS.finditer(text)] if b"AKIA" in text else []
    spans += [(2, m) for m in HEX.finditer(text)]
    return [(KINDS[k], *m.span()) for k, m in sorted(spans, key=lambda x: (x[1].start(), x[0]))]


def windows(text: bytes, start: int, end: int) -> Iterator[bytes]:
    """A candidate's pieces of PIECE characters, each with what stands around it; the last may overlap the one before.

    Characters of the piece have their highest bit set; zeros fill up.
    """
    for at in range(start, end, PIECE):
        at = max(start, min(at, end - PIECE))
        stop = min(end, at + PIECE)
        piece = bytes(x | 128 for x in text[at:stop])
        yield text[max(0, at - BEFORE):at].rjust(BEFORE, b"\0") + piece.ljust(PIECE, b"\0") + text[stop:stop + AFTER].ljust(AFTER, b"\0")


def codes(held: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(held), np.uint8).reshape(-1, SIZE)


@dataclass
class Detector:
    """A trained network, the scale and shift that make its log odds true ones, and the least log odds for each kind.

    The least log odds are infinite for a kind that is never reported.
    """

    parameters: charnet.Parameters
    scale: np.ndarray
    shift: np.ndarray
    least: np.ndarray

    def suspicious(self, held: list[bytes]) -> np.ndarray:
        """Which windows hold a credential."""
        return (charnet.logits(self.parameters, codes(held)) * self.scale + self.shift >= self.least).any(axis=1)


def labelled_findings(docs: DataFrame, text_col: str = "text", most: int = 3000) -> list[tuple[bytes, int]]:
    """Windows of candidates, each with the kinds that the strict patterns find there, as bits.

    Of each combination of kinds, none included, ``most`` different windows are
    taken at most: those whose hashes begin with the most zero bits. Each task
    passes on no more than that many.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, dict[bytes, int]] = {}
        for batch in slices(batches):
            for text in map(plain, batch.column(0).to_pylist()):
                spans = strict_spans(text)
                for m in CANDIDATE.finditer(text):
                    kinds = sum({1 << KINDS.index(k) for k, a, b in spans if a < m.end() and b > m.start()})
                    ours = held.setdefault(kinds, {})
                    ours.update((w, xxhash.xxh64_intdigest(w)) for w in windows(text, *m.span()))
                    if len(ours) > 2 * most:
                        held[kinds] = dict(sorted(ours.items(), key=lambda x: x[1])[:most])
        rows = [(w, kinds, 64 - h.bit_length()) for kinds, ours in held.items() for w, h in sorted(ours.items(), key=lambda x: x[1])[:most]]
        if rows:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows, strict=True))], names=["window", "kinds", "zeros"])

    found = written(map_batches(docs.select(F.col(text_col).alias("text")), find, "window binary, kinds long, zeros long").distinct(), "findings")
    total: dict[int, int] = {}
    least: dict[int, int] = {}
    for row in found.groupBy("kinds", "zeros").count().orderBy("kinds", F.desc("zeros")).collect():
        total[row["kinds"]] = total.get(row["kinds"], 0) + row["count"]
        if total[row["kinds"]] <= most:
            least[row["kinds"]] = row["zeros"]
    taken = F.lit(False)
    for kinds, zeros in least.items():
        taken |= (F.col("kinds") == kinds) & (F.col("zeros") >= zeros)
    return sorted((bytes(r["window"]), r["kinds"]) for r in found.where(taken).collect())


def learn(findings: list[tuple[bytes, int]], recall: float = 0.95, fewest: int = 20, seed: int = 3) -> Detector:
    """Train on three quarters of labelled windows; the rest sets the scale and the thresholds.

    Half of the training windows are shown without their surroundings, so that
    the network also knows credentials that nothing announces; such a window
    can't tell whether its value was named. A kind's
    threshold is the highest that still finds ``recall`` of its held-out
    windows. A kind that can't reach this with even odds, or of which fewer than
    ``fewest`` windows are held out, is never reported.
    """
    bits = 1 << np.arange(len(KINDS))
    x, wanted = codes([w for w, _ in findings]), (np.array([k for _, k in findings], np.int64)[:, None] & bits > 0).astype(np.float32)
    rng = np.random.default_rng(seed)
    held = rng.random(len(x)) < 0.25
    shown = x[~held].copy()
    bare = rng.random(len(shown)) < 0.5
    shown[bare] = np.where(shown[bare] < 128, 0, shown[bare])
    told = wanted[~held]
    told[bare, KINDS.index("assign")] = np.nan
    parameters = charnet.initial(len(KINDS))
    scale, shift, least = np.ones(len(KINDS)), np.zeros(len(KINDS)), np.full(len(KINDS), np.inf)
    if len(shown):
        parameters = charnet.train(parameters, shown, told)
    z = charnet.logits(parameters, x[held]).astype(float)
    for k in range(len(KINDS)):
        ours = wanted[held, k] > 0
        if ours.sum() >= fewest and not ours.all():
            scale[k], shift[k] = calibrated(z[:, k], ours)
            edge = np.sort(z[ours, k] * scale[k] + shift[k])[int((1 - recall) * ours.sum())]
            least[k] = edge if edge >= 0 else np.inf
    return Detector(parameters, scale, shift, least)


def calibrated(z: np.ndarray, true: np.ndarray) -> tuple[float, float]:
    """Scale and shift with which log odds fit what is true best, by Newton's method; slightly drawn towards 1 and 0."""
    at, x = np.array([1.0, 0.0]), np.c_[z, np.ones(len(z))]
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - true) + at - [1, 0]
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
    return max(float(at[0]), 1e-3), float(at[1])


def scanned(docs: DataFrame, detector: Detector, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans`` (kind, start, end; by start, then kind) of every row.

    Strict findings always stay. The network looks at every other candidate and
    adds it as SUSPECT; a long one is suspect if any piece of it is. Places
    count code points. A null text counts as empty, repeated rows repeat their
    result, and an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans_type = T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    shared = docs.sparkSession.sparkContext.broadcast(detector)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bool] = {}
        for batch in slices(batches, 1024):
            found, looked = [], []
            for number, text in enumerate(map(plain, batch.column(1).to_pylist())):
                spans = strict_spans(text)
                found.append(spans)
                at = 0
                ordered = sorted((a, b) for _, a, b in spans)
                for m in CANDIDATE.finditer(text):
                    while at < len(ordered) and ordered[at][1] <= m.start():
                        at += 1
                    if at == len(ordered) or ordered[at][0] >= m.end():
                        looked.append((number, *m.span(), list(windows(text, *m.span()))))
            if len(known) > REMEMBERED:
                known.clear()
            new = list({w for *_, held in looked for w in held} - known.keys())
            for i in range(0, len(new), SCORED):
                known.update(zip(new[i:i + SCORED], shared.value.suspicious(new[i:i + SCORED]).tolist(), strict=True))
            for number, start, end, held in looked:
                if any(map(known.__getitem__, held)):
                    found[number].append((SUSPECT, start, end))
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in sorted(x, key=_place)] for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, SPANS)], names=["id", "spans"])

    return map_batches(texts, run, T.StructType([field(texts, "id"), T.StructField("spans", spans_type)]))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
ORDER = {k: i for i, k in enumerate((*KINDS, SUSPECT))}


def _place(span: Span) -> tuple[int, int]:
    return span[1], ORDER[span[0]]


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _of_kind(kind: str):
    return lambda x: x["kind"] == kind


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, as counts and spans."""
    docs = read(spark, folder, "documents")
    found = scanned(docs, learn(labelled_findings(docs)))
    base = F.filter("spans", lambda x: x["kind"] != SUSPECT)
    count = [F.size(F.filter("spans", _of_kind(k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(F.col("id").alias("doc_id"), *count, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
