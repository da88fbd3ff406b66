"""Remove repeated passages found by sorting suffixes, deep-shallow style."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convene.llm.common import MULTIPLIER, field, map_batches, read, slices, utf8, written

#: Bytes of an anchor; a passage of ``length`` bytes has one anchor at least.
ANCHOR = 32
#: Bytes by which quicksort orders suffixes before tries take over.
SHALLOW = 24
#: Texts that are searched for anchors together, by bytes, and segments sorted together.
TEXT_BYTES, SEGMENTS = 2 << 20, 4096


def powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, MULTIPLIER, np.uint64)])


def anchors(text: bytes, length: int, power: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split a text's passages of ``length`` bytes by their anchors.

    A passage's anchor is the stretch of ANCHOR bytes in it with the smallest
    hash, the first of equals, so equal passages have equal anchors at equal
    places. For each run of passages with one anchor, gives the anchor's
    hash, the hash of the run's segment (all bytes of its passages), where the
    first passage starts, and how many there are.
    """
    raw, n = np.frombuffer(text, np.uint8), len(text)
    if n < length:
        return (np.zeros(0, np.int64),) * 4
    sums = np.r_[np.uint64(0), np.cumsum((raw + np.uint64(1)) * power[:n], dtype=np.uint64)]
    back = np.uint64(pow(MULTIPLIER, -n, 1 << 64))

    def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (sums[end] - sums[start]) * power[n - start] * back
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> np.uint64(32)

    at = np.arange(n - ANCHOR + 1)
    # The hash's upper half, then the place: the smallest of a window is its first smallest hash.
    least = hashed(at, at + ANCHOR) & ~np.uint64(0xFFFFFFFF) | at.astype(np.uint64)
    span, width = length - ANCHOR + 1, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(start, append=len(anchor))
    return (hashed(anchor[start], anchor[start] + ANCHOR).view(np.int64),
            hashed(start, start + count + length - 1).view(np.int64), start, count)


def equal_suffixes(text: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Order numbers of suffixes within groups, by their first ``length`` bytes; equal ones share a number.

    Multikey quicksort orders all by SHALLOW bytes, eight at a time. Suffixes
    still together go into blind tries: each trie compares its members with one
    of them only, and branches where they leave its path.
    """
    padded = np.r_[text, np.zeros(8, np.uint8)].astype(np.uint64)
    word = np.zeros(len(text) + 1, np.uint64)
    for i in range(8):
        word = word << np.uint64(8) | padded[i:len(text) + 1 + i]
    rank = np.unique(group, return_inverse=True)[1].astype(np.int64)

    def refine(which: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Order ``which`` by their rank and key, and return those that share both with others."""
        order = np.lexsort((key, rank[which]))
        which, key = which[order], key[order]
        new_rank, new_key = np.diff(rank[which], prepend=-1) != 0, np.r_[True, key[1:] != key[:-1]]
        # A rank is the number of suffixes before its group, so parts of a group fit between it and the next.
        first = np.maximum.accumulate(np.where(new_rank, np.arange(len(which)), 0))
        begin = np.flatnonzero(new_rank | new_key)
        size = np.diff(begin, append=len(which))
        rank[which] += np.repeat(begin - first[begin], size)
        return which[np.repeat(size > 1, size)]

    rank = (np.cumsum(np.bincount(rank)) - np.bincount(rank))[rank]
    open_ = np.arange(len(starts))
    for depth in range(0, SHALLOW, 8):
        open_ = refine(open_, word[starts[open_] + depth]) if len(open_) else open_
    steps = np.r_[np.arange(SHALLOW, length - 7, 8), length - 8]
    while len(open_):
        open_ = open_[np.argsort(rank[open_], kind="stable")]
        new = np.diff(rank[open_], prepend=-1) != 0
        path = open_[np.flatnonzero(new)][np.cumsum(new) - 1]
        apart, ours = np.full(len(open_), length), np.zeros(len(open_), np.int64)
        for step in steps[::-1]:
            a, b = word[starts[open_] + step], word[starts[path] + step]
            differ = np.flatnonzero(a != b)
            x = a[differ] ^ b[differ]
            byte = sum((x < np.uint64(1 << (64 - 8 * k))).astype(np.int64) for k in range(1, 8))
            apart[differ] = step + byte
            shift = (56 - 8 * byte).astype(np.uint64)
            side = np.where(a[differ] < b[differ], -1, 1)
            ours[differ] = side * ((length + 1 - apart[differ]) * 256) + (a[differ] >> shift & np.uint64(255)).astype(np.int64)
        equal = apart == length
        refine(open_, ours)
        open_ = open_[~equal]
        if len(open_):
            order = np.argsort(rank[open_], kind="stable")
            size = np.bincount(np.unique(rank[open_], return_inverse=True)[1])
            open_ = open_[order][np.repeat(size > 1, size)]
    return rank


def repeated_ranges(ids: np.ndarray, begins: np.ndarray, counts: np.ndarray, segments: list[bytes], group: np.ndarray,
                    length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs (segment, first place, how many) of passages that an earlier (id, start) of the same group has too."""
    base = np.cumsum([0, *map(len, segments)])[:-1]
    segment = np.repeat(np.arange(len(counts)), counts)
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    rank = equal_suffixes(np.frombuffer(b"".join(segments), np.uint8), base[segment] + inner, group[segment], length)
    place = begins[segment] + inner
    order = np.lexsort((place, ids[segment], rank))
    rank, segment, place, inner = rank[order], segment[order], place[order], inner[order]
    new = np.diff(rank, prepend=-1) != 0
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    again = (ids[segment] != ids[segment[first]]) | (place != place[first])
    segment, place = segment[again], place[again]
    order = np.lexsort((place, segment))
    segment, place = segment[order], place[order]
    start = np.flatnonzero((np.diff(segment, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
    return segment[start], place[start], np.diff(start, append=len(place))


def without_repeats(text: bytes, spans: list[tuple[int, int]], length: int) -> tuple[bytes, int]:
    """The bytes that no repeated passage covers, and how many runs are gone; spans are (first start, how many)."""
    kept, end, runs = [], 0, 0
    for start, count in sorted(spans):
        if start > end or not runs:
            kept.append(text[end:start])
            runs += 1
        end = max(end, start + count - 1 + length)
    return b"".join([*kept, text[end:]]), runs


def deduplicated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """``id``, ``n_bytes``, ``n_spans`` and ``kept``, the bytes left, of every row.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    earlier: in a document with a smaller id, or further up in the same one.
    Texts are compared as UTF-8, so what is left may begin or end within a
    character. Ids are whole numbers, null the smallest. Rows of one id are one
    document's versions: a string at the same place in both is no repeat. Null
    and empty texts have no bytes; an empty table gives no rows.

    Only suffixes that may repeat are sorted. Passages meet by their anchors;
    where all bytes around equal anchors agree, all but the first go at once,
    and the segments that differ somewhere are sorted together.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(id_col).alias("id"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        power = powers(TEXT_BYTES)
        for batch in slices(batches):
            parts = []
            for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                key = np.uint64(xxhash.xxh64_intdigest(text, 42)).view(np.int64)  # as F.xxhash64
                # A long text goes in pieces that share all but one byte of a passage.
                for at in range(0, max(1, len(text) - length + 1), TEXT_BYTES - length + 1):
                    anchor, segment, start, count = anchors(text[at:at + TEXT_BYTES], length, power)
                    if len(anchor):
                        parts.append((anchor, segment, np.full(len(anchor), doc), np.full(len(anchor), key), (start + at) << 8 | count))
            if parts:
                columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*known_repeats(*columns), *columns[2:])],
                                                 names=["anchor", "segment", "again", "doc", "key", "run"])

    def known_repeats(anchor: np.ndarray, segment: np.ndarray, doc: np.ndarray, key: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, ...]:
        """Marks segments that these texts hold earlier; they need no comparison, so they spread over all tasks."""
        order = np.lexsort((run, doc, segment, anchor))
        new = np.diff(anchor[order], prepend=0) != 0
        new |= np.diff(segment[order], prepend=0) != 0
        new[:1] = True
        first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        again = np.zeros(len(anchor), bool)
        again[order] = (doc[order] != doc[first]) | (run[order] >> 8 != run[first] >> 8)
        spread = anchor ^ (run + key) * np.int64(0x5851F42D4C957F2D)
        return np.where(again, spread, anchor), segment, again

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of spots sorted by anchor and segment, those that repeat as a whole and those whose anchor has other segments."""
        held, others = None, False
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(columns[0]):
                continue
            if held is not None:
                columns = [np.r_[a, b] for a, b in zip(held, columns, strict=True)]
            anchor, segment, known, doc, _, run = columns
            new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
            first = np.flatnonzero(new_anchor | np.r_[True, segment[1:] != segment[:-1]])
            mixed = ~new_anchor[first]
            mixed[0] |= others
            mixed[:-1] |= ~new_anchor[first[1:]]
            of = np.repeat(first, np.diff(first, append=len(anchor)))
            again = known | (doc != doc[of]) | (run >> 8 != run[of] >> 8)
            keep = again.copy()
            keep[first[mixed]] = True
            # Whether the last segment is its anchor's only one shows in the next batch.
            keep[first[-1]] = False
            held, others = [c[first[-1:]] for c in columns], bool(mixed[-1] | again[first[-1]])
            yield spots_of(columns, keep, again)
        if held is not None and others:
            yield spots_of(held, np.array([True]), held[2])

    def spots_of(columns: list[np.ndarray], keep: np.ndarray, again: np.ndarray) -> pa.RecordBatch:
        anchor, _, _, doc, key, run = columns
        return pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (anchor, doc, key, run >> 8, run & 255, again)],
                                          names=["anchor", "doc", "key", "start", "count", "again"])

    spots = map_batches(rows.select("doc", "text"), find, "anchor long, segment long, again boolean, doc long, key long, run long")
    met = written(map_batches(spots.repartition("anchor").sortWithinPartitions("anchor", "segment", "doc", "run"), compare,
                              "anchor long, doc long, key long, start long, count long, again boolean"), "repeats")

    def with_runs(found: DataFrame, *columns: str) -> DataFrame:
        lists = found.groupBy(F.col("doc").alias("_doc"), F.col("key").alias("_key")).agg(F.collect_list(F.struct(*columns)).alias("found"))
        return rows.join(lists, (F.col("doc") == F.col("_doc")) & (F.xxhash64("text") == F.col("_key")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = [(x["anchor"], doc, key, x["start"], x["count"], text[x["start"]:x["start"] + x["count"] + length - 1])
                   for doc, key, text, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2)),
                                                    batch.column(3).to_pylist(), strict=True) for x in found]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)],
                                                 names=["anchor", "doc", "key", "start", "count", "segment"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorts the segments of whole anchors together, about SEGMENTS at a time."""
        held: list[pa.RecordBatch] = []
        for batch in slices(batches, SEGMENTS):
            if sum(b.num_rows for b in held) >= SEGMENTS:
                end = int(np.searchsorted(batch.column(0).to_numpy(), held[-1].column(0)[-1].as_py(), side="right"))
                if end < batch.num_rows:
                    yield runs_of([*held, batch.slice(0, end)])
                    held, batch = [], batch.slice(end)
            held.append(batch)
        if held:
            yield runs_of(held)

    def runs_of(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        t = pa.Table.from_batches(parts)
        anchor, doc, key, start, count = (t.column(i).to_numpy() for i in range(5))
        which, start, count = repeated_ranges(doc, start, count, t.column(5).to_pylist(), anchor, length)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[which], key[which], start, count)], names=["doc", "key", "start", "count"])

    segments = map_batches(with_runs(met.where("not again"), "anchor", "start", "count").where("found is not null")
                           .select("doc", F.col("_key").alias("key"), "text", "found"), cut,
                           "anchor long, doc long, key long, start long, count long, segment binary")
    sorted_runs = map_batches(segments.repartition("anchor").sortWithinPartitions("anchor"), sort, "doc long, key long, start long, count long")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = utf8(batch.column(1))
            left = [without_repeats(text, [(x["start"], x["count"]) for x in found or ()], length)
                    for text, found in zip(texts, batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(x) for x in texts], pa.int64()),
                                              pa.array([n for _, n in left], pa.int64()), pa.array([x for x, _ in left], pa.binary())],
                                             names=["id", "n_bytes", "n_spans", "kept"])

    runs = met.where("again").select("doc", "key", "start", "count").union(sorted_runs)
    schema = T.StructType([field(docs, id_col, "id"), *T._parse_datatype_string("n_bytes long, n_spans long, kept binary").fields])
    return map_batches(with_runs(runs, "start", "count").select("id", "text", "found"), remove, schema)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier."""
    return deduplicated(read(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
