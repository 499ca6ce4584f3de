"""Removal of long passages that repeat anywhere in the corpus, byte for byte.

Two suffixes share their first ``length`` bytes exactly if, for some small offset, the
bytes before it agree and so do the suffixes that start there. A difference cover holds
such an offset for every pair of positions, so a fraction of all positions suffices to
find where repeats can be:

1. **Sampled tuples.** At positions whose remainder by the period lies in the cover, the
   next bytes form a tuple. Equal tuples get the same name; names that occur once are
   discarded, which rules out most of the corpus.
2. **Remaining suffixes.** A position is kept if a sampled position within one period
   after it has a repeated name.
3. **Adjacent prefixes.** The kept positions are sorted by their ``length``-byte prefix,
   and neighbours are compared. Prefixes that equal no neighbour don't repeat.

Names and prefixes are 64-bit hashes, since only equality matters and not which suffix
comes first. They are dealt by value into buckets of bounded size, as packed arrays, and
sorted there. What repeats within one batch of texts is settled there and sends one
entry, so a passage that every document shares doesn't fill a bucket; before prefixes are
compared, texts that share a tuple are brought into the same batch. Equal texts are
settled by a digest beforehand, and one of them stands for all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .batches import add_columns, pieces, release_shuffles, stored

LENGTH = 400
#: Differences of these numbers give every remainder by the period.
PERIOD = 183
COVER = [0, 1, 3, 16, 23, 28, 42, 76, 82, 86, 119, 137, 154, 175]
#: Entries that are sorted at once.
BUCKET_ENTRIES = 500_000

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


#: Filled within each task. A decorated function would travel by name, to workers that may lack the package.
_POWERS: dict[tuple[int, int], np.ndarray] = {}


def _powers(base: int, bits: int) -> np.ndarray:
    """``base ** k`` modulo 2**64 for all ``k`` below ``2 ** bits``."""
    if (base, bits) not in _POWERS:
        factors = np.full(1 << bits, base, np.uint64)
        factors[0] = 1
        _POWERS[base, bits] = np.multiply.accumulate(factors)
    return _POWERS[base, bits]


def window_hashes(data: np.ndarray, length: int, starts: np.ndarray) -> np.ndarray:
    """64-bit hashes of the ``length`` bytes at each of ``starts``."""
    bits = len(data).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, bits)[: len(data)], out=sums[1:])
    h = (sums[starts + length] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), bits)[starts]
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


ENTRIES = T.StructType().add("bucket", "long").add("hashes", "binary").add("rows", "binary").add("places", "binary").add("settled", "boolean")
FOUND = T.StructType().add("bucket", "long").add("rows", "binary").add("places", "binary")
PLACES = T.StructType().add("row", "long").add("places", "binary")


def pack_places(places: np.ndarray) -> bytes:
    """Rising numbers below 2**32, one byte plane after another, which compresses well."""
    return places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def read_places(packed: list[bytes]) -> np.ndarray:
    planes = [np.frombuffer(p, np.uint8).reshape(4, -1) for p in packed]
    return np.ascontiguousarray(np.concatenate(planes, axis=1).T).view("<u4").ravel() if planes else np.zeros(0, "<u4")


def _sorted_groups(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by hash, whether each sorted entry starts a group, and whether it has an equal neighbour."""
    order = np.argsort(hashes, kind="stable")
    equal = hashes[order][1:] == hashes[order][:-1]
    first = np.concatenate([[True], ~equal])
    return order, first, ~first | np.concatenate([~first[1:], [False]])


def compare_places(
    texts: DataFrame, places: Callable[..., tuple[np.ndarray, np.ndarray]], n_buckets: int, repeated: bool
) -> DataFrame:
    """``row, places``: the places of each row whose hash occurs again, or with ``repeated`` unset, those where it doesn't.

    With ``repeated`` set, half of the hash is compared inside a bucket: one place in a
    thousand may then be reported in error.
    ``places`` gets the columns of one row after the first, the row's key, and returns the
    row's hashes and places. Each row has one record at most.
    """

    kind, dropped_bits = ("<u4", 32) if repeated else ("<u8", 0)

    def deal(hashes, rows, at):
        h, r, p = np.concatenate(hashes), np.concatenate(rows), np.concatenate(at)
        order, first, twin = _sorted_groups(h)
        if repeated and twin.any():
            known = np.sort(order[twin])
            yield int(h[known[0]] % np.uint64(n_buckets)), b"", r[known].tobytes(), pack_places(p[known]), True
        for settled in (False, True):
            asked = np.sort(order[first & (twin == settled)])
            bucket = (h[asked] % np.uint64(n_buckets)).astype(np.int64)
            by = np.argsort(bucket, kind="stable")
            ends = np.flatnonzero(np.diff(bucket[by], append=-1)) + 1
            for a, b in zip([0, *ends[:-1]], ends):
                own = asked[by[a:b]]
                yield int(bucket[by[a]]), (h[own] >> np.uint64(dropped_bits)).astype(kind).tobytes(), r[own].tobytes(), pack_places(p[own]), settled

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ENTRIES.names
        pack = lambda found: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), [pa.int64(), *[pa.binary()] * 3, pa.bool_()])], names=names)
        held: tuple[list, list, list] = ([], [], [])
        size = 0
        for b in pieces(batches):
            for key, *columns in zip(*[c.to_pylist() for c in b.columns]):
                h, at = places(*columns)
                if len(h):
                    for part, x in zip(held, (h, np.full(len(h), key, np.int64), at)):
                        part.append(x)
                    size += len(h)
                if size >= BUCKET_ENTRIES:
                    yield pack(list(deal(*held)))
                    held, size = ([], [], []), 0
        if size:
            yield pack(list(deal(*held)))

    def answer(parts: list[dict]) -> Iterator[pa.RecordBatch]:
        joined = lambda name, kind, some: np.frombuffer(b"".join(x[name] for x in some), kind)
        placed = lambda some: read_places([x["places"] for x in some])
        asked = [x for x in parts if x["hashes"]]
        rows, at = joined("rows", "<i8", asked), placed(asked)
        order, _, twin = _sorted_groups(joined("hashes", kind, asked)) if asked else (np.zeros(0, int),) * 2 + (np.zeros(0, bool),)
        settled = np.repeat([x["settled"] for x in asked], [len(x["rows"]) // 8 for x in asked]).astype(bool)
        chosen = order[twin if repeated else ~twin & ~settled[order]]
        known = [x for x in parts if not x["hashes"]]
        rows = np.concatenate([rows[chosen], joined("rows", "<i8", known)])
        at = np.concatenate([at[chosen], placed(known)])
        # All places of a row go to one group, whatever bucket they were found in.
        group = (rows.view("<u8") % np.uint64(n_buckets)).astype(np.int64)
        by = np.argsort(group, kind="stable")
        ends = np.flatnonzero(np.concatenate([group[by][1:] != group[by][:-1], [True]])) + 1 if len(rows) else []
        own = [by[a:b] for a, b in zip([0, *ends[:-1]], ends)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([int(group[x[0]]) for x in own], pa.int64()),
                pa.array([rows[x].tobytes() for x in own], pa.binary()),
                pa.array([pack_places(at[x]) for x in own], pa.binary()),
            ],
            names=FOUND.names,
        )

    def gather(parts: list[dict]) -> Iterator[pa.RecordBatch]:
        rows, at = np.frombuffer(b"".join(x["rows"] for x in parts), "<i8"), read_places([x["places"] for x in parts])
        by = np.lexsort((at, rows))
        rows, at = rows[by], at[by]
        ends = np.flatnonzero(np.concatenate([rows[1:] != rows[:-1], [True]])) + 1 if len(rows) else []
        for k in range(0, len(ends), 10_000):
            some = ends[k : k + 10_000]
            starts = [ends[k - 1] if k else 0, *some[:-1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[starts]), pa.array([pack_places(at[a:b]) for a, b in zip(starts, some)], pa.binary())], names=PLACES.names
            )

    def by_bucket(handle: Callable[[list[dict]], Iterator[pa.RecordBatch]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[dict] = []
            for b in pieces(batches):
                for x in b.to_pylist():
                    if held and x["bucket"] != held[0]["bucket"]:
                        yield from handle(held)
                        held = []
                    held.append(x)
            if held:
                yield from handle(held)

        return run

    together = lambda entries: entries.repartition("bucket").sortWithinPartitions("bucket")
    found = together(texts.mapInArrow(ask, ENTRIES)).mapInArrow(by_bucket(answer), FOUND)
    return together(found).mapInArrow(by_bucket(gather), PLACES)


def sampled_tuples(text: bytes | None, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the tuples at the difference cover's positions."""
    size = length - PERIOD + 1
    data = np.frombuffer(text or b"", np.uint8)
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = (np.arange(0, len(data), PERIOD)[:, None] + np.array(COVER)).ravel()
    at = at[at + size <= len(data)]
    return window_hashes(data, size, at), at


def kept_starts(n_bytes: int, places: list[bytes], length: int) -> np.ndarray:
    """Starts of ``length``-byte strings with one of ``places`` within a period after them."""
    at = read_places(places).astype(np.int64)
    change = np.zeros(n_bytes + 2, np.int32)
    np.add.at(change, np.maximum(at - PERIOD + 1, 0), 1)
    np.add.at(change, at + 1, -1)
    return np.flatnonzero(np.cumsum(change)[: max(0, n_bytes - length + 1)])


def shared_tuple(text: bytes, places: list[bytes], length: int) -> int:
    """The smallest hash of the text's repeated tuples: texts that share much of their text mostly agree on it."""
    hashes, at = sampled_tuples(text, length)
    return int(hashes[np.isin(at, read_places(places))].min().view(np.int64))


def compress(text: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(text)


def decompress(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)


RESULT = [
    T.StructField("n_bytes", T.LongType()),
    T.StructField("n_removed", T.LongType()),
    T.StructField("n_spans", T.LongType()),
    T.StructField("kept", T.BinaryType()),
]


def cut(text: bytes | None, starts: np.ndarray, length: int) -> tuple[int, int, int, bytes]:
    """Size of ``text``, bytes and runs covered by the ``length``-byte strings at ``starts``, and the remaining bytes."""
    data = np.frombuffer(text or b"", np.uint8)
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    covered = np.cumsum(change)[:-1] > 0
    runs = int(np.count_nonzero(np.diff(covered.astype(np.int8), prepend=0) == 1))
    return len(data), int(covered.sum()), runs, data[~covered].tobytes()


def remove_repeats(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, keep: Callable[[bytes], bytes] = bytes
) -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept`` for every row: its UTF-8 text without repeated passages.

    Every byte goes that lies in a ``length``-byte string which also starts elsewhere in
    any text, the same one included; ``kept`` holds the other bytes, joined, or what the
    function ``keep`` makes of them, such as a digest. Null texts are empty. Repeated rows are copies of each other. ``length`` must exceed ``PERIOD``.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("row", F.xxhash64("id", "text"))
    n_bytes = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    long_texts = keyed.where(F.octet_length("text") >= length)
    digests = long_texts.select("row", F.md5("text").alias("digest"))
    groups = digests.groupBy("digest").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = digests.join(groups, "digest").groupBy("row").agg(F.bool_or(F.col("row") == F.col("first")).alias("stands"))

    names = compare_places(long_texts.select("row", "text"), lambda t: sampled_tuples(t, length), 1 + n_bytes * len(COVER) // PERIOD // BUCKET_ENTRIES, True)
    marks = names.select("row", "places", F.lit(None).cast("boolean").alias("stands")).unionByName(copies.select("row", F.lit(None).cast("binary").alias("places"), "stands"))
    marks = marks.groupBy("row").agg(F.collect_list("places").alias("places"), F.bool_or("stands").alias("stands"))

    def sift(rows, texts, places, stands):
        """Texts without kept positions, and copies, are done; the others go on with their text."""
        found: tuple[list, ...] = tuple([] for _ in range(7))
        for row, packed, p, first in zip(rows, texts, places, stands):
            t = decompress(packed)
            starts = kept_starts(len(t), p, length) if p and first is not False else np.zeros(0, np.int64)
            done = (len(t), len(t), 1, keep(b"")) if first is not None else (len(t), 0, 0, None if len(starts) else keep(t))
            for column, x in zip(found, (*done, packed if len(starts) else None, pack_places(starts), shared_tuple(t, p, length) if len(starts) else row)):
                column.append(x)
        return found

    fields = [*RESULT, T.StructField("open_text", T.BinaryType()), T.StructField("starts", T.BinaryType()), T.StructField("near", T.LongType())]
    packed = add_columns(keyed, [F.col("text")], [T.StructField("packed", T.BinaryType())], lambda texts: [list(map(compress, texts))], drop=("text",))
    sifted = add_columns(
        packed.join(marks, "row", "left"), [F.col(c) for c in ("row", "packed", "places", "stands")], fields, sift, drop=("packed", "places", "stands")
    )
    sifted = stored(spark, sifted.hint("rebalance", "near").sortWithinPartitions("near"), "repeat-candidates")

    still_open = sifted.where("open_text is not null")
    n_starts = still_open.agg(F.sum(F.octet_length("starts"))).first()[0] or 0
    release_shuffles(spark)

    def prefixes(text, starts):
        at = read_places([starts]).astype(np.int64)
        return window_hashes(np.frombuffer(decompress(text), np.uint8), length, at), at

    single = compare_places(still_open.select("row", "open_text", "starts"), prefixes, 1 + n_starts // 4 // BUCKET_ENTRIES, False)
    single = single.select("row", F.array("places").alias("single"))

    def finish(texts, starts, singles):
        rows = []
        for t, s, one in zip(texts, starts, singles):
            at, alone = read_places([s]).astype(np.int64), read_places(one or [])
            *sizes, rest = cut(decompress(t), at[~np.isin(at, alone)], length)
            rows.append((*sizes, keep(rest)))
        return list(zip(*rows)) or [[], [], [], []]

    undecided = still_open.where("kept is null").select("id", "row", "open_text", "starts").join(single, "row", "left")
    finished = add_columns(undecided, [F.col("open_text"), F.col("starts"), F.col("single")], RESULT, finish, drop=("open_text", "starts", "single"))
    names = ["id", *[f.name for f in RESULT]]
    return sifted.where("kept is not null").select(*names).unionByName(finished.select(*names)).withColumnRenamed("id", id_col)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, how many bytes repeat elsewhere, and a digest of what stays."""
    digest = lambda kept: hashlib.sha256(kept).digest()
    found = remove_repeats(spark, read_table(spark, tables_dir, "documents"), keep=digest)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.lower(F.hex("kept")).alias("kept_sha256"))
