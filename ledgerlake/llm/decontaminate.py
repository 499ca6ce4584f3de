"""Benchmark decontamination: find passages of benchmark items in training documents.

Every run of ``window`` consecutive words of an item is a search string; an item
with fewer words is one search string as a whole. All search strings are looked
for at once by the Wu-Manber method, with words as the alphabet: a shift table
over blocks of two words says how far the search may jump, because no string
ends sooner; where it may not jump, the last block selects a bucket of strings,
and direct comparison confirms an occurrence.

Search strings reach the tasks by broadcast in blocks of bounded size. The
documents pass once per block and never shuffle, so a benchmark of any size works. They are
written between two blocks, so that a task never holds the tables of more than one.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .batches import add_columns, stored
from .words import words_of

WINDOW_WORDS = 10
#: Benchmark text that one broadcast holds.
BLOCK_BYTES = 16_000_000


class Patterns:
    """All runs of ``length`` consecutive words of ``items`` (id and words, each followed by a space) as search strings.

    A string costs 16 bytes and a word of the items 8 to 16 more, besides the texts themselves: with
    five letters a word that is below ten times the size of the items, and below fifteen while the tables are made. The shift table is
    indexed by the hash of a block; blocks that share a slot take the smaller jump, which is always safe.
    """

    def __init__(self, length: int, items: list[tuple[str | None, bytes]]) -> None:
        self.length, self.block = length, min(2, length)
        self.ids = [item for item, _ in items]
        self.texts = [text for _, text in items]
        n_words = sum(text.count(b" ") for text in self.texts)
        self.mask = (1 << (8 * n_words).bit_length()) - 1
        # Longer jumps than a byte can hold are cut, which is safe as well.
        shift = np.full(self.mask + 1, min(length - self.block + 1, 255), np.uint8)
        keys, owners, places = array("q"), array("i"), array("i")
        for owner, text in enumerate(self.texts):
            words = text.split()
            blocks = [hash(b) for b in self.blocks(words)]
            # Every block ends some string, except those before the end of the first.
            jumps = np.maximum(length - self.block - np.arange(len(blocks)), 0).clip(max=255).astype(np.uint8)
            np.minimum.at(shift, np.array(blocks, np.int64) & self.mask, jumps)
            place = 0
            for start in range(len(words) - length + 1):
                keys.append(self.key(blocks[start + length - self.block], self.joined(words, start)))
                owners.append(owner)
                places.append(place)
                place += len(words[start]) + 1
        self.shift = shift.tobytes()
        order = np.argsort(np.frombuffer(keys, np.int64), kind="stable")
        self.keys, self.owners, self.places = [array(a.typecode, np.frombuffer(a, a.typecode)[order].tobytes()) for a in (keys, owners, places)]

    def blocks(self, words: list[bytes]) -> list[tuple[bytes, ...]]:
        return list(zip(words, words[1:])) if self.block == 2 else [(w,) for w in words]

    def joined(self, words: list[bytes], start: int) -> bytes:
        return b" ".join(words[start : start + self.length]) + b" "

    @staticmethod
    def key(block: int, string: bytes) -> int:
        """Where a string is listed: the hash of its last block chooses the bucket, its own hash the place in there."""
        return (block & 0x7FFFFFFF) << 32 | (hash(string) & 0xFFFFFFFF)

    def find(self, key: int, string: bytes, items: set[str]) -> bool:
        """Whether ``string`` is a search string; adds the ids of its items."""
        found, i = False, bisect_left(self.keys, key)
        while i < len(self.keys) and self.keys[i] == key:
            owner = self.owners[i]
            if self.texts[owner].startswith(string, self.places[i]):
                found = True
                if self.ids[owner] is not None:
                    items.add(self.ids[owner])
            i += 1
        return found

    def search(self, words: list[bytes], spans: list[tuple[int, int]], items: set[str]) -> None:
        """Adds each occurrence in ``words`` to ``spans`` and its items to ``items``."""
        length, shift, mask = self.length, self.shift, self.mask
        blocks, known = self.blocks(words), set()
        at = length - self.block
        while at < len(blocks):
            block = hash(blocks[at])
            jump = shift[block & mask]
            if jump:
                at += jump
                continue
            first = at + self.block - length
            string = self.joined(words, first)
            if string in known or self.find(self.key(block, string), string, items):
                known.add(string)
                spans.append((first, first + length))
            at += 1


def search_tables(items: list[tuple[str | None, bytes | None]], window: int) -> list[Patterns]:
    """Search strings of all ``(id, text)`` items, one table per length."""
    by_length: dict[int, list[tuple[str | None, bytes]]] = {}
    for item, text in items:
        words = words_of(text)
        if words:
            by_length.setdefault(min(window, len(words)), []).append((item, b" ".join(words) + b" "))
    return [Patterns(length, found) for length, found in by_length.items()]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


SPAN = T.StructType().add("start", "integer").add("end", "integer")
FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(SPAN)),
    T.StructField("items", T.ArrayType(T.StringType())),
]


def find_benchmark_passages(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    keep_text: bool = False,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (merged word ranges, end exclusive) and ``items`` (sorted ids).

    A null or wordless text has no words and no hits; an item without words finds
    nothing; an item without an id marks words but is not listed; items that share an
    id are listed once. ``text_col`` is left out unless ``keep_text`` is set. Columns
    of ``docs`` named like a new one are replaced.
    """
    wanted = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).cast("binary").alias("text")).where("text is not null")
    n_blocks = 1 + (wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes
    for k in range(n_blocks):
        block = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == k)
        sent = spark.sparkContext.broadcast([(r.id, bytes(r.text)) for r in block.collect()])
        tables: list[Patterns] = []

        def search(texts, *before, sent=sent, tables=tables):
            if not tables:
                tables.extend(search_tables(sent.value, window))
            found = [], [], []
            for i, text in enumerate(texts):
                words = words_of(text)
                spans = [(s["start"], s["end"]) for s in before[0][i]] if before else []
                items = set(before[1][i]) if before else set()
                for table in tables:
                    table.search(words, spans, items)
                found[0].append(len(words))
                found[1].append([{"start": a, "end": b} for a, b in merge_spans(spans)])
                found[2].append(sorted(items))
            return found

        inputs = [F.col(text_col).cast("binary"), *([F.col("hit_spans"), F.col("items")] if k else [])]
        last = k == n_blocks - 1
        docs = add_columns(docs, inputs, FIELDS, search, drop=(text_col,) if last and not keep_text else ())
        if not last:
            docs = stored(spark, docs, "benchmark-block")
    return docs


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage of any benchmark item."""
    names = docs.columns
    inner = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])
    found = find_benchmark_passages(spark, inner, benchmark, text_col=f"c{names.index(text_col)}", keep_text=True)
    return found.where(F.size("hit_spans") == 0).select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how many of its words lie in benchmark passages, and a digest of the items found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(spark, docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )
