"""Phrases whose words occur together far more often than by chance.

Phrases of one word are counted first, then of two, of three, and of all longer ones at once. A
phrase can only be frequent if its shorter parts are, so each count passes over the texts once more
and looks only at words whose shorter phrases were frequent.

Within a task, the frequent words of some millions of words of text are numbered by rank. Pairs
of ranks fall into square tiles: full tiles are counted in a dense table addressed by the pair
itself, the sparse rest as sorted coordinates. Frequent pairs are ranked anew and paired
with the next word, up to the length asked for. Only the sums leave the task.

What is frequent travels as a bitmap of fixed size, however large the vocabulary. Phrases that
share a bit with a frequent one are counted too, and dropped by their exact count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.skew import join_per_key
from ..sources.tables import read_table
from .batches import pieces, stored

#: A phrase is a candidate from this count on, and has at most so many words.
LEAST_COUNT, LONGEST = 100, 5
#: Phrases reported per language.
REPORTED = 2000
#: Words counted together in a task, and the side of a tile.
CHUNK_WORDS, TILE = 2_000_000, 1024
#: Bits that say which phrases are frequent (16 MB).
BITS = 1 << 27
#: A longer text is taken apart at punctuation, so that few of its words are Python objects at a time.
SECTION_BYTES = 1 << 22

#: Lower-cases A-Z and turns what ends a piece of text into a full stop.
_PIECES = bytes(46 if chr(i) in ".,;:!?\n\x0b\x0c\r" else ord(chr(i).lower()) for i in range(128)) + bytes(range(128, 256))


def sections(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of ``text``, with a full stop as a word of its own after each piece."""
    text = (text or b"").translate(_PIECES)
    start = 0
    while start < len(text):
        end = text.find(b".", start + SECTION_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].replace(b".", b" . ").split() + [b"."]
        start = end


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers the distinct pairs of two columns of ranks: each row's number, and per number its two ranks and its count."""
    across = int(right.max(initial=0)) // TILE + 1
    tile = left // TILE * across + right // TILE
    rows = np.bincount(tile)
    number = np.empty(len(left), np.int64)
    lefts, rights, counts, total = [], [], [], 0
    for full in np.flatnonzero(rows >= TILE * TILE // 8):
        inside = np.flatnonzero(tile == full)
        cell = left[inside] % TILE * TILE + right[inside] % TILE
        table = np.bincount(cell, minlength=TILE * TILE)
        number[inside] = (np.cumsum(table > 0) - 1 + total)[cell]
        used = np.flatnonzero(table)
        lefts.append(full // across * TILE + used // TILE)
        rights.append(full % across * TILE + used % TILE)
        counts.append(table[used])
        total += len(used)
    sparse = np.flatnonzero((rows < TILE * TILE // 8)[tile])
    pair, place, count = np.unique(left[sparse] << 32 | right[sparse], return_inverse=True, return_counts=True)
    number[sparse] = place + total
    return number, np.concatenate([*lefts, pair >> 32]), np.concatenate([*rights, pair & 0xFFFFFFFF]), np.concatenate([*counts, count])


def _rank(number: np.ndarray, phrases: list[bytes], frequent: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Numbers the frequent phrases anew, the most frequent first; all others become -1."""
    counts = np.bincount(number[number >= 0], minlength=len(phrases)) * frequent
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.full(len(phrases) + 1, -1)
    rank[order] = np.arange(len(order))
    return rank[number], [phrases[i] for i in order]


def count_phrases(words: list[bytes], at: np.ndarray, shortest: int, longest: int, is_frequent) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The phrases of ``shortest`` to ``longest`` words in the sequence ``at`` of word numbers, and how often each occurs.

    Word 0 is the full stop, which no phrase goes across. ``is_frequent`` judges a list of phrases shorter
    than ``shortest``; only phrases whose shorter parts pass are counted.
    """
    if shortest == 1:
        yield words[1:], np.bincount(at, minlength=len(words))[1:]
        return
    one, words = _rank(np.where(at > 0, at, -1), words, is_frequent(words))
    phrases, at = words, one
    for size in range(2, longest + 1):
        # A phrase of ``size`` words needs both of its parts that are one word shorter.
        last = one[size - 1 :]
        places = np.flatnonzero((at[:-1] >= 0) & (at[1:] >= 0))
        number, left, right, counts = count_pairs(at[places], last[places])
        found = [phrases[a] + b" " + words[b] for a, b in zip(left.tolist(), right.tolist())]
        if size >= shortest:
            yield found, counts
        if size < longest:
            longer = np.full(len(last), -1)
            longer[places] = number
            at, phrases = _rank(longer, found, is_frequent(found) if size < shortest else np.ones(len(found), int))


def phrase_counts(docs: DataFrame, shortest: int, longest: int, bitmap: bytes) -> DataFrame:
    """``lang, phrase, a``: how often phrases of ``shortest`` to ``longest`` words occur in ``docs`` (``lang, text`` as binary).

    Phrases with a part shorter than ``shortest`` that is not in ``bitmap`` are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    schema = "lang string, phrase string, n long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, np.uint8)
        held: dict[str, tuple[defaultdict, list[np.ndarray]]] = {}
        size = 0

        def counted() -> Iterator[pa.RecordBatch]:
            while held:
                lang, (numbers, parts) = held.popitem()
                seed = xxhash.xxh64_intdigest(lang.encode(), 42)

                def is_frequent(phrases: list[bytes]) -> np.ndarray:
                    bit = np.array([xxhash.xxh64_intdigest(p, seed) & (BITS - 1) for p in phrases], np.int64)
                    return bits[bit >> 3] >> (bit & 7) & 1

                for phrases, counts in count_phrases(list(numbers), np.concatenate(parts), shortest, longest, is_frequent):
                    for i in range(0, len(phrases), 50_000):
                        names = pa.array(phrases[i : i + 50_000], pa.binary()).cast(pa.string())
                        rows = [pa.array([lang] * len(names)), names, pa.array(counts[i : i + 50_000], pa.int64())]
                        yield pa.RecordBatch.from_arrays(rows, names=["lang", "phrase", "n"])

        for b in pieces(batches):
            for lang, text in zip(b.column(0).to_pylist(), b.column(1)):
                for words in sections(text.as_py()):
                    if lang not in held:
                        numbers: defaultdict = defaultdict()
                        numbers.default_factory = numbers.__len__
                        numbers[b"."]
                        held[lang] = numbers, []
                    numbers, parts = held[lang]
                    parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                    size += len(words)
                    if size >= CHUNK_WORDS:
                        yield from counted()
                        size = 0
        yield from counted()

    return docs.mapInArrow(run, schema).groupBy("lang", "phrase").agg(F.sum("n").alias("a"))


def _bitmap(frequent: DataFrame, before: bytes) -> bytes:
    """``before`` with the bits of ``frequent`` phrases set."""
    bit = F.xxhash64("lang", "phrase").bitwiseAND(F.lit(BITS - 1))
    parts = frequent.groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(32767))).alias("bits"))
    bits = np.frombuffer(before, np.uint8).copy().reshape(-1, 4096)
    for row in parts.toLocalIterator():
        bits[row.part] |= np.frombuffer(row.bits, np.uint8)
    return bits.tobytes()


def _with_count(cuts: DataFrame, part: str, counts: DataFrame, name: str) -> DataFrame:
    """``cuts`` with the count of the phrase in ``part`` as ``name``; many cuts can share one part."""
    uses = cuts.groupBy(part).agg(F.count(F.lit(1)).alias("uses"))
    known = counts.select(F.struct("lang", "phrase").alias(part), F.col("a").alias(name))
    return join_per_key(cuts, uses.join(known, part), part, "uses").drop("uses")


def find_collocations(
    spark: SparkSession,
    docs: DataFrame,
    lang: Column,
    text: Column,
    least: int = LEAST_COUNT,
    longest: int = LONGEST,
    reported: int = REPORTED,
) -> DataFrame:
    """The ``reported`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs and ``n`` how many words the language has. Cut in two, with parts that occur
    ``l`` and ``r`` times, a phrase scores ``1000 * a * n / (l * r)`` rounded down; its worst cut counts, the
    earliest of equals. A phrase that occurs only as part of a longer candidate is left out. Equal scores
    are ranked by ``a``, then by the phrase.

    Words are what stands between spaces and tabs, A-Z lower-cased; phrases don't go across punctuation or lines. A null
    language is ``und``; null texts have no words. Repeated rows count as often as they occur.
    """
    docs = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), text.cast("binary").alias("text"))
    words = stored(spark, phrase_counts(docs, 1, 1, b""), "word-counts")
    bitmap = bytes(BITS // 8)
    levels = [words.where(F.col("a") >= least)]
    # Few phrases of three words are frequent, so that longer ones need no count of their own.
    for shortest in range(2, min(longest, 4) + 1):
        bitmap = _bitmap(levels[-1], bitmap)
        found = phrase_counts(docs, shortest, shortest if shortest < 4 else longest, bitmap)
        levels.append(stored(spark, found.where(F.col("a") >= least), f"phrases-{shortest}"))

    counts, candidates = levels[0], levels[1]
    for i, level in enumerate(levels[1:]):
        counts = counts.unionByName(level)
        candidates = candidates.unionByName(level) if i else level
    tokens = F.split("phrase", " ")
    size = F.size(tokens)
    # A longer phrase as frequent as this one implies one that is longer by a single word.
    parts = F.array(F.array_join(F.slice(tokens, 1, size - 1), " "), F.array_join(F.slice(tokens, 2, size - 1), " "))
    longer = candidates.where(size > 2).select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    candidates = candidates.join(longer, ["lang", "phrase"], "left").where("within IS NULL OR within < a").drop("within")

    cuts = candidates.select("lang", "phrase", "a", tokens.alias("words"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    part = lambda start, length: F.struct("lang", F.array_join(F.slice("words", start, length), " ").alias("phrase"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    cuts = _with_count(_with_count(cuts, "first", counts, "l"), "rest", counts, "r")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    wide = lambda c: f"CAST({c} AS DECIMAL(19, 0))"
    score = F.expr(f"(1000 * {wide('a')} * {wide('n')}) DIV ({wide('l')} * {wide('r')})")
    worst = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("worst")
    scored = cuts.join(totals, "lang").groupBy("lang", "phrase", "a", "n").agg(worst).select("lang", "phrase", "a", "n", "worst.score", "worst.l", "worst.r")

    # The best of each part first, so that no task ranks all phrases of a language.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    scored = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= reported)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    return scored.withColumn("rank", rank).where(F.col("rank") <= reported).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language among all documents."""
    return find_collocations(spark, read_table(spark, tables_dir, "documents"), F.col("lang"), F.col("text"))
