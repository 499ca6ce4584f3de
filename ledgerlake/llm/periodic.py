"""Runs of words that repeat with a period, such as a sentence or line said over and over.

A run with period ``q`` is a stretch in which words ``q`` apart are equal. Seen as a
table of all word pairs, it is a streak on the diagonal of lag ``q``. Only the sparse
cells that can belong to a run are visited: for each block of words, its earlier
occurrences add to the match length of their lag, and a lag whose next block no longer
matches ends there. Its exact ends are then found, and it is a run if it is long enough.

The blocks of a lag are as long as any run of that lag must cover (1, 2, 4, ... words for
lags from 1, 3, 7, ... on), so that a text of ``n`` words, however repetitive, has about ``2n``
cells for each block length.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import add_columns

#: A run has at least this many words, and at least two periods.
LEAST_WORDS = 12
#: Texts are searched together until they hold this many words.
TOGETHER_WORDS = 200_000

RUN = T.StructType().add("start", "long", False).add("length", "long", False).add("period", "long", False)


def _next_names(name: np.ndarray, live: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for blocks of twice ``half`` words, and the places whose block occurs again.

    ``name`` numbers the blocks of ``half`` words from each place on; equal blocks have equal
    numbers. Blocks that occur once get a number of their own.
    """
    n = len(name)
    names = np.arange(n, 2 * n)
    again = np.zeros(n + half, bool)
    again[live] = True
    both = live[again[live + half]]
    _, number, count = np.unique(name[both] * n + name[both + half], return_inverse=True, return_counts=True)
    repeated = count[number] > 1
    names[both[repeated]] = number[repeated]
    return names, both[repeated]


def _cells(name: np.ndarray, live: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """``lag, place`` of each whole block that also occurs ``lag`` words earlier, for the lags of this block length."""
    nearest, farthest = 2 * block - 1, 4 * block - 2
    n = len(name)
    known = np.sort(name[live] * n + live)
    at = live[(live % block == 0) & (live >= nearest)]
    low = np.searchsorted(known, name[at] * n + np.maximum(at - farthest, 0))
    found = np.searchsorted(known, name[at] * n + at - nearest, "right") - low
    place = np.repeat(at, found)
    entry = np.arange(len(place)) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)
    return place - known[entry] % n, place


def word_runs(words: np.ndarray) -> np.ndarray:
    """All runs in ``words``, as rows of start, length and smallest period, ordered by start, then period.

    Words are numbers under ``len(words)``. The last one must occur once. Runs never include a word
    that occurs once, so several texts can be searched at once, parted by such words.
    """
    n = len(words)
    levels, found = [], []
    live = np.flatnonzero(np.bincount(words, minlength=1)[words] > 1)
    name, block = words, 1
    while len(live):
        lag, place = _cells(name, live, block)
        order = np.lexsort((place, lag))
        lag, place = lag[order], place[order]
        begins = np.ones(len(lag), bool)
        begins[1:] = (np.diff(lag) != 0) | (np.diff(place) != block)
        ends = np.append(begins[1:], True)[: len(lag)]
        lag, start, end = lag[begins], place[begins], place[ends] + block
        for k in range(len(levels) - 1, -1, -1):
            end = end + (levels[k][end] == levels[k][end - lag]) * (1 << k)
            before = start - (1 << k)
            inside = before >= lag
            same = levels[k][np.where(inside, before, 0)] == levels[k][np.where(inside, before - lag, 0)]
            start = np.where(inside & same, before, start)
        long_enough = (end - start >= lag) & (end - start + lag >= LEAST_WORDS)
        found.append(np.stack([start - lag, end - start + lag, lag], axis=1)[long_enough])
        levels.append(name)
        name, live = _next_names(name, live, block)
        block *= 2
    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    # A stretch also repeats with multiples of its smallest period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, its words counted from 0."""
    parts, starts, base, place = [], [], 0, 0
    for words in texts:
        numbers: defaultdict = defaultdict()
        numbers.default_factory = numbers.__len__
        own = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        # The number after those of the text's words parts it from the next text.
        parts += [own + base, np.array([base + len(numbers)])]
        starts.append(place)
        base, place = base + len(numbers) + 1, place + len(words) + 1
    runs = word_runs(np.concatenate(parts))
    bounds = np.searchsorted(runs[:, 0], [*starts, place])
    return [runs[a:b] - [start, 0, 0] for a, b, start in zip(bounds, bounds[1:], starts)]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those that a run repeats: of each run its first period stays."""
    if not len(runs):
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]


def with_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed`` in place of ``text_col``.

    Words are what stands between ASCII white space. ``runs`` lists start, length and period of each run in
    words, ordered by start, then period; ``collapsed`` is the text without the repetitions, its words
    joined by one space. Null and empty texts have no words, no runs and an empty ``collapsed``. Each row is
    judged by itself, so repeated rows and rows without an id get the same result as any other. Columns
    of ``docs`` named like the new ones are replaced.
    """
    fields = [
        T.StructField("n_words", T.LongType(), False),
        T.StructField("runs", T.ArrayType(RUN, False), False),
        T.StructField("collapsed", T.StringType(), False),
    ]

    def compute(texts: list[bytes | None]) -> list:
        counts, runs, collapsed = [], [], []
        held: list[list[bytes]] = []
        size = 0

        def search() -> None:
            for words, found in zip(held, _search(held)):
                counts.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found.tolist()])
                collapsed.append(b" ".join(collapse(words, found)).decode())
            held.clear()

        for text in texts:
            held.append(text.split() if text else [])
            size += len(held[-1])
            if size >= TOGETHER_WORDS:
                search()
                size = 0
        if held:
            search()
        return [counts, pa.array(runs, pa.list_(pa.struct([(f.name, pa.int64()) for f in RUN.fields]))), collapsed]

    return add_columns(docs, [F.col(text_col).cast("binary")], fields, compute, drop=(text_col,))


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    Of runs of equal length the first counts as longest, then the one with the smallest period. Rows without
    a run have nulls there.
    """
    found = with_runs(docs.select(id_col, text_col), text_col)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = found.withColumn("longest", longest)
    length, start, period = F.col("longest.length"), -F.col("longest.col2"), -F.col("longest.col3")
    return best.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
