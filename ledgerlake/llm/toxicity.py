"""Toxicity: passages whose words lean towards toxic documents, scored per document.

1. **Word scores.** Labelled documents give each word the log-odds of appearing in a
   toxic rather than a clean document, smoothed by a Dirichlet prior. A word counts as
   toxic by the lower confidence bound of its log-odds; every other word costs a little.
2. **Passages.** A linear scan finds all maximal scoring segments of a text, so each
   toxic passage is found wherever it stands, however long the text is.
3. **Calibration.** The best segments of a random clean text follow an extreme-value
   law; its rate is solved from the word scores and turns segment scores into evidence
   that accounts for the text's length. Labelled documents kept out of step 1 map
   evidence to a probability that never falls as evidence grows.

The model is fitted on at most ``sample_rows`` labelled documents and applied to all.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .batches import add_columns, stored
from .words import words_of

#: Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 20_000
THRESHOLD = 0.3
#: What a word that isn't toxic takes off a passage's score.
DRIFT = 0.1
#: Weight of the Dirichlet prior, in documents, and the confidence of a word's log-odds in standard errors.
PRIOR, CONFIDENCE = 1.0, 1.96
#: Upper ends of the evidence bins in which labelled documents are counted.
BINS = [0.0, *(0.5 * 1.25**k for k in range(32))]


@dataclass
class Model:
    words: dict[bytes, float] = field(default_factory=dict)
    rate: float = 1.0
    chances: list[float] = field(default_factory=lambda: [0.0] * (len(BINS) + 1))

    def segments(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """``(start, end, score)`` of every maximal scoring segment, ends exclusive."""
        known = self.words
        return maximal_segments([(i, known[w]) for i, w in enumerate(words) if w in known], DRIFT)

    def evidence(self, n_words: int, segments: list[tuple[int, int, float]]) -> float:
        """How far the best segments together exceed what a clean text of this length gives by chance."""
        best = total = 0.0
        for r, score in enumerate(sorted((s for _, _, s in segments), reverse=True), 1):
            total += self.rate * score - math.log(n_words) + math.log(r)
            best = max(best, total)
        return best

    def score(self, evidence: float) -> float:
        chance = self.chances[bin_of(evidence)]
        return 0.999 * chance + 0.001 * (1 - math.exp(-evidence / 20))


def bin_of(evidence: float) -> int:
    return 0 if evidence <= 0 else bisect_right(BINS, evidence)


def maximal_segments(hits: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence in which only ``hits`` (position, score) score above ``-drift``.

    A segment is maximal if no longer one contains it with a higher score and its
    own parts all score less. One pass over the hits, with a stack of open segments.
    """
    stack: list[list[float]] = []  # start, end, total before, total after, index of the last segment that began lower
    total, last = 0.0, -1
    for at, score in hits:
        total -= drift * (at - last - 1)
        before, total, last = total, total + score, at
        start, end = at, at + 1
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= before:
                j = int(stack[j][4])
            if j < 0 or stack[j][3] >= total:
                stack.append([start, end, before, total, j])
                break
            start, before = int(stack[j][0]), stack[j][2]
            del stack[j:]
    return [(int(a), int(b), after - before) for a, b, before, after, _ in stack]


def word_scores(counts: list[tuple[bytes, int, int]], n_toxic: int, n_clean: int) -> dict[bytes, float]:
    """Lower confidence bound of each word's log-odds, for words where it is above zero."""
    found = {}
    for word, toxic, clean in counts:
        prior = 0.5 + PRIOR * (toxic + clean) / (n_toxic + n_clean)
        odds = math.log((toxic + prior) / (n_toxic - toxic + prior)) - math.log((clean + prior) / (n_clean - clean + prior))
        bound = odds - CONFIDENCE * math.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
        if bound > 0:
            found[word] = bound
    return found


def extreme_value_rate(scores: list[tuple[float, float]], drift: float) -> float:
    """The positive root of ``E[exp(rate * score)] = 1`` over the words of clean text.

    ``scores`` holds each toxic word's score and its share of clean text's words.
    """
    rest = 1 - sum(p for _, p in scores)
    grows = lambda rate: sum(p * math.exp(min(700, rate * s)) for s, p in scores) + rest * math.exp(-rate * drift) > 1
    low, high = 0.0, 1.0
    while not grows(high) and high < 64:
        low, high = high, high * 2
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (low, mid) if grows(mid) else (mid, high)
    return low


def rising_chances(toxic: list[int], clean: list[int]) -> list[float]:
    """Share of toxic documents per evidence bin, smoothed and pooled so that it never falls."""
    share = (sum(toxic) + 0.5) / (sum(toxic) + sum(clean) + 1)
    pools: list[list[float]] = []
    for t, c in zip(toxic, clean):
        pools.append([t + share * 0.5, t + c + 0.5, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            top = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], top)]
    return [t / n for t, n, bins in pools for _ in range(int(bins))]


def fit(spark: SparkSession, labelled: DataFrame) -> Model:
    """A model from ``text`` and ``toxic`` (0 or 1); with only one class every document scores zero."""
    texts = labelled.groupBy(F.xxhash64("text").alias("h")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    lists = add_columns(
        texts,
        [F.col("text").cast("binary")],
        [T.StructField("n_words", T.LongType()), T.StructField("words", T.ArrayType(T.BinaryType()))],
        lambda batch: list(zip(*((len(w), sorted(set(w))) for w in map(words_of, batch)))) or [[], []],
        drop=("text",),
    )
    part = lists.where(F.pmod("h", F.lit(3)) != 0)
    sizes = {r.toxic: (r.docs, r.words) for r in part.groupBy("toxic").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_words").alias("words")).collect()}
    if not {0, 1} <= set(sizes):
        return Model()
    (n_toxic, _), (n_clean, clean_words) = sizes[1], sizes[0]
    counts = part.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    # A word's bound can only be above zero if toxic documents have it more often.
    leaning = counts.where(F.col("toxic") * n_clean > F.col("clean") * n_toxic).where("toxic > 1").collect()
    clean = {bytes(r.word): r.clean for r in leaning}
    model = Model(word_scores([(bytes(r.word), r.toxic, r.clean) for r in leaning], n_toxic, n_clean))
    model.rate = extreme_value_rate([(s, (clean[w] + 0.5) / max(1, clean_words)) for w, s in model.words.items()], DRIFT)

    held = with_evidence(spark, texts.where(F.pmod("h", F.lit(3)) == 0).select("toxic", "text"), model)
    reached = F.size(F.filter(F.array(*map(F.lit, BINS)), lambda b: b <= F.col("evidence")))
    binned = held.groupBy("toxic", F.when(F.col("evidence") > 0, reached).otherwise(0).alias("bin")).count().collect()
    by = {(r.toxic, r.bin): r["count"] for r in binned}
    model.chances = rising_chances(*([by.get((kind, b), 0) for b in range(len(BINS) + 1)] for kind in (1, 0)))
    return model


PASSAGE = T.StructType().add("start", "integer").add("end", "integer").add("score", "double")


def with_evidence(spark: SparkSession, docs: DataFrame, model: Model, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with ``toxic_passages`` (word ranges with scores), ``evidence`` and ``score``."""

    def compute(texts):
        found = [], [], []
        for text in texts:
            words = words_of(text)
            # The model travels with this function, by value, so that workers need not have its class.
            segments = model.segments(words)
            evidence = model.evidence(len(words), segments)
            found[0].append([{"start": a, "end": b, "score": s} for a, b, s in segments])
            found[1].append(evidence)
            found[2].append(model.score(evidence))
        return found

    fields = [T.StructField("toxic_passages", T.ArrayType(PASSAGE)), T.StructField("evidence", T.DoubleType()), T.StructField("score", T.DoubleType())]
    return add_columns(docs, [F.col(text_col).cast("binary")], fields, compute, drop=() if keep_text else (text_col,))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_on_labels(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model fitted on up to ``sample_rows`` labelled ``docs``, none of them held out.

    The sample's ids are few enough to broadcast, so the texts of ``docs`` don't shuffle.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    sample = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    labelled = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    return fit(spark, stored(spark, labelled, "toxicity-sample"))


def without_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``; null and empty texts stay."""
    names = docs.columns
    inner = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])
    scored = with_evidence(spark, inner, fit_on_labels(spark, docs, labels), f"c{names.index('text')}", keep_text=True)
    return scored.where(F.col("score") < threshold).select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)])


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = with_evidence(spark, docs, fit_on_labels(spark, docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )
