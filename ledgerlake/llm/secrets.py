"""Credentials in documents, told apart from copied examples by how far they spread.

Each text is scanned for assignments to secret-like names, access keys, long
hexadecimal strings and tokens in the formats of common providers. The hashes of
the values found are counted over the whole corpus by distinct documents and
owners: a value that many owners share, or that stands in very many documents even of
one owner, is an example everybody copied; one in few places looks live. A live value is also found where it stands
bare, without the name that gave it away elsewhere.
"""

from __future__ import annotations

import re
import uuid

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .batches import add_columns, stored

#: A value found with at least this many owners is a copied example.
EXAMPLE_OWNERS = 5
#: So is one found in at least this many documents, whoever owns them. An owner's live key stands in several of its own documents, so this is higher.
EXAMPLE_DOCUMENTS = 20
REDACTED = "[REDACTED]"

#: Kinds in the order in which spans that start together are listed; the first three are always reported.
KINDS = ["assign", "access", "hex", "provider", "key_block", "bare"]
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
#: Unbroken runs that can hold any of the token formats below.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Source-hosting, chat, payment and map service tokens.
PROVIDER = re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}")
KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----.*?(?:-----END \1-----|\Z)", re.DOTALL)

SPAN = T.StructType().add("start", "integer").add("rank", "integer").add("end", "integer").add("value_start", "integer").add("hash", "long")


def candidates(text: str | None) -> list[tuple[int, int, int, int, int]]:
    """``(start, rank of kind, end, start of value, hash of value)`` of everything secret-like in ``text``, in order."""
    if not text:
        return []
    found = []

    def add(kind: str, start: int, end: int, value_start: int) -> None:
        value = text[value_start:end].encode("utf-8", "surrogatepass")
        found.append((start, KINDS.index(kind), end, value_start, xxhash.xxh64_intdigest(value) - (1 << 63)))

    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        for m in ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 6:
                add("assign", m.start(), m.end(), m.start(2))
    for run in RUN.finditer(text):
        start, end = run.span()
        known = len(found)
        for m in ACCESS.finditer(text, start, end):
            if m.end() - m.start() >= 20:
                add("access", m.start(), m.end(), m.start())
        for m in HEX.finditer(text, start, end):
            add("hex", m.start(), m.end(), m.start())
        for m in PROVIDER.finditer(text, start, end):
            add("provider", m.start(), m.end(), m.start())
        if len(found) == known and any(c.isdigit() for c in run[0]) and any(c.isalpha() for c in run[0]):
            add("bare", start, end, start)
    if "PRIVATE KEY-----" in text:
        for m in KEY_BLOCK.finditer(text):
            add("key_block", m.start(), m.end(), m.start())
    return sorted(found)


def find_secrets(
    spark: SparkSession,
    docs: DataFrame,
    text_col: str = "text",
    owner_col: str = "source",
    example_owners: int = EXAMPLE_OWNERS,
    example_documents: int = EXAMPLE_DOCUMENTS,
    keep_text: bool = False,
) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``start, rank, end, value_start, owners, documents, live`` in order of start and kind.

    Offsets count code points, ends exclusive; ``rank`` is the kind's place in
    ``KINDS``. Each row counts as one document. Rows without an owner count as one
    owner. Null and empty texts hold no secrets. ``text_col`` is left out unless
    ``keep_text`` is set; columns named ``secrets`` or ``_secrets_row`` are replaced.
    """

    def scan(texts):
        spans = [candidates(t) for t in texts]
        rows = [uuid.uuid4().bytes if s else None for s in spans]
        return [[dict(zip(SPAN.names, x)) for x in s] for s in spans], rows

    fields = [T.StructField("secrets", T.ArrayType(SPAN)), T.StructField("_secrets_row", T.BinaryType())]
    scanned = stored(spark, add_columns(docs, [F.col(text_col)], fields, scan, drop=() if keep_text else (text_col,)), "secret-candidates")
    some = scanned.where(F.size("secrets") > 0)

    bare = KINDS.index("bare")
    # A value counts once per document, however often it stands there.
    once = F.array_distinct(F.transform("secrets", lambda s: F.struct(s["hash"].alias("hash"), (s["rank"] != bare).alias("named"))))
    per_document = F.filter(once, lambda v: v["named"] | ~F.array_contains(once, F.struct(v["hash"].alias("hash"), F.lit(True).alias("named"))))
    held = some.select(F.col(owner_col).alias("owner"), F.explode(per_document).alias("v")).select("owner", "v.*")
    owners = held.groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("documents"), F.bool_or("named").alias("named"))
    values = owners.groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("documents").alias("documents"), F.bool_or("named").alias("named"))
    live = (F.col("owners") < example_owners) & (F.col("documents") < example_documents)
    each = some.select("_secrets_row", F.explode("secrets").alias("s")).withColumn("hash", F.col("s.hash"))
    judged = each.join(values.where("named").select("hash", "owners", "documents", live.alias("live")), "hash")
    span = F.struct("s.start", "s.rank", "s.end", "s.value_start", "owners", "documents", "live")
    # A value found bare only counts when live.
    spans = judged.where((F.col("s.rank") != bare) | F.col("live")).groupBy("_secrets_row").agg(F.array_sort(F.collect_list(span)).alias("secrets"))

    rest = [c for c in scanned.columns if c not in ("secrets", "_secrets_row")]
    with_spans = some.drop("secrets").join(spans, "_secrets_row", "left")
    none = F.array().cast(spans.schema["secrets"].dataType)
    without = scanned.where(F.size("secrets") == 0).select(*rest, none.alias("secrets"))
    return with_spans.select(*rest, F.coalesce("secrets", none).alias("secrets")).unionByName(without)


def redact(text: str, spans: list[dict]) -> str:
    """``text`` with the values of the spans replaced; overlapping values become one mark."""
    parts, at = [], 0
    for start, end in sorted((s["value_start"], s["end"]) for s in spans):
        if start >= at:
            parts += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_live_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with the values of live-looking secrets replaced in ``text``, and ``n_chars`` brought up to date.

    No row goes; copied examples and texts without secrets stay as they are.
    """
    found = find_secrets(spark, docs, keep_text=True)
    live = F.filter("secrets", lambda s: s["live"])
    clean = found.where(F.size(live) == 0).select(*docs.columns)
    field = T.StructField("text", T.StringType())
    leaking = found.where(F.size(live) > 0).withColumn("secrets", live)
    mended = add_columns(leaking, [F.col("text"), F.col("secrets")], [field], lambda texts, spans: [list(map(redact, texts, spans))], drop=("secrets",))
    if "n_chars" in docs.columns:
        mended = mended.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mended.select(*docs.columns).unionByName(clean)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secret spans by kind, with a digest of the base kinds and how many look live."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    found = find_secrets(spark, docs)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    kind = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kind, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )
