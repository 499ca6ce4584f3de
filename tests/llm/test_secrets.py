import hashlib
import re

from ledgerlake.llm import secrets

# All credentials below are made up for the tests.
HEXES = [f"{i:x}" * 40 for i in range(10, 14)]
KEY = "AKIA" + "ABCDEFGH12345678"


def plain_base(text):
    """The three base patterns over the whole text, one kind at a time."""
    either = "(" + "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key")) + ")"
    found = []
    for rank, (kind, pattern, group, least) in enumerate(
        [("assign", either + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    ):
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return ",".join(x for *_, x in sorted(found))


def test_base_spans_equal_plain_patterns(spark, tmp_path):
    texts = [
        None, "", "clean text", f'é token = "{HEXES[0]}" x', f"PassWord:abcde secret={KEY}, hex {HEXES[1]}g", 'secret=token"=abcdef',
        "API_KEY='a.b.c/d+e'", "api__key=abcdefgh", "toKen=abcdef", f"zzAKIA{KEY}", "AKIA123", HEXES[2] * 300, "token=" + "x" * 5, "secret: \n abcdefg",
        "password" * 50 + "=1234567", f"{HEXES[3].upper()} {HEXES[3]}Z token=token=token=",
    ]
    rows = [(i, t, "en", f"s{i % 3}", 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain_base(text)
        assert got[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest(), text
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [want.count(k + ":") for k in ("assign", "access", "hex")]
        assert set(filter(None, want.split(","))) <= set(got[i].spans.split(","))


def test_copied_examples_stay_and_live_values_go(spark):
    example, live, bare = "Ex4mple" * 4, "L1veValue" * 3, "N0tNamed" * 4
    rows = [(i, f"token={example}", f"owner{i}", "x") for i in range(6)]
    rows += [(10, f"my secret: {live} end", "a", None), (11, f"log {live} line", "a", None), (12, f"id {bare}", "b", None), (13, None, None, None), (10, "", "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, secrets string")
    clean = secrets.without_live_secrets(spark, docs.drop("secrets"))
    got = sorted((r.doc_id, r.text) for r in clean.collect() if r.text is not None)
    assert got == sorted(
        [(i, f"token={example}") for i in range(6)] + [(10, ""), (10, "my secret: [REDACTED] end"), (11, "log [REDACTED] line"), (12, f"id {bare}")]
    )
    assert clean.columns == ["doc_id", "text", "source"] and clean.count() == len(rows)
    assert secrets.find_secrets(spark, docs.limit(0)).count() == 0


def test_an_example_copied_within_one_source_is_no_live_value(spark):
    example, live = "Ex4mple" * 4, "L1veValue" * 3
    rows = [(i, f"page {i} token={example} again token={example}", "hot") for i in range(secrets.EXAMPLE_DOCUMENTS)]
    # Many times in one document is still one document.
    rows += [(100, f"token={live} " * 50, "hot"), (101, f"bare {live}", "hot")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: {(s.owners, s.documents, s.live) for s in r.secrets} for r in secrets.find_secrets(spark, docs).collect()}
    assert found == {i: {(1, secrets.EXAMPLE_DOCUMENTS, False)} if i < 100 else {(1, 2, True)} for i, *_ in rows}
    texts = {r.doc_id: r.text for r in secrets.without_live_secrets(spark, docs).collect()}
    assert all(texts[i] == text for i, text, _ in rows[:-2]) and live not in texts[100] + texts[101]
