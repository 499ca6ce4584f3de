import re

from ledgerlake.llm import urls


def plain_verdict(url):
    """Host, path and the longest fitting rule, by hand."""
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [r for r in urls.RULES if ("." + host).endswith("." + r[0]) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_listed_rules(spark):
    table = [
        None, "", "example.com/en/", "http://example.com/en/1", "https://WWW.Example.com/en/1?q=://x/", "http://a.www.example.com/en/", "http://a.example.com/en",
        "http://example.com", "http://x.net/es/1#a", "http://net/fr/", "http://xnet/fr/", "http://x.net/fr?/fr/", "ftp://É.Net/fr/", "a://b://c.com/", "http://x.org/en/",
        "http://notexample.com/en/\n2",
    ]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(table)] + [(1, "", "old")], "page_id long, url string, host string")
    none = spark.createDataFrame([], "url string, bad int")
    got = urls.filter_urls(pages, none).collect()
    assert len(got) == len(table) + 1
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(table[r.page_id])


def test_mined_combinations_block_similar_urls(spark):
    # Only the pair of tokens tells the made-up bad pages apart, neither token does.
    labelled = [(f"http://{h}.site{i % 7}.org/{p}/{i}", int(h == "ads" and p == "win")) for i in range(60) for h in ("ads", "blog") for p in ("win", "news")]
    marks = spark.createDataFrame(labelled, "url string, bad int")
    index = urls.mine_bad_combinations(marks, min_support=0.05)
    assert {frozenset(r.tokens) for r in index.collect()} == {frozenset({"host:ads", "path:win"})}
    pages = spark.createDataFrame([(1, "http://ads.new.org/win/x"), (2, "http://ads.new.org/news/x"), (3, "http://ads.new.com/win/x"), (4, None)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in urls.filter_urls(pages, marks).collect()}
    assert got == {1: "block", 2: "allow", 3: "allow", 4: "allow"}


def test_what_is_learned_does_not_depend_on_the_number_of_labelled_urls(spark):
    # A made-up site of only bad pages, among few and many good ones.
    good = lambda n: spark.range(n).selectExpr("concat('http://good', id % 50, '.org/', id) as url", "0 as bad")
    bad = lambda n: spark.range(n).selectExpr("concat('http://spam.biz/', id) as url", "1 as bad")
    tokens = lambda marks: {t for r in urls.mine_bad_combinations(marks).collect() for t in r.tokens}
    for others in (100, 60_000):
        assert "host:spam" in tokens(good(others).unionByName(bad(urls.MIN_URLS)))
        assert tokens(good(others).unionByName(bad(urls.MIN_URLS - 1))) == set()
    assert tokens(bad(2)) == set()
