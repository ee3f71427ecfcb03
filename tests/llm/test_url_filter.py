import math

from riskflow.llm.jobs import URL_RULES
from riskflow.llm.url_filter import judge_urls, split_hosts, split_name


def test_rules_and_parts(spark):
    urls = {
        "http://a.example.com/en/1?x=/fr/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://WWW.Example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://x.www.example.com/en/a#b": ("x.www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://b.net/es/2": ("b.net", "/es/2", "net/es/", "block"),
        "http://b.net/ES/2": ("b.net", "/ES/2", None, None),
        "http://com?x": ("com", "", None, None),
        "no scheme.com/": ("", "", None, None),
        None: ("", "", None, None),
        "a://b://c/d": ("b:", "//c/d", None, None),
    }
    rows = [(i, u, "<p>word other</p>", "x") for i, u in enumerate(urls)] + [(99, "http://b.net/es/2", None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in judge_urls(pages, URL_RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def all_splits(name):
    """Every way to cut a name into parts."""
    return [[name]] if len(name) < 2 else [[name[:i], *rest] for i in range(1, len(name)) for rest in all_splits(name[i:])] + [[name]]


def test_split_is_the_most_probable_one():
    counts, total = {"cheap": 50, "pills": 40, "news": 60, "a": 500, "he": 300, "ill": 5}, 956

    def cost(parts):
        return sum(math.log(total / counts[p]) if p in counts else math.log(total) + 2.3 * len(p) for p in parts)

    assert split_name("cheappillsnews", counts, total) == ["cheap", "pills", "news"]
    for name in ("cheapills", "ahea", "zzqnewsx", "newsnews", "x"):
        assert abs(cost(split_name(name, counts, total)) - min(map(cost, all_splits(name)))) < 1e-9
    assert split_name("", counts, total) == []


def test_rare_and_long_words_split_hosts(spark):
    """One made-up word is seen once among very many others, another has over 20 letters."""
    counts = spark.range(60_000).selectExpr("concat('w', translate(id, '0123456789', 'abcdefghij')) as word", "100 as count")
    counts = counts.union(spark.createDataFrame([("zyzzyva", 1), ("counterrevolutionaries", 1), ("shop", 9)], "word string, count long"))
    hosts = ["zyzzyvashop.com", "counterrevolutionariesshop.a1.org", "x" * 5000 + ".net", "com", "", "shop\n.x"]
    got = {r.host: r.words for r in split_hosts(spark.createDataFrame([(h,) for h in hosts], "host string"), counts).collect()}
    assert got["zyzzyvashop.com"] == ["zyzzyva", "shop"]
    assert sorted(got["counterrevolutionariesshop.a1.org"]) == ["1", "a", "counterrevolutionaries", "shop"]
    assert got["x" * 5000 + ".net"] == ["x" * 5000] and got["shop\n.x"] == ["shop"] and "com" not in got


def test_learns_from_decided_urls(spark):
    urls = [f"http://{'badpills' if i % 2 else 'goodnews'}{i}.{'net/es' if i % 2 else 'com/a'}/{i}" for i in range(60)]
    urls += ["http://badpills.org/x", "http://goodnews.org/x"]
    html = "bad pills good news " * 3
    pages = spark.createDataFrame([(i, u, html) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, URL_RULES).collect()}
    assert (got[60], got[61]) == ("block", "allow")
    twice = judge_urls(pages.union(pages), URL_RULES).collect()
    assert len(twice) == 2 * len(urls) and all(r.verdict == got[r.page_id] for r in twice)
