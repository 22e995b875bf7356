import re

from clinseg.llm.url_rules import JUNK_WORDS, SITE_RULES, judge_urls, page_verdicts, standard_rules


def address(url):
    if not url or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    return re.sub("[A-Z]+", lambda x: x[0].lower(), host), path


def verdict(url):
    """Every rule tried on the address, without regular expressions for those of known sites."""
    host, path = address(url)
    fits = []
    for rule in SITE_RULES:
        site, slash, prefix = rule.removeprefix("@@").removeprefix("||").partition("/")
        if ("." + host).endswith("." + site) and path.startswith(slash + prefix):
            fits.append((len(site + slash + prefix), site + slash + prefix, "allow" if rule.startswith("@@") else "block"))
    if fits:
        return max(fits)[1:]
    words = re.findall("[A-Za-z0-9]+", host + path)
    return None, "block" if set(words) & set(JUNK_WORDS) else "allow"


# made-up addresses
URLS = [
    "http://a.example.com/en/1", "http://example.com/en/", "http://example.com/en", "https://WWW.Example.com/en/x?q=/es/", "http://www.example.com/EN/",
    "http://x.www.example.com/en/1#top", "http://notexample.com/en/1", "http://com", "http://com/", "http://x.net/es/1", "http://x.net/fr/", "http://x.net/de/",
    "http://x.net?a=/es/", "http://casino-win.example.org/en/", "http://x.org/a/casino", "http://x.org/casinos", "http://mycasino.org/", "http://x.org/?casino",
    "http://www.free-bets.example.net/es/1", "redirect?to=http://x.net/es/a://b", "no address", "", None, "http://", "://", "http:///es/", "http://x.org/line\nads\n",
    "http://x.net/es/1", "http://é.net/fr/ü", "http://x.org/" + "long/" * 20_000,
]


def test_verdicts_equal_those_of_all_rules_tried_in_turn(spark):
    pages = spark.createDataFrame([(i, x, "old", "old") for i, x in enumerate(URLS)] * 2, "page_id long, url string, verdict string, Host string")
    found = judge_urls(pages, standard_rules(spark))
    rows = found.collect()
    assert len(rows) == 2 * len(URLS)
    for row in rows:
        rule, kept = verdict(row.url)
        assert (row.host, row.path) == address(row.url)
        assert row.verdict == kept, row.url
        if rule:
            assert row.rule.removeprefix("@@").removeprefix("||") == rule


def test_wildcards_parts_of_words_and_odd_rules(spark):
    rules = [("*pharm*", 1), ("||shop.*/cart^", 1), ("a\\Eb", 1), ("@@||good.org/", 1), ("^x.y^", 1), ("", 1), (None, 1), ("@@", 1)]
    pages = ["http://bestpharmacy.org/", "http://a.shop.example/x/cart", "http://a.shop.example/x/carts", "http://z.org/a\\Eb", "http://good.org/pharm/", "http://xzy.org/", "http://x.y.org/"]
    found = judge_urls(spark.createDataFrame([(x,) for x in pages], "url string"), spark.createDataFrame(rules, "rule string, priority int"))
    # the address of a good site has a longer rule than the junk word
    assert {x.url: x.rule for x in found.collect()} == dict(zip(pages, ["*pharm*", "||shop.*/cart^", None, "a\\Eb", "@@||good.org/", None, "^x.y^"], strict=True))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(none, standard_rules(spark)).count() == 0
    one = spark.createDataFrame([(1, "http://x.org/casino")], "page_id long, url string")
    assert [x.verdict for x in judge_urls(one, standard_rules(spark).limit(0)).collect()] == ["allow"]


def test_every_page_is_judged(spark, sf):
    pages = {x.page_id: x.url for x in spark.read.parquet(f"{sf}/pages.parquet").select("page_id", "url").collect()}
    found = page_verdicts(spark, sf).collect()
    assert {x.page_id: (x.rule, x.verdict) for x in found} == {key: verdict(url) for key, url in pages.items()}
    assert any(x.junk_rule for x in found) and len(found) == len(pages)
