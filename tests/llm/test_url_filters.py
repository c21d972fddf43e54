import random

from sellerflow.llm.url_filters import judge


def brute_force(url, rules):
    rest = url.partition("://")[2] if url else ""
    end = min(i for i in (rest.find(c) if c in rest else len(rest) for c in "/?#"))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fit = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fit)[3:] if fit else (None, "allow")))


def test_against_brute_force(spark):
    rng = random.Random(3)
    hosts, paths = ["org", "a.org", "b.a.org", "x.com", "a.x.com", "com"], ["", "/", "/a", "/a/b", "/ab", "/a/bc"]
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in ((rng.choice(hosts), rng.choice(paths)) for _ in range(20))}.values())
    urls = [f"{rng.choice(['http', 'HTTPS'])}://{rng.choice(['', 'b.', 'B.', 'xa.', 'x'])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=/a', '#x://', '/', 'é'])}" for _ in range(300)]
    urls += [None, "", "a.org/a", "http://", "x://a.org?b/c", "http://a.org/" + "a" * 50_000, "http://a.org:80/a", "http://user@a.org/a"]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: tuple(r)[1:] for r in judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert found == {i: brute_force(url, rules) for i, url in enumerate(urls)}


def test_repeated_rows_ties_no_rules_and_empty_table(spark):
    pages = spark.createDataFrame([(1, "http://a.org/b"), (1, "http://a.org/b"), (None, None)], "page_id long, url string")
    rules = spark.createDataFrame([("a.org", "/b", "allow"), ("a.org", "/b", "block"), ("org", None, "allow")], "host string, path string, verdict string")
    assert sorted((r.page_id or 0, r.rule, r.verdict) for r in judge(pages, rules).collect()) == [(0, None, "allow"), (1, "a.org/b", "block"), (1, "a.org/b", "block")]
    assert [r.verdict for r in judge(pages, rules.limit(0), "block").collect()] == ["block"] * 3
    assert judge(pages.limit(0), rules).count() == 0
