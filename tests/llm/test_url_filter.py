import hashlib
from itertools import count, product

from tallyhouse.llm.url_filter import apply_url_rules
from tests.checks import assert_same_rows
from tests.llm.corpora import make_df, uses_python_workers, with_conflicting_columns

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_verdicts_match_brute_force(spark):
    rules = [
        ("com", "/", "allow"),
        ("a.com", "/en/", "block"),
        ("w.a.com", "/en/", "allow"),
        ("a.com", "/en/lo", "allow"),
        ("a.com", "/en/lo", "block"),
        ("net", "", "block"),
    ]
    hosts = [
        "com",
        "a.com",
        "ba.com",
        "w.a.com",
        "x.y.z.w.a.com",
        "a.com:80",
        "a.com.",
        "É.net",
        "",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/en/long",
        "/x/en/",
        "/en/" + "y" * 100_000,
    ]
    rows = [
        (f"h://{host}{path}?to=s://net/#x", host, path)
        for host, path in product(hosts, paths)
    ]
    rows += [
        (None, "", ""),
        ("", "", ""),
        ("a.com/en/", "", ""),
        ("H://A.COM#/en/", "a.com", ""),
    ]
    rows = [*enumerate(rows), (11, rows[11]), (None, rows[11])]

    def evaluate_rules(host: str, path: str) -> tuple:
        matching_rules = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                verdict,
                rule_host + path_prefix,
            )
            for rule_host, path_prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        return host, path, *max(matching_rules, default=(0, 0, "allow", None))[2:]

    pages_df = make_df(spark, [(page_id, row[0]) for page_id, row in rows], PAGES)
    rules_df = make_df(
        spark, [*rules, rules[0], (None, "/", "block"), ("com", "/x", None)], RULES
    )
    result_df = apply_url_rules(
        with_conflicting_columns(pages_df, "host", "verdict", "salt", "page"), rules_df
    )
    expected = [
        (page_id, "extra", *evaluate_rules(host, path))
        for page_id, (_, host, path) in rows
    ]
    assert_same_rows(
        result_df.select("page_id", "salt", "host", "path", "verdict", "rule"), expected
    )
    assert not uses_python_workers(result_df)


def test_hash_prefix_collision_does_not_match_rule(spark):
    hosts_by_prefix = {}
    for host in (f"h{i}.test" for i in count()):
        prefix = hashlib.sha256(f"{host}#/".encode()).digest()[:4]
        if (colliding_host := hosts_by_prefix.setdefault(prefix, host)) != host:
            break
    pages_df = make_df(
        spark, [(1, f"http://{host}/"), (2, f"http://{colliding_host}/")], PAGES
    )
    result_df = apply_url_rules(pages_df, make_df(spark, [(host, "/", "block")], RULES))
    assert_same_rows(
        result_df.select("page_id", "verdict"), [(1, "block"), (2, "allow")]
    )


def test_empty_tables(spark):
    pages_df = make_df(spark, [(1, "h://a/")], PAGES)
    rules_df = make_df(spark, [("a", "/", "block")], RULES)
    assert apply_url_rules(pages_df, rules_df.limit(0), default="block").first()[
        2:
    ] == ("a", "/", None, "block")
    assert not apply_url_rules(pages_df.limit(0), rules_df).collect()
