import random
from fnmatch import fnmatchcase

from plantdesk.llm import queries, url_rules
from plantdesk.llm.url_rules import classify_urls
from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.llm.corpus import run_reference_sql, table, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "verdict string, host string, path string"


def test_indexed_rule_lookup_matches_brute_force(spark, as_if_large):
    rng = random.Random(1)

    def join_random_parts(parts: list[str], separator: str) -> str:
        return separator.join(rng.choices(parts, k=rng.randint(1, 3)))

    hosts = ["a", "ab", "b-a", "c"]
    paths = ["x", "xy", "x.y", "(y)"]
    rules = [
        (
            rng.choice(["allow", "block"]),
            join_random_parts([*hosts, "a*", "*b"], "."),
            "/"
            + join_random_parts([*paths, "*y", "x*"], "/")
            + rng.choice(["", "/", "$"]),
        )
        for _ in range(150)
    ]
    targets = [
        (n, join_random_parts(hosts, ".") + ".c", "/" + join_random_parts(paths, "/"))
        for n in range(900)
    ]

    expected = []
    for page_id, host, path in targets:
        matching_rules = [
            (len(domain + path_prefix), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if fnmatchcase(f".{host}", f"*.{domain}")
            and fnmatchcase(f"{path}$", f"{path_prefix}*")
        ]
        _, verdict, rule = max(matching_rules, default=(0, "allow", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = table(
        spark, [(n, f"http://{host}{path}") for n, host, path in targets], PAGE_SCHEMA
    )
    assert len({row[3] for row in expected}) > 8
    assert (
        collect_sorted_rows(classify_urls(pages, table(spark, rules, RULE_SCHEMA)))
        == expected
    )


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    rules = [
        ("block", "ads.com", "/en/"),
        ("block", "com", "/rare"),
        ("block", "*ad*", ""),
    ]
    url_tokens = table(
        spark, [(token,) for token in ["", "", "", "com", "com", "en"]], "token string"
    )
    index = url_rules._index_rules_by_token(
        table(spark, rules, RULE_SCHEMA), url_tokens
    )
    expected = [("*ad*", ""), ("ads.com/en/", "ads"), ("com/rare", "com")]
    assert collect_sorted_rows(index, "rule", "token") == expected


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/en/" + "deep/" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (
            "HTTP://É.EXAMPLE.com/en/a?b=/c",
            "É.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            "x://www.example.com/en/#a",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
        ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, "allow"),
        ("http://a\n.net/es/\n", "a\n.net", "/es/\n", "net/es/", "block"),
        ("http://a.net/fr/", "a.net", "/fr/", "net/fr/", "block"),
        ("http://a.org/x.exe", "a.org", "/x.exe", "/*.exe$", "block"),
        ("http://spam.test", "spam.test", "", "spam.test", "block"),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
    ]
    rules = [
        *queries.URL_RULES * 2,
        ("allow", "net", "/fr/"),
        ("block", None, "/*.exe$"),
    ]
    rules += [("block", "SPAM.test", None), (None, "org", "/"), ("maybe", "org", "/")]
    page_ids = [None, *range(1, len(cases))]
    pages = table(
        spark,
        [(page_id, case[0]) for page_id, case in zip(page_ids, cases)] * 2,
        PAGE_SCHEMA,
    )
    actual = classify_urls(
        *map(with_clashing_columns, [pages, table(spark, rules, RULE_SCHEMA)])
    )
    assert collect_sorted_rows(actual) == [
        (page_id, *case[1:]) for page_id, case in zip(page_ids, cases)
    ]


def test_handles_empty_pages_or_rules_table(spark):
    pages = table(spark, [(1, "http://a.com/")], PAGE_SCHEMA)
    without_rules = classify_urls(pages, table(spark, [], RULE_SCHEMA), default="block")
    assert collect_sorted_rows(without_rules, "rule", "verdict") == [(None, "block")]
    assert classify_urls(
        table(spark, [], PAGE_SCHEMA), table(spark, queries.URL_RULES, RULE_SCHEMA)
    ).isEmpty()


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    assert_results_equal(
        queries.url_verdicts(spark, sample_dir),
        run_reference_sql("url_verdicts", sample_dir),
    )
