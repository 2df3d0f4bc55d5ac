import random

from docmart.llm.url_filter import classify_urls
from tests.support.results import assert_same_rows

RULES = "host string, path string, verdict string"


def test_matches_brute_force_when_hash_prefixes_collide(spark):
    rng = random.Random(1)

    def random_host_path(max_labels, max_path_chars):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))

    rules = [
        (*random_host_path(3, 4), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    urls = [random_host_path(5, 8) for _ in range(800)]
    expected = []
    for host, path in urls:
        matching_rules = [
            (len(h + p), verdict == "block", len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(
            (host, path, *max(matching_rules, default=(None, "allow"))[-2:])
        )
    pages_df = spark.createDataFrame(
        [(f"http://{h.upper()}{p}?q=/x",) for h, p in urls], ["url"]
    )
    result_df = classify_urls(
        pages_df, spark.createDataFrame(rules, RULES), prefix_bytes=1
    )
    assert_same_rows(result_df.drop("url"), expected)


def test_handles_edge_case_urls_rules_and_columns(spark):
    deep_host = "a." * 50_000 + "org"
    deep_path = "/a" * 50_000
    expected = [
        (None, "", "", None, "block"),
        ("", "", "", None, "block"),
        ("x.org/a", "", "", None, "block"),
        ("://ÉX.ORG#/a/", "Éx.org", "", "org", "allow"),
        ("s://x.org:80/a/", "x.org:80", "/a/", None, "block"),
        ("s://org/a/\n://b", "org", "/a/\n://b", "org/a/", "block"),
        ("s://org/A/", "org", "/A/", "org", "allow"),
        (f"s://{deep_host}{deep_path}", deep_host, deep_path, "org/a/", "block"),
    ] * 2
    pages_df = spark.createDataFrame(
        [(row[0], 1) for row in expected], "url string, Host int"
    )
    invalid_rules = [(None, "/", "allow"), ("", "", "allow"), ("org", "/A/", None)]
    tied_rules = [("org", "/a/", "allow"), ("org", "/a/", "block")] * 2
    rules_df = spark.createDataFrame(
        [("ORG", None, "allow"), *invalid_rules, *tied_rules], RULES
    )
    assert_same_rows(classify_urls(pages_df, rules_df, default="block"), expected)
    assert classify_urls(pages_df.limit(0), rules_df).count() == 0
    assert classify_urls(pages_df, rules_df.limit(0)).filter(
        "verdict = 'allow'"
    ).count() == len(expected)
