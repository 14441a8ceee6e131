import random
import re

import pytest
from pyspark.sql.functions import col

from auditsift.llm.bloom_cascade import Cascade
from auditsift.llm.url_filter import RULE_SCHEMA, SECTION_RULES, classify_urls
from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpus import table

PAGES_SCHEMA = "page_id long, url string"
RESULT_COLUMNS = ["url", "host", "path", "rule", "verdict"]


def test_bloom_cascade_has_no_false_positives_or_negatives(spark):
    universe = spark.range(200_000).select(col("id").alias("key"))
    is_member = col("key") % 50 == 0

    cascade = Cascade.build(universe.filter(is_member), universe, 4000, 200_000)

    assert len(cascade.levels) > 3
    assert universe.filter(cascade.contains(col("key")) != is_member).count() == 0
    assert sum(8 * len(level.words) for level in cascade.levels) < 4 * 4000


def test_parses_urls_and_applies_longest_matching_rule(spark):
    # These URLs are synthetic.
    cases = [
        (
            "https://WWW.Example.com/en/a?x#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://example.com/en", "example.com", "/en", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com?to=/en/", "example.com", "", None, "allow"),
        (
            "x://net/fr/\n/http://a.com/",
            "net",
            "/fr/\n/http://a.com/",
            "net/fr/",
            "block",
        ),
        ("https://a.net:8080/es/", "a.net:8080", "/es/", None, "allow"),
        (
            "https://É.net/es/" + "a/" * 100_000,
            "É.net",
            "/es/" + "a/" * 100_000,
            "net/es/",
            "block",
        ),
        ("a.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]

    classified_df = classify_urls(
        table(spark, [(None, case[0]) for case in cases], PAGES_SCHEMA),
        table(spark, SECTION_RULES, RULE_SCHEMA),
    )

    assert_same_rows(classified_df.select(*RESULT_COLUMNS), cases)
    assert not re.search(
        "Join|Exchange|Python|Arrow", physical_plan(classified_df).partition("\n\n")[0]
    )


@pytest.mark.parametrize("rules_per_pass", [10_000, 200])
def test_many_rules_match_brute_force(spark, rules_per_pass):
    rng = random.Random(2)

    def generate_host_path(n_labels, path_length):
        return ".".join(rng.choices("abcdefg", k=n_labels)), "/" + "".join(
            rng.choices("xy/", k=path_length)
        )

    def classify_brute_force(host, path):
        matches = [
            (
                len(domain + (prefix or "")),
                verdict == "block",
                domain + (prefix or ""),
                verdict,
            )
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix or "")
        ]
        return max(matches)[2:] if matches else (None, "block")

    rules = [
        (
            rng.choice(["allow", "block"]),
            *generate_host_path(rng.randint(2, 3), rng.randint(1, 3)),
        )
        for _ in range(400)
    ]
    rules += [("allow", "a", None)]
    invalid_rules = [
        (None, "b", "/"),
        ("allow", None, "/"),
        ("allow", "", ""),
        ("maybe", "c", "/"),
    ]
    pages = [
        generate_host_path(rng.randint(1, 4), rng.randint(0, 5)) for _ in range(3000)
    ]

    classified_df = classify_urls(
        table(
            spark, [(1, f"http://{host}{path}") for host, path in pages], PAGES_SCHEMA
        ),
        table(spark, rules + invalid_rules, RULE_SCHEMA),
        default="block",
        rules_per_pass=rules_per_pass,
    )

    assert_same_rows(
        classified_df.select(*RESULT_COLUMNS[1:]),
        [(*page, *classify_brute_force(*page)) for page in pages],
    )


def test_empty_tables(spark):
    no_rules_df = classify_urls(
        table(spark, [(1, "http://a.net/es/")], PAGES_SCHEMA),
        table(spark, [], RULE_SCHEMA),
    )

    assert_same_rows(no_rules_df.select("rule", "verdict"), [(None, "allow")])
    assert (
        classify_urls(
            table(spark, [], PAGES_SCHEMA), table(spark, SECTION_RULES, RULE_SCHEMA)
        ).collect()
        == []
    )
