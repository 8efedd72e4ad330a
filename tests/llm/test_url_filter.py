import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from listenhouse.llm.bloom_cascade import Cascade
from listenhouse.llm.url_filter import classify_urls
from tests.builders import make_df
from tests.compare import get_physical_plan, rows_of
from tests.llm.corpus import with_conflicting_columns

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("Example.COM", "/de/", "block"),
    ("example.org", None, "block"),
    ("example.org", "", "allow"),
    (None, "/", "block"),
]


def apply_url_rules(spark, urls, rules=RULES, **options):
    pages = with_conflicting_columns(make_df(spark, "page_id bigint, url string", urls))
    return classify_urls(
        pages,
        make_df(spark, "host string, path string, verdict string", rules),
        **options,
    )


def test_multilevel_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(30_000).select(col("id").alias("key"))
    cascade = Cascade.build(
        universe.filter("key % 37 = 0"), universe.union(universe), hashes=2
    )
    assert len(cascade.levels) > 4
    assert universe.filter(
        cascade.holds(col("key")) != (col("key") % 37 == 0)
    ).isEmpty()


def test_cascade_exceeding_size_limit_raises(spark):
    keys = spark.range(1000).select(col("id").alias("key"))
    with pytest.raises(ValueError, match="more than 100 bytes"):
        Cascade.build(keys, keys, most_bytes=100)


def test_classifies_edge_case_urls(spark):
    cases = {
        "https://WWW.Example.NET/en/A?b=/c#d": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "a://É.example.com/de/\n://x": (
            "É.example.com",
            "/de/\n://x",
            "example.com/de/",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://example.org#top": ("example.org", "", "example.org", "block"),
        "://net/" + "x" * 100_000: ("net", "/" + "x" * 100_000, "net/", "block"),
        **dict.fromkeys([None, "", "example.net/en/"], ("", "", None, "allow")),
    }
    urls = [*enumerate(cases), *enumerate(cases), (None, "")]
    result = apply_url_rules(spark, urls)
    assert Counter(rows_of(result)) == Counter(
        (page_id, *cases[url]) for page_id, url in urls
    )
    assert not re.search("Join|Exchange|Python", get_physical_plan(result))


@pytest.mark.parametrize("options", [{"hashes": 2}, {"rules_per_pass": 60}])
def test_large_rule_set_matches_brute_force(spark, options):
    rng = random.Random(0)

    def generate_host_and_path(max_parts):
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(2, max_parts)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_parts)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    host_path_pairs = [generate_host_and_path(4) for _ in range(1500)]
    result = apply_url_rules(
        spark,
        [(n, f"http://{h}{p}") for n, (h, p) in enumerate(host_path_pairs)],
        rules,
        **options,
    )
    for (host, path), (*_, rule, verdict) in zip(
        host_path_pairs, rows_of(result), strict=True
    ):
        matching_rules = [
            (len(h + p), v, h, h + p)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        assert (verdict, rule) == max(matching_rules, default=(0, "allow", "", None))[
            1::2
        ]


def test_handles_empty_inputs_and_rejects_unknown_verdict(spark):
    assert rows_of(apply_url_rules(spark, [])) == []
    assert rows_of(apply_url_rules(spark, [(1, "a://b/")], [], default="block")) == [
        (1, "b", "/", None, "block")
    ]
    with pytest.raises(ValueError, match="not maybe"):
        apply_url_rules(spark, [], [("net", "/", "maybe")])
