"""Tests for URL filtering with rules and blocklists. All URLs are synthetic."""

from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, size, spark_partition_id

from kerbside.llm.bloom import BlockedBloomFilter
from kerbside.llm.url_filter import filter_urls
from tests.llm.corpus import frame, collect_in_order, select_columns

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/es/", "block"),
    ("Example.org", "/es/ok", "allow"),
    ("tie.test", None, "allow"),
    ("tie.test", "", "block"),
    (None, "/", "block"),
    ("test", "/", None),
]
BLOCKLIST = [
    "https://www.bad.test/a/?b=2&a=1",
    "http://bad.test/a?a=1&b=2",
    "http://good.org/x",
    "no scheme",
    None,
]
LONG_HOST = "a." * 50_000 + "example.org"

# Expected (host, path, matched rule, is blocklisted, verdict) for each URL.
EXPECTED = {
    "HTTP://M.EXAMPLE.ORG/es/1?x#y": (
        "m.example.org",
        "/es/1",
        "example.org/es/",
        False,
        "block",
    ),
    "http://example.org/es/okay": (
        "example.org",
        "/es/okay",
        "example.org/es/ok",
        False,
        "allow",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", False, "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", False, "allow"),
    "http://example.org?/es/": ("example.org", "", None, False, "allow"),
    "http://É.test/?to=http://example.org/es/": ("É.test", "/", None, False, "allow"),
    "http://tie.test": ("tie.test", "", "tie.test", False, "block"),
    "http://good.org/x": ("good.org", "/x", "org/", True, "allow"),
    "ftp://me@BAD.test:80//a/index.html?utm_id=1&b=2&a=1#x": (
        "me@bad.test:80",
        "//a/index.html",
        None,
        True,
        "block",
    ),
    "http://bad.test/a?a=1": ("bad.test", "/a", None, False, "allow"),
    f"http://{LONG_HOST}/es/": (LONG_HOST, "/es/", "example.org/es/", False, "block"),
    "no scheme": ("", "", None, False, "allow"),
    "": ("", "", None, False, "allow"),
    None: ("", "", None, False, "allow"),
}


def create_urls_df(spark, urls: list[str | None]):
    return frame(spark, [{"url": url} for url in urls], pa.schema({"url": pa.string()}))


def create_rules_df(spark, rules: list[tuple]):
    return spark.createDataFrame(rules, "host string, path string, verdict string")


@pytest.mark.parametrize(
    "padding", [0, 3000], ids=["sparse filter", "saturated filter"]
)
def test_bloom_filter_false_positives_do_not_affect_verdicts(spark, padding):
    blocklist_df = create_urls_df(
        spark, BLOCKLIST + [f"http://other.test/{i}" for i in range(padding)]
    )
    result_df = filter_urls(
        create_urls_df(spark, [*EXPECTED] * 2),
        blocklist_df,
        create_rules_df(spark, RULES),
        bits_per_key=0.1,
    )
    assert (
        select_columns(collect_in_order(result_df), "host path rule listed verdict")
        == [*EXPECTED.values()] * 2
    )


def test_random_url_variants_and_rules_match_reference(spark):
    rng = Random(0)
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in product(["a", "ba", "c"], repeat=depth)
    ]
    paths = [
        "/" + "/".join(parts)
        for depth in (1, 2)
        for parts in product(["x", "xy", "z"], repeat=depth)
    ]
    pages = list(product(hosts, paths, [(), ("k=1",), ("k=1", "m=2")]))
    blocklisted = set(rng.sample(pages, 400))
    rules = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"]))
        for _ in range(40)
    ]

    def make_url_variant(host: str, path: str, query: tuple[str, ...]) -> str:
        parameters = [*query, *rng.choice([[], ["utm_source=feed"]])]
        base_url = (
            rng.choice(["http://", "https://www."])
            + rng.choice([host, host.upper()])
            + path
        )
        return f"{base_url}?{'&'.join(rng.sample(parameters, len(parameters)))}{rng.choice(['', '#top'])}"

    def compute_expected(host: str, path: str, query: tuple[str, ...]) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        ranked = [
            (len(domain + prefix), verdict, domain + prefix)
            for domain, prefix, verdict in matching_rules
        ]
        is_listed = (host, path, query) in blocklisted
        _, verdict, rule = max(
            ranked, default=(0, "block" if is_listed else "allow", None)
        )
        return rule, is_listed, verdict

    urls_df, blocklist_df = (
        create_urls_df(spark, [make_url_variant(*page) for page in page_list])
        for page_list in (pages, sorted(blocklisted))
    )
    result_df = filter_urls(urls_df, blocklist_df, create_rules_df(spark, rules))
    assert select_columns(collect_in_order(result_df), "rule listed verdict") == [
        compute_expected(*page) for page in pages
    ]


def test_hot_url_does_not_skew_partitions(spark, tiny_tasks, no_broadcast):
    urls_df = spark.range(6000).selectExpr(
        "concat('http://bad.test/', if(id % 2 = 0, 0, id)) AS url"
    )
    result_df = filter_urls(
        urls_df, create_urls_df(spark, ["http://bad.test/0", "http://bad.test/1"])
    )
    blocked_df = result_df.withColumn("task", spark_partition_id()).where(
        "verdict = 'block'"
    )
    partition_sizes = [
        row["count"] for row in blocked_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 3001 and max(partition_sizes) < 1000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).select("id", col("id").cast("string").alias("key"))
    bloom = BlockedBloomFilter.of(keys_df.where("id < 20000"))
    hit_counts = dict(
        keys_df.groupBy(col("id") < 20_000)
        .agg(F.sum(size(bloom.possible(array("key")))))
        .collect()
    )
    assert hit_counts[True] == 20_000 and hit_counts[False] < 200
    assert BlockedBloomFilter.of(keys_df, max_bytes=1024).bits.nbytes == 1024


def test_empty_tables(spark):
    assert (
        collect_in_order(
            filter_urls(create_urls_df(spark, []), create_urls_df(spark, BLOCKLIST))
        )
        == []
    )
    assert (
        collect_in_order(
            filter_urls(
                create_urls_df(spark, BLOCKLIST),
                create_urls_df(spark, []),
                create_rules_df(spark, []),
            )
        )[0]["verdict"]
        == "allow"
    )
