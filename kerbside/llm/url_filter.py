"""Allow or block pages by URL, using blocklists and rules of any size.

Each URL expands to a few lookup keys: its canonical form, and its parent domains combined with its path prefixes.
A map-side Bloom filter rules out most URLs. Only candidate matches are shuffled for an exact hash join against the
lists, so a false positive costs time but never changes a verdict. To handle skew, URLs matching a hot rule and rows
of a heavily duplicated URL are spread across many tasks.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    translate,
    unhex,
    when,
)

from kerbside.llm.bloom import BlockedBloomFilter
from kerbside.llm.crowds import Crowds
from kerbside.llm.frames import (
    stash_columns,
    once,
    restore_columns,
    materialise_and_clean_shuffle,
    select_and_cast,
)
from kerbside.scale.joins import look_up

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = (
    r"(?i)^(?:utm_[a-z]+|ref|fbclid|gclid|msclkid|mc_cid|mc_eid)(?:=|\z)"
)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if there is none."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, credentials, ``www.``, default ports, repeated and trailing slashes, ``index.html``,
    tracking parameters and the fragment. The remaining query parameters are sorted.
    """
    host = regexp_replace(
        url_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443))?\z", ""
    )
    path = regexp_replace(
        regexp_replace(url_path(url), "//+", "/"), r"/(?:index\.html?)?\z", ""
    )
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: DataFrame | None = None,
    bits_per_key: float = 12,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` (allow or block) for each row's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any subdomain by path
    prefix. The longest match takes precedence, with ties going to block rules; ``rule`` holds its host and path.
    If no rule matches, a page is blocked when it is ``listed``, meaning a ``url`` in ``blocklist`` has the same
    ``canonical_url``.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. Entries without a host and rules
    with any other verdict are ignored. A null rule path is treated as empty, and entries are deduplicated.
    URLs are never truncated, empty input gives empty output, and output columns replace any of the same name.
    """
    blocklist_keys = select_and_cast(blocklist, url="string").select(
        concat(lit("url "), canonical_url(col("url"))).alias("key")
    )
    entries = blocklist_keys.dropna().selectExpr(
        "key", "string(NULL) AS rule", "true AS blocks"
    )
    url = col("url")
    url_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "digest": unhex(sha2(url, 256)),
    }
    parsed_pages = stash_columns(pages, url="string").withColumns(url_columns)
    lookup_keys = array_compact(array(concat(lit("url "), canonical_url(url))))
    if rules is not None:
        rules = _normalise_rules(rules)
        entries = entries.union(
            rules.selectExpr(
                "concat('rule ', host, ' ', path)", "concat(host, path)", "blocks"
            )
        )
        lookup_keys = concat(lookup_keys, _candidate_rule_keys(rules))
    entries = materialise_and_clean_shuffle(
        entries.groupBy("key", "rule").agg(bool_or("blocks").alias("blocks"))
    )

    bloom_filter = BlockedBloomFilter.of(entries, bits_per_key)
    probed_pages = parsed_pages.withColumn("keys", once(lookup_keys)).withColumn(
        "possible", once(bloom_filter.possible(col("keys")))
    )
    non_candidates = probed_pages.where("size(possible) = 0")
    candidates = probed_pages.where("size(possible) > 0")
    candidate_keys = materialise_and_clean_shuffle(
        candidates.select("digest", explode("possible").alias("key")).distinct()
    )
    matches = Crowds.of(candidate_keys, "key").join(
        candidate_keys, entries.hint("shuffle_hash"), "key", "digest"
    )
    matches_by_url = matches.groupBy("digest").agg(
        expr(
            "max(struct(length(rule), blocks, rule)) FILTER (WHERE rule IS NOT NULL) AS best"
        ),
        expr("bool_or(rule IS NULL) AS listed"),
    )
    joined_candidates = look_up(
        candidates,
        materialise_and_clean_shuffle(matches_by_url),
        "digest",
        sized_like=parsed_pages,
    )
    all_pages = joined_candidates.unionByName(non_candidates, allowMissingColumns=True)
    verdict = "if(coalesce(best.blocks, listed, false), 'block', 'allow')"
    return restore_columns(
        all_pages,
        pages,
        host="host",
        path="path",
        rule="best.rule",
        listed="listed <=> true",
        verdict=verdict,
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _normalise_rules(rules: DataFrame) -> DataFrame:
    typed_rules = select_and_cast(rules, host="string", path="string", verdict="string")
    return typed_rules.where("host != '' AND verdict IN ('allow', 'block')").select(
        translate("host", string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        coalesce("path", lit("")).alias("path"),
        (col("verdict") == "block").alias("blocks"),
    )


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build all rule keys that could match ``host`` and ``path``, given the rules' domain depth and path lengths."""
    max_depth, path_lengths = rules.agg(
        F.max(size(split("host", r"\."))), collect_set(length("path"))
    ).first()
    domain_levels = f"sequence(1, least({max_depth or 1}, size(split(host, '[.]'))))"
    prefix_lengths = f"filter(array({', '.join(map(str, sorted(path_lengths) or [0]))}), size -> size <= length(path))"
    key = "concat('rule ', substring_index(host, '.', -level), ' ', left(path, size))"
    return expr(
        f"flatten(transform({domain_levels}, level -> transform({prefix_lengths}, size -> {key})))"
    )
