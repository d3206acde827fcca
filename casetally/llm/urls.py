"""URL filtering with host and path allowlists and blocklists of any size."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from casetally.llm.expressions import let
from casetally.operators.joins import lookup_join
from casetally.sources.workspace import materialise

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Match each row's `url` against the rules and add `host`, `path`, `rule` and `verdict`.

    The host runs from the first `://` to a `/`, `?` or `#`, with A-Z lowercased. The path runs
    from there to a `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` has `host`, `path` and `action` (allow or block). A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match takes precedence,
    with ties broken by longer host, then block over allow. If no rule matches, `rule` is null and
    `default` applies. A null rule path means `/`. Rules with no host or an unknown action are
    ignored.

    Each URL is expanded into the cross product of its host suffixes and path prefixes. The join
    key is only the first `prefix_bytes` of each SHA-256 digest; the few candidate rules are then
    verified against the full digests. All rows are preserved, including duplicates. Input columns
    that share a name with an output column are replaced.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}")
    entries = materialise(_build_rule_entries(rules))
    # Only label counts and path lengths that occur in the rules can produce a match.
    label_counts, path_lengths = entries.agg(
        *map(collect_set, ("n_labels", "path_length"))
    ).first()

    def truncate_digest(digest_col: str) -> Column:
        return substring(digest_col, 1, prefix_bytes).alias("prefix")

    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _URL_PARTS, group) for group in (1, 2))
    parsed = pages.select(
        struct("*").alias("page"), _lower_ascii(host).alias("host"), path.alias("path")
    ).withColumn("address", xxhash64("host", "path"))
    digests = _expression_digests(sorted(label_counts), sorted(path_lengths))

    rule_index = entries.groupBy(truncate_digest("entry.digest")).agg(
        collect_list("entry").alias("entries")
    )
    probes = parsed.select("address", explode(digests).alias("digest"))
    candidates = (
        lookup_join(
            probes.select("address", truncate_digest("digest")),
            materialise(rule_index),
            "prefix",
            "inner",
        )
        .select("address", explode("entries").alias("entry"))
        .groupBy("address")
        .agg(collect_set("entry").alias("entries"))
    )

    def filter_exact_matches(url_digests: Column) -> Column:
        return F.filter(
            "entries", lambda entry: array_contains(url_digests, entry.digest)
        )

    best_match = when(
        col("entries").isNotNull(), array_max(let(digests, filter_exact_matches))
    )
    classified = lookup_join(parsed, candidates, "address").withColumn(
        "winner", best_match
    )
    passthrough_cols = [
        name for name in pages.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    return classified.select(
        *(col("page")[name].alias(name) for name in passthrough_cols),
        "host",
        "path",
        "winner.rule",
        coalesce("winner.action", lit(default)).alias("verdict"),
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_digest(host: Column, path: Column) -> Column:
    """Hash a host and path with SHA-256. The `#` separator is safe because no host contains it."""
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    """Build an `entry` struct for each distinct valid rule, with fields in precedence order."""
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit("/"))
    entry = struct(
        (length(host) + length(path)).alias("length"),
        length(host).alias("host_length"),
        "action",
        concat(host, path).alias("rule"),
        _url_digest(host, path).alias("digest"),
    )
    return (
        rules.filter((host != "") & col("action").isin(ALLOW, BLOCK))
        .select(
            entry.alias("entry"),
            F.size(split(host, r"\.")).alias("n_labels"),
            length(path).alias("path_length"),
        )
        .distinct()
    )


def _expression_digests(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Hash every (`host` suffix, `path` prefix) pair with the given label counts and lengths."""

    def filter_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.filter(lit(sizes).cast("array<int>"), lambda size: size <= max_size)

    def build_suffixes(labels: Column) -> Column:
        sizes = filter_sizes(label_counts, F.size(labels))
        return transform(
            sizes, lambda size: array_join(F.slice(labels, -size, size), ".")
        )

    prefixes = transform(
        filter_sizes(path_lengths, length("path")), lambda size: left("path", size)
    )
    return flatten(
        transform(
            let(split("host", r"\."), build_suffixes),
            lambda suffix: transform(
                prefixes, lambda prefix: _url_digest(suffix, prefix)
            ),
        )
    )
