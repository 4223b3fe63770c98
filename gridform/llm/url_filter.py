"""URL allowlist and blocklist filtering, using only built-in Spark functions and no joins.

A rule key is a host concatenated with a path prefix, e.g. `example.org/es/`. Each URL is expanded into all
candidate keys that could match a rule. A `BloomCascade` over the corpus's candidate keys then provides an
exact membership test, so pages are evaluated without a shuffle and hot hosts cause no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.llm.bloom_cascade import BloomCascade
from gridform.llm.corpus import integer_array, lower_ascii
from gridform.runtime import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, the matching `rule` and the `verdict` for each row of `pages`.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased; the path continues to
    `?` or `#`. Both are empty if the URL is null or has no `://`. Rows are evaluated independently, including
    duplicates and rows with a null id. Other columns are ignored.

    Args:
        rules: Rows of `host`, `path` (null means empty) and `verdict`. A rule matches its host and all subdomains
            by path prefix. The longest rule takes precedence, then the one with the longer host, then block
            over allow. Rules with a missing host or an invalid verdict are ignored.
        default: The verdict when no rule matches, in which case `rule` is null.
    """
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter(
        (F.col("host") != "")
        & ~F.col("host").contains("/")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    rule_keys = checkpoint(
        valid_rules.filter(path.rlike(r"\A(/|\z)")).select(
            F.concat(lower_ascii(F.col("host")), path).alias("key"),
            F.size(F.split("host", r"\.")).alias("n_labels"),
            F.length(path).alias("path_length"),
            "verdict",
        )
    )
    # Safe to collect: the number of shapes is bounded by the max host label count times the max path length.
    shapes = rule_keys.select("n_labels", "path_length").distinct().collect() or [
        (0, 0)
    ]

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", "url", lower_ascii(host).alias("host"), path.alias("path")
    )
    candidates = _candidate_rule_keys(F.col("host"), F.col("path"), shapes)
    keyed_pages = parsed.withColumn("candidates", candidates)

    rule_filter = BloomCascade.build(
        rule_keys, keyed_pages.select(F.explode("candidates.key").alias("key"))
    )
    block_filter = BloomCascade.build(
        rule_keys.filter(F.col("verdict") == BLOCK), rule_keys
    )
    matches = F.filter(
        "candidates", lambda candidate: rule_filter.contains(candidate["key"])
    )
    verdict = (
        F.when(F.isnull("rule"), default)
        .when(block_filter.contains(F.col("rule")), BLOCK)
        .otherwise(ALLOW)
    )
    return keyed_pages.select(
        *parsed.columns, F.array_max(matches)["key"].alias("rule")
    ).withColumn("verdict", verdict)


def _candidate_rule_keys(
    host: Column, path: Column, shapes: list[tuple[int, int]]
) -> Column:
    """Build a candidate per (label count, path length) shape, as structs that sort by precedence and end in `key`."""

    def build_candidate(n_labels: Column, path_length: Column) -> Column:
        suffix = F.call_function(
            "substring_index", host, F.lit("."), -n_labels.cast("int")
        )
        key = F.concat(suffix, F.left(path, path_length.cast("int")))
        return F.struct(
            F.length(key).alias("length"),
            F.length(suffix).alias("host_length"),
            key.alias("key"),
        )

    return F.zip_with(*map(integer_array, zip(*shapes, strict=True)), build_candidate)
