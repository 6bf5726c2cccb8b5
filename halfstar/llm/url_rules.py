"""Allow or block pages by host and path rules. The rules table is not broadcast, so it can be of any size."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.prefix_sweep import match_prefixes
from halfstar.llm.rows import sanitize_text, materialize_and_cleanup, temp_column_name
from halfstar.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``, parsed from the text after the first ``://`` in ``url``.

    The host includes any port or user name. Both columns are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(sanitize_text("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": _lower_ascii(host), "path": path})


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict``, overwriting any such columns.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule (host plus
    path) takes precedence. Ties go to the longer host, then to a blocking rule. If no rule matches, ``rule`` is null
    and the verdict is ``default``. Duplicate rows are preserved, long URLs are not truncated, and empty input produces
    empty output.

    Reversing the host makes a domain a prefix of its subdomains. One range join can then find the matching rule
    domains for each distinct URL, and a second finds the matching paths within each domain.

    :param rules: ``host``, ``path`` and ``verdict``. A null path matches any path; rules with a null host or verdict
        are ignored.
    """
    pages = with_host_and_path(pages)
    url_counts = materialize_and_cleanup(
        pages.groupBy("host", "path").agg(F.count("*").alias("n")), "addresses"
    )
    rules = materialize_and_cleanup(_normalize_rules(rules), "url-rules")

    host_keys = url_counts.select(
        "host", "path", _build_prefix_key(_reverse_host("host"), "/", F.col("path"))
    )
    domain_prefixes = (
        rules.select("domain")
        .distinct()
        .select(_build_prefix_key(F.col("domain")), F.col("domain").alias("value"))
    )
    domain_matches = match_prefixes(host_keys, domain_prefixes).select(
        "host", "path", F.explode("matches").alias("domain")
    )

    # Append the host so that hosts sharing the same path get distinct keys.
    path_keys = domain_matches.select(
        "host",
        "path",
        _build_prefix_key(F.col("domain"), "/", F.col("path"), "?", F.col("host")),
    )
    path_prefixes = rules.select(
        _build_prefix_key(F.col("domain"), "/", F.col("path")), "value"
    )
    path_matches = match_prefixes(
        materialize_and_cleanup(path_keys, "ruled-addresses"), path_prefixes
    ).filter(F.size("matches") > 0)

    best_rule_col = temp_column_name("winner")
    best_rules = materialize_and_cleanup(
        path_matches.groupBy("host", "path").agg(
            F.max(F.element_at("matches", -1)).alias(best_rule_col)
        ),
        "winners",
    )
    joined = lookup(pages, best_rules, ["host", "path"], counts=url_counts)
    output_columns = {
        "rule": F.col(best_rule_col)["rule"],
        "verdict": F.coalesce(F.col(best_rule_col)["verdict"], F.lit(default)),
    }
    return joined.withColumns(output_columns).drop(best_rule_col)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one rule per valid ``domain`` and ``path``, with a ``value`` struct that sorts by ascending precedence."""
    cleaned = rules.dropna(subset=["host", "verdict"]).select(
        _lower_ascii(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    precedence = F.struct(
        F.length(F.concat("host", "path")).alias("length"),
        F.length("host").alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    valid_rules = cleaned.filter(
        ~F.col("host").rlike("[/?#]") & ~F.col("path").rlike("[?#]")
    )
    return valid_rules.groupBy(_reverse_host("host").alias("domain"), "path").agg(
        F.max(precedence).alias("value")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _reverse_host(host_col: str) -> Column:
    return F.concat(F.reverse(host_col), F.lit("."))


def _build_prefix_key(*parts: Column | str) -> Column:
    return F.concat(*map(F.lit, parts)).cast("binary").alias("key")
