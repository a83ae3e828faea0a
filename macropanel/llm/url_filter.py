"""Allow and block rules for URLs, indexed by their rarest literal token.

Each rule is indexed by one token that every matching URL must contain. Joining the URL tokens to
this inverted index yields a few candidate rules per URL, and only their regexes are evaluated, so
the cost scales with the number of candidates rather than the number of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    length,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    translate,
    when,
)

from macropanel.llm.frames import join_lookup, alias_columns, store
from macropanel.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[A-Za-z0-9]+"
# An alphanumeric run next to a wildcard may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Fallback index key for rules with no whole token. Every URL looks it up.
_WILDCARD_TOKEN = ""
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _parse_host_and_path() -> dict[str, Column]:
    url = coalesce("url", lit(""))
    return {
        "host": _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    }


def _to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return the text, verdict, regex and whole tokens of each distinct rule."""
    host = _lower_ascii(coalesce(nullif("host", lit("")), lit("*")))
    path = coalesce("path", lit(""))
    verdict = col("verdict")
    verdict_error = raise_error(lit(f"A rule's verdict must be {ALLOW} or {BLOCK}"))
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _to_regex(host, "[^/]*"),
        lit(r"(?=/|\z)"),
        _to_regex(path, ".*"),
    )
    prefix_glob = concat(host, lit("/"), path, lit("*"))
    return rules.select(
        concat(host, path).alias("rule"),
        when(verdict.isin(ALLOW, BLOCK), verdict)
        .otherwise(verdict_error)
        .alias("verdict"),
        regex.alias("regex"),
        array_distinct(
            regexp_extract_all(prefix_glob, lit(_WHOLE_TOKEN_PATTERN), 0)
        ).alias("tokens"),
    ).distinct()


def _explode_url_tokens(pages: DataFrame) -> DataFrame:
    """Return one row per distinct token in each URL's host and path, plus the wildcard token."""
    tokens = array_distinct(
        regexp_extract_all(concat("host", "path"), lit(_TOKEN_PATTERN), 0)
    )
    return pages.select(*alias_columns(_parse_host_and_path())).withColumn(
        "token", explode(array_append(tokens, _WILDCARD_TOKEN))
    )


def index_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Index each rule by its ``token`` with the lowest URL count, breaking ties by rule count."""
    rule_tokens = store(
        _compile_rules(rules)
        .select("rule", "verdict", "regex", explode_outer("tokens").alias("token"))
        .fillna({"token": _WILDCARD_TOKEN}),
        "url-rules",
    )
    rule_counts = rule_tokens.groupBy("token").agg(count("*").alias("rules"))
    matched_tokens = lookup_join(
        _explode_url_tokens(pages).select("token"), rule_counts, ["token"], "left_semi"
    )
    url_counts = matched_tokens.groupBy("token").agg(count("*").alias("urls"))
    token_counts = rule_counts.join(url_counts, "token", "left").fillna({"urls": 0})
    return (
        lookup_join(rule_tokens, token_counts, ["token"])
        .groupBy("rule", "verdict", "regex")
        .agg(F.min(struct("urls", "rules", "token"))["token"].alias("token"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, its best matching ``rule`` and the ``verdict``.

    The host follows the first ``://`` and has A-Z lower-cased; the path ends before ``?`` or
    ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. ``*`` matches any characters within the
    host or the path, and a null or empty host or path matches anything. The longest matching rule
    takes precedence, and block rules win ties. If no rule matches, ``rule`` is null and the verdict
    is ``default``.

    Every row of ``pages`` is returned exactly once, even if ids or URLs are duplicated or null.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}, got {default!r}")
    candidates = lookup_join(
        _explode_url_tokens(pages), index_rules(pages, rules), ["token"]
    )
    precedence = struct(length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    best_matches = (
        candidates.filter(regexp_like(concat("host", "path"), col("regex")))
        .groupBy(concat("host", "path").alias("address"))
        .agg(F.max(precedence).alias("strongest"))
        .select("address", "strongest.rule", "strongest.verdict")
    )
    joined = join_lookup(
        pages.withColumns(_parse_host_and_path()),
        {"address": concat("host", "path")},
        best_matches,
    )
    return joined.withColumn("verdict", coalesce("verdict", lit(default)))
