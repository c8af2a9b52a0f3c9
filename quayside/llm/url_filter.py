"""Allowlist and blocklist filtering of pages by their URLs and URL aliases.

Redirects and canonical links group URLs into connected components of aliases. A page that matches a
rule gets that rule's verdict. Any other page is blocked if a rule blocks one of its aliases and
none is explicitly allowed.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    isnull,
    left,
    lit,
    lower,
    nvl2,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from quayside.llm.columns import bind
from quayside.operators.graphs import connected_components
from quayside.workspace import materialize, materialize_with_metrics, release

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_IGNORED_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1|\z)"
# Query parameters that only identify the traffic source.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|fbclid|gclid)=[^&]*&?"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, scoped to the ``path`` prefix."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, text: str) -> UrlRule:
        """Read a rule written like ``block:example.com/de/``."""
        verdict, _, location = text.partition(":")
        host, slash, path = location.partition("/")
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(f"{text!r} is not like 'block:example.com/de/'")
        return cls(verdict, host, slash + path)


def create_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Convert a small collection of rules to the DataFrame expected by ``filter_urls``."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def url_host(url: Column) -> Column:
    """Extract the lowercased host (from the first ``://`` to ``/``, ``?`` or ``#``), or ``''``."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``), or ``''`` if there is none."""
    return _extract_url_part(url, 2)


def _normalise_url(url: Column) -> Column:
    """Strip scheme, user info, default port, tracking parameters and fragment; null if no host."""
    host = regexp_replace(url_host(url), r"^.*@|\.?(?::80|:443)?\z", "")
    query = regexp_replace(
        regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAM_PATTERN, ""),
        r"[?&]\z",
        "",
    )
    return when(
        host != "", concat(host, regexp_replace(url_path(url), r"^\z", "/"), query)
    )


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a possibly relative ``reference`` against the ``base`` URL."""
    origin = regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    base_dir = regexp_replace(url_path(base), r"/[^/]*\z", "")
    path = regexp_extract(reference, r"^[^?#]*", 0)
    abs_path = (
        when(path == "", url_path(base))
        .when(path.startswith("/"), path)
        .otherwise(concat(base_dir, lit("/"), path))
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_path = regexp_replace(acc, r"/[^/]*\z", "")
        child_path = concat(acc, lit("/"), segment)
        return (
            when(segment == "..", parent_path)
            .when(segment == ".", acc)
            .otherwise(child_path)
        )

    segments = split(
        substr(regexp_replace(abs_path, r"(/\.\.?)\z", "$1/"), lit(2)), "/"
    )
    query_and_fragment = substr(reference, F.length(path) + 1)
    return (
        when(reference.rlike(r"^[A-Za-z][\w+.-]*:"), reference)
        .when(reference.startswith("//"), concat(lit("https:"), reference))
        .otherwise(
            concat(
                origin, aggregate(segments, lit(""), apply_segment), query_and_fragment
            )
        )
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|[^\s>]*)""", 1)
    return trim(regexp_replace(value, r"""^["']|(?<=&)amp;""", ""))


def _extract_alias_reference(tag: Column) -> Column:
    refresh_url = regexp_extract(
        _extract_attribute(tag, "content"), r"""(?i)url\s*=\s*["']?([^"']*)""", 1
    )
    return when(
        _extract_attribute(tag, "rel").rlike(r"(?i)(?:^|\s)canonical(?:\s|$)"),
        _extract_attribute(tag, "href"),
    ).when(lower(_extract_attribute(tag, "http-equiv")) == "refresh", refresh_url)


def extract_alias_edges(pages: DataFrame) -> DataFrame:
    """Extract ``source`` and ``target`` URLs for canonical links and meta refreshes in ``html``."""
    markup = regexp_replace("html", _IGNORED_MARKUP_PATTERN, "")
    tags = regexp_extract_all(markup, lit(r"(?i)<(?:link|meta)\s[^<>]*>"), 0)
    return (
        pages.where(col("html").rlike("(?i)canonical|refresh"))
        .select(
            "url", explode(transform(tags, _extract_alias_reference)).alias("reference")
        )
        .where("reference != ''")
        .select("url", _resolve_url(col("url"), col("reference")))
        .toDF("source", "target")
    )


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct matched ``url`` with its longest matching ``rule`` and ``verdict``.

    Each path is truncated to the prefix lengths used by its domain's rules, then equi-joined to the
    rules. This avoids a Cartesian product for domains with many pages and many rules.
    """
    rules = (
        rules.where(col("verdict").isin(ALLOW, BLOCK))
        .select("verdict", _ascii_lower(col("host")).alias("domain"), "path")
        .withColumnRenamed("path", "prefix")
        .dropna()
    )
    prefix_lengths, metrics = materialize_with_metrics(
        rules.groupBy("domain").agg(collect_set(F.length("prefix")).alias("lengths")),
        labels=F.max(size(split("domain", r"\."))),
    )
    depths = range(1, (metrics["labels"] or 1) + 1)

    def get_host_suffixes(host: Column) -> Column:
        return array_distinct(array(*(substring_index(host, ".", -n) for n in depths)))

    def get_path_prefixes(path: Column) -> Column:
        valid_lengths = F.filter("lengths", lambda length: length <= F.length(path))
        return transform(valid_lengths, lambda length: left(path, length))

    url = col("url")
    rule = concat("domain", "prefix").alias("rule")
    precedence = struct(F.length(rule), col("verdict") == ALLOW, rule, "verdict")
    matched_urls = materialize(
        urls.select(
            "url", explode(bind(url_host(url), get_host_suffixes)).alias("domain")
        )
        .join(prefix_lengths, "domain")
        .select(
            "url",
            "domain",
            explode(bind(url_path(url), get_path_prefixes)).alias("prefix"),
        )
        .join(rules, ["domain", "prefix"])
        .groupBy("url")
        .agg(F.max(precedence).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )
    release(prefix_lengths)
    return matched_urls


def _find_blocked_addresses(matched_urls: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``address`` whose alias component has a blocked URL and no allowed URL.

    ``alias_rule`` is one of the rules that caused the block.
    """
    normalised_edges = edges.select(
        *(_normalise_url(col(name)).alias(name) for name in ("source", "target"))
    )
    components = materialize(
        connected_components(normalised_edges).toDF("address", "component")
    )
    blocked_components = materialize(
        matched_urls.withColumn("address", _normalise_url(col("url")))
        .join(components, "address", "left")
        .groupBy(coalesce("component", "address").alias("component"))
        .agg(
            bool_and(col("verdict") == BLOCK).alias("blocked"),
            F.min("rule").alias("rule"),
        )
        .where("blocked")
    )
    blocked_addresses = materialize(
        components.join(blocked_components, "component")
        .select("address", "rule")
        .union(blocked_components.select("component", "rule"))
        .toDF("address", "alias_rule")
        .distinct()
    )
    release(components, blocked_components)
    return blocked_addresses


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign a verdict to each row of ``pages``, which has ``page_id``, ``url`` and ``html``.

    ``rules`` is a table of any size with the fields of ``UrlRule``; rows with a null are ignored.
    The longest matching rule takes precedence, and ties resolve to allow. ``redirects`` adds the
    ``source`` and ``target`` URLs of redirects the crawler followed. Aliases need not appear in
    ``pages``.

    Returns each row's ``page_id``, ``url``, ``host``, ``path``, directly matching ``rule`` or null,
    ``verdict``, and the ``alias_rule`` that blocked it if no rule matched directly. A URL that is
    null or has no ``://`` has an empty host and path and is allowed. Null HTML yields no links. Ids
    are passed through, duplicate rows get the same verdict, and other columns are ignored.
    """
    edges = extract_alias_edges(pages)
    if redirects is not None:
        edges = edges.union(redirects.select("source", "target"))
    edges = materialize(edges.dropna())
    urls = pages.select("url").union(edges.selectExpr("explode(array(source, target))"))
    matched_urls = _apply_rules(urls, rules)
    blocked_addresses = _find_blocked_addresses(matched_urls, edges)
    release(edges)

    url = col("url")
    alias_rule = when(isnull("rule"), col("alias_rule"))
    return (
        pages.select("page_id", "url", _normalise_url(url).alias("address"))
        .join(matched_urls, "url", "left")
        .join(blocked_addresses, "address", "left")
        .select(
            "page_id",
            "url",
            url_host(url).alias("host"),
            url_path(url).alias("path"),
            "rule",
            coalesce("verdict", nvl2(alias_rule, lit(BLOCK), lit(ALLOW))).alias(
                "verdict"
            ),
            alias_rule.alias("alias_rule"),
        )
    )
