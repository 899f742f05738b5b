"""Apply URL allow/block rules and propagate blocks to aliases, using only Spark SQL.

A blocked site is often reachable through other URLs. Redirects and canonical links form a graph
whose connected components are the aliases of a single resource. Blocking one URL blocks every URL
in its component that is not explicitly allowed by a rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm import urls
from staylens.llm.grouping import connected_components
from staylens.llm.words import let
from staylens.sources.lookup import Lookup
from staylens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

# Also match comments and scripts so that any tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_REFRESH_TARGET_PATTERN = r"""(?i)^[\d.\s]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1
    )
    return F.replace(
        F.btrim(raw_value, F.lit("\"' \t\r\n")), F.lit("&amp;"), F.lit("&")
    )


def extract_aliases(url: Column, html: Column) -> Column:
    """Extract a page's canonical link and meta refresh targets, resolved against `url`."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|/?$)"
        )
        is_refresh = F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_url = F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        )
        return F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )

    tags = F.array_remove(F.regexp_extract_all(html, F.lit(_HEAD_TAG_PATTERN), 1), "")
    references = F.filter(
        F.transform(tags, extract_target), lambda reference: reference != ""
    )
    return F.transform(references, lambda reference: urls.resolve(url, reference))


def _resource_key(url_column: str) -> Column:
    return F.unhex(F.md5(urls.normalize_url(url_column)))


def _host_depth(host: Column | str) -> Column:
    return F.size(F.split(host, r"\."))


def _match_longest_rules(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `is_allowed` for each distinct matched `url`."""
    valid_rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        urls.ascii_lower("host").alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        (F.col("verdict") == ALLOW).alias("is_allowed"),
    )
    rule_lookup = Lookup(valid_rules.distinct())
    max_depth = rule_lookup.rows.agg(F.max(_host_depth("domain"))).first()[0] or 1

    def get_suffixes(host: Column) -> Column:
        dot = F.lit(".")
        depths = F.sequence(F.lit(1), F.least(_host_depth(host), F.lit(max_depth)))
        return F.transform(
            depths, lambda n: F.call_function("substring_index", host, dot, -n)
        )

    domains = urls_df.select(
        "url", F.explode(let(urls.extract_host("url"), get_suffixes)).alias("domain")
    )
    candidates = rule_lookup.join_to(domains, ["domain"], "inner")
    rule = F.concat("domain", "prefix")
    longest = F.max(F.struct(F.length(rule), "is_allowed", rule.alias("rule"))).alias(
        "longest"
    )
    matches = candidates.filter(urls.path("url").startswith(F.col("prefix")))
    return (
        matches.groupBy("url")
        .agg(longest)
        .select("url", "longest.rule", "longest.is_allowed")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, direct `rule`, `verdict` and `blocked_by`.

    A rule (`RULE_SCHEMA`) matches URLs on its host or any subdomain by path prefix. The longest
    match takes precedence, and allow rules win ties. A page with no matching rule is blocked if
    any alias is blocked, even one that was never fetched. `blocked_by` is the rule that caused the
    block; if aliases match several, the first alphabetically is used. Aliases come from the page
    HTML and from `redirects` (columns `url` and `target`). Cycles and chains of any length are
    supported.

    A null or malformed URL has an empty host and path and is allowed. Null HTML yields no aliases.
    Rules with a missing host or unknown verdict are ignored, and a null rule path matches every
    path. Duplicate rows are preserved.
    """
    aliases = extract_aliases(F.col("url"), F.col("html")).alias("aliases")
    parsed_pages = materialize(pages.select("page_id", "url", aliases))
    links = parsed_pages.select("url", F.explode("aliases").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    edges = links.select(
        _resource_key("url").alias("a"), _resource_key("target").alias("b")
    )
    root_lookup = Lookup(connected_components(materialize(edges)))

    def with_root(df: DataFrame) -> DataFrame:
        joined = root_lookup.join_to(
            df.withColumn("node", _resource_key("url")), ["node"]
        )
        return joined.withColumn("root", F.coalesce("root", "node"))

    all_urls = parsed_pages.select("url").union(
        links.select(F.explode(F.array("url", "target")))
    )
    match_lookup = Lookup(_match_longest_rules(all_urls, rules))
    blocked_urls = with_root(match_lookup.rows.filter(~F.col("is_allowed")))
    block_lookup = Lookup(
        blocked_urls.groupBy("root").agg(F.min("rule").alias("alias_rule"))
    )
    pages_with_rules = block_lookup.join_to(
        with_root(match_lookup.join_to(parsed_pages, ["url"])), ["root"]
    )
    is_allowed = F.coalesce("is_allowed", F.col("alias_rule").isNull())
    return pages_with_rules.select(
        "page_id",
        urls.extract_host("url").alias("host"),
        urls.path("url").alias("path"),
        "rule",
        F.when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
        F.when(~is_allowed, F.coalesce("rule", "alias_rule")).alias("blocked_by"),
    )
