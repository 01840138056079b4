"""URL filtering with allow and block rules, propagating blocks to aliases of the same page.

Redirects and canonical links form the edges of a graph whose connected components are alias classes. Blocking any
alias blocks its entire class, except for URLs that a rule explicitly allows.
"""

import string
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from blotter.frames import join_skewed
from blotter.llm.components import connected_components, with_component
from blotter.llm.corpus import sanitize_text
from blotter.llm.spreading import broadcast_if_small
from blotter.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only to skip the tags inside them.
_LINK_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta|base)\s[^<>]*>)"
)


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign each page (`page_id`, `url`, `html`) a verdict from `rules` (`host`, `path`, `verdict`) and its aliases.

    A rule matches its host and all subdomains by path prefix. The longest match takes precedence, and ties resolve
    to allow. Aliases come from canonical links, meta refresh tags and the crawler's `redirects` (`url`, `target`),
    and may include uncrawled URLs. URLs that differ only in scheme, userinfo, default port, a trailing dot on the
    host or fragment are also aliases.

    Returns `page_id`, `host`, `path`, `rule` (host and path of the best match, or null), `verdict`, `alias_class` and
    `blocked_through` (the alias that blocked a page with no matching rule). Other unmatched pages are allowed.

    Each input row produces one output row, including duplicates. A URL that is null or lacks `://` has an empty host
    and path and no aliases. Null HTML yields no links. Unresolvable links and rules without a host or a valid verdict
    are skipped. A null rule path matches every path. Extra columns are ignored, and empty inputs are supported.
    """
    tags = F.regexp_extract_all(sanitize_text("html"), F.lit(_LINK_TAG_PATTERN), 1)
    link_tags = F.array_join(
        F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh|^<base")), ""
    )
    targets = F.pandas_udf(_extract_link_targets, ArrayType(StringType()))(
        sanitize_text("url"), link_tags
    )
    parsed_pages = materialize(
        pages.select("page_id", sanitize_text("url"), targets.alias("targets"))
    )

    edges = parsed_pages.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        edges = edges.union(
            redirects.select(sanitize_text("url"), sanitize_text("target"))
        )
    components = connected_components(
        edges.select(_page_key(F.col("url")), _page_key(F.col("target")))
    )

    urls = parsed_pages.select("url").union(
        edges.select(F.explode(F.array("url", "target")))
    )
    matches = _match_rules(
        urls.select(F.explode(_url_variants(F.col("url"))).alias("url")), rules
    )
    verdicts = materialize(
        with_component(
            matches.withColumn("node", _page_key(F.col("url"))), components
        ).drop("node")
    )
    blocked_components = (
        verdicts.where(~F.col("allows"))
        .groupBy("component")
        .agg(F.min("url").alias("blocked_alias"))
    )

    blocked_through = F.when(F.col("rule").isNull(), F.col("blocked_alias"))
    return join_skewed(
        parsed_pages,
        join_skewed(verdicts, blocked_components, "component", "left"),
        "url",
    ).select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.when(F.coalesce("allows", blocked_through.isNull()), ALLOW)
        .otherwise(BLOCK)
        .alias("verdict"),
        F.col("component").alias("alias_class"),
        blocked_through.alias("blocked_through"),
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first `://` and the next `/`, `?` or `#`; empty without `://`."""
    return _lower_ascii(F.regexp_extract(url, _HOST_PATH_QUERY, 1))


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(url, _HOST_PATH_QUERY, 2)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count_labels(host: Column) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _normalize_host(url: Column) -> Column:
    return F.regexp_replace(url_host(url), r"(?s)^.*@|\.?(:80|:443)?\z", "")


def _page_key(url: Column) -> Column:
    """Build a page key from the normalized host, path and query string; null if the URL has no host."""
    path = F.when(url_path(url) == "", "/").otherwise(url_path(url))
    return F.concat(
        F.nullif(_normalize_host(url), F.lit("")),
        path,
        F.regexp_extract(url, _HOST_PATH_QUERY, 3),
    )


def _url_variants(url: Column) -> Column:
    """Return the URL, plus its normalized form if userinfo, a default port or a trailing dot would bypass the rules."""
    normalized_url = F.when(
        _normalize_host(url) != url_host(url),
        F.concat(F.lit("http://"), _page_key(url)),
    )
    return F.array_compact(F.array(url, normalized_url))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct `url` with its best-matching `rule` and that rule's `allows` flag.

    Each URL is looked up once per distinct rule path length for its host, so cost does not scale with the rule count.
    """
    valid_rules = rules.where(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    rule_lookup = broadcast_if_small(
        valid_rules.groupBy(
            _lower_ascii(F.col("host")).alias("domain"),
            sanitize_text("path").alias("prefix"),
        ).agg(F.bool_or(F.col("verdict") == ALLOW).alias("allows"))
    )
    lengths = valid_rules.select(
        _lower_ascii(F.col("host")).alias("domain"),
        F.length(sanitize_text("path")).alias("length"),
    )
    lengths_by_domain = broadcast_if_small(
        lengths.groupBy("domain").agg(F.collect_set("length").alias("lengths"))
    )
    max_labels = lengths.agg(F.max(_count_labels(F.col("domain")))).first()[0] or 1

    host = F.col("host")
    depths = F.sequence(F.lit(1), F.least(_count_labels(host), F.lit(max_labels)))
    domains = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", host, F.lit("."), -depth),
    )
    rule = F.concat("domain", "prefix")
    candidate = F.when(
        F.col("allows").isNotNull(),
        F.struct(F.length(rule), "allows", rule.alias("rule")),
    )
    return (
        urls.withColumns(
            {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
        )
        .withColumn("domain", F.explode(domains))
        .join(lengths_by_domain, "domain", "left")
        .withColumn("length", F.explode_outer("lengths"))
        .withColumn("prefix", F.left("path", "length"))
        .join(rule_lookup, ["domain", "prefix"], "left")
        .groupBy("url")
        .agg(F.max(candidate).alias("winner"))
        .select("url", "winner.rule", "winner.allows")
    )


class _LinkParser(HTMLParser):
    """Collects URLs from a page's base, canonical link and meta refresh tags."""

    def __init__(self):
        super().__init__()
        self.base = ""
        self.references: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: (value or "").strip() for name, value in reversed(attrs)}
        if tag == "base":
            self.base = self.base or attributes.get("href", "")
        elif tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            self.references.append(attributes.get("href", ""))
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            target = attributes.get("content", "").partition(";")[2]
            name, _, value = target.partition("=")
            self.references.append(
                (value if name.strip().lower() == "url" else target).strip(" '\"")
            )


def _extract_link_targets(urls: pd.Series, tags: pd.Series) -> pd.Series:
    return pd.Series(
        [_resolve_links(url, html) if html else [] for url, html in zip(urls, tags)],
        dtype=object,
    )


def _resolve_links(url: str, tags: str) -> list[str]:
    parser = _LinkParser()
    parser.feed(tags)
    targets = []
    for reference in filter(None, parser.references):
        try:
            targets.append(urljoin(urljoin(url, parser.base), reference))
        except ValueError:
            continue
    return targets
