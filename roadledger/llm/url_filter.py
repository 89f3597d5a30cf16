"""Allow or block pages by URL rules, and propagate blocks to their aliases.

Redirects and canonical links identify two URLs as the same page, so a blocked site cannot bypass
the filter under another URL. Graph nodes are 64-bit hashes of the normalised URLs.
"""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    every,
    explode,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

from roadledger.llm import url_rules
from roadledger.llm.url_rules import ALLOW, BLOCK, Rule, Url
from roadledger.operators.checkpoints import checkpoint
from roadledger.operators.graphs import connected_components
from roadledger.operators.joins import lookup_join

# Comments and scripts are matched only so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|(?:link|meta)\b[^<>]*+>)"
)
_ALIAS_TAG_PATTERN = r"(?is)^<(?:link|meta).*(?:canonical|refresh)"

_NODE_FIELDS = [("node", pa.int64()), ("ruling", pa.string())]
_STRING_FIELDS = [(name, pa.string()) for name in ("host", "path", "rule")]
_URL_INFO_TYPE = pa.struct(
    [*_STRING_FIELDS, *_NODE_FIELDS, ("targets", pa.list_(pa.struct(_NODE_FIELDS)))]
)


def _describe_url(url: Url, rule_index: dict) -> dict:
    rule = url_rules.find_best_rule(url, rule_index)
    return {
        "host": url.host,
        "path": url.path,
        "rule": rule and rule.host + rule.path,
        "ruling": rule and rule.verdict,
        "node": xxh64_intdigest(url.address()) - 2**63 if url.host else None,
    }


def _inspect_url(
    url_col: str,
    links: Column,
    extract_target: Callable[[str], str | None],
    rule_index: Broadcast,
) -> Column:
    """Return a URL's parts, matching rule and node id, plus the ids and verdicts of its targets."""

    def inspect_row(raw_url: str | None, links: list[str] | None) -> dict:
        url = Url.parse(raw_url)
        targets = [
            url_rules.resolve_url(raw_url, extract_target(link))
            for link in links or []
            if url.host
        ]
        target_info = [
            _describe_url(target, rule_index.value) for target in targets if target.host
        ]
        return _describe_url(url, rule_index.value) | {"targets": target_info}

    def inspect_batch(urls: pa.Array, links: pa.Array) -> pa.Array:
        return pa.array(
            list(map(inspect_row, urls.to_pylist(), links.to_pylist())), _URL_INFO_TYPE
        )

    valid_links = transform(links, lambda link: make_valid_utf8(link))
    inspect_udf = arrow_udf(inspect_batch, from_arrow_type(_URL_INFO_TYPE))
    return inspect_udf(make_valid_utf8(url_col), valid_links).alias("found")


def filter_urls(
    pages: DataFrame, rules: Iterable[Rule], redirects: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `decided_by` for each page.

    The longest rule matching a page's own `url` takes precedence. An unmatched page is blocked if
    a rule blocks any of its aliases and no rule allows any; otherwise it is allowed. Aliases are
    the URLs in its connected component, crawled or not. The undirected edges come from canonical
    links and meta refresh tags in `html`, and from the (`url`, `target`) pairs in `redirects`.

    A null or malformed URL has an empty host and path, no rule and no aliases. Null or empty HTML
    has no links, and long HTML is not truncated. Ids are passed through, duplicate rows each get a
    verdict, other columns are ignored, and empty input gives empty output.
    """
    rule_index = pages.sparkSession.sparkContext.broadcast(url_rules.index_rules(rules))
    tags = F.filter(
        regexp_extract_all("html", lit(_TAG_PATTERN), 0),
        lambda t: t.rlike(_ALIAS_TAG_PATTERN),
    )
    page_info = pages.select(
        "page_id", _inspect_url("url", tags, url_rules.declared_target, rule_index)
    )
    crawled = checkpoint(page_info.select("page_id", "found.*")).frame
    sources = crawled.select("node", "ruling", "targets")
    if redirects is not None:
        redirect_info = redirects.select(
            _inspect_url("url", array("target"), lambda link: link, rule_index)
        )
        redirect_info = redirect_info.select(
            "found.node", "found.ruling", "found.targets"
        )
        sources = sources.unionByName(checkpoint(redirect_info).frame)

    edges = sources.select("node", explode("targets.node").alias("target"))
    edges = edges.where(col("node") != col("target")).distinct()
    components = checkpoint(connected_components(edges).drop("size"))

    def with_component(nodes: DataFrame) -> DataFrame:
        joined = lookup_join(nodes, components, ["node"], "left")
        return joined.withColumn("component", coalesce("component", "node"))

    verdicts = (
        sources.drop("targets").unionByName(sources.select(inline("targets"))).dropna()
    )
    blocked = with_component(verdicts).groupBy("component")
    blocked = blocked.agg(every(col("ruling") == BLOCK).alias("tainted")).where(
        "tainted"
    )
    flagged_pages = lookup_join(
        with_component(crawled), checkpoint(blocked), ["component"], "left"
    )

    fallback_verdict = when(col("tainted"), BLOCK).otherwise(ALLOW)
    decided_by = when(isnotnull("rule"), "rule").when(col("tainted"), "alias")
    return flagged_pages.select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("ruling", fallback_verdict).alias("verdict"),
        decided_by.otherwise("default").alias("decided_by"),
    )
