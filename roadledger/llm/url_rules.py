"""Parse URLs, match them against rules, and extract canonical and meta refresh targets."""

import re
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import urljoin

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = re.compile(r"://([^/?#]*)([^?#]*)\??([^#]*)")
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = re.compile(r"(utm_\w+|gclid|fbclid)(=|$)")
_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))"""
)
_META_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str


class Url(NamedTuple):
    """URL components after the first `://`. All are empty if the URL is null or has no `://`."""

    host: str = ""
    path: str = ""
    query: str = ""

    @classmethod
    def parse(cls, url: str | None) -> "Url":
        parts = _URL_PARTS_PATTERN.search(url or "")
        return cls(_ascii_lower(parts[1]), parts[2], parts[3]) if parts else cls()

    def address(self) -> str:
        """Return the normalised URL: no scheme, default port, fragment or tracking parameters."""
        params = [
            param
            for param in self.query.split("&")
            if param and not _TRACKING_PARAM_PATTERN.match(param)
        ]
        host = self.host.removesuffix(":80").removesuffix(":443")
        return f"{host}{self.path or '/'}?{'&'.join(params)}"


def _ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def _iter_domain_suffixes(host: str) -> Iterator[str]:
    """Yield the domain suffixes of `host`, from the top-level domain to the full host."""
    dot_index = len(host)
    while dot_index >= 0:
        dot_index = host.rfind(".", 0, dot_index)
        yield host[dot_index + 1 :]


def index_rules(rules: Iterable[Rule]) -> dict[str, list[tuple[str, str]]]:
    """Index (path, verdict) pairs by host for `find_best_rule`.

    Parent domains are indexed too, so a lookup can stop at the first unknown suffix, no matter
    how many labels the host has.
    """
    rule_index = {}
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(
                f"a rule must allow or block a host: {verdict} {host}{path}"
            )
        for domain in _iter_domain_suffixes(_ascii_lower(host)):
            rule_index.setdefault(domain, [])
        rule_index[_ascii_lower(host)].append((path, verdict))
    return rule_index


def find_best_rule(
    url: Url, rule_index: dict[str, list[tuple[str, str]]]
) -> Rule | None:
    """Return the longest matching rule, if any, preferring allow rules on ties."""
    matching_rules = [
        Rule(verdict, domain, path)
        for domain in takewhile(
            lambda domain: domain in rule_index, _iter_domain_suffixes(url.host)
        )
        for path, verdict in rule_index[domain]
        if url.path.startswith(path)
    ]
    return min(
        matching_rules,
        key=lambda rule: (-len(rule.host + rule.path), rule),
        default=None,
    )


def declared_target(tag: str) -> str | None:
    """Return the target of a canonical `<link>` or `<meta>` refresh tag, or None for other tags."""
    attrs = {
        name.lower(): unescape("".join(value))
        for name, *value in _ATTRIBUTE_PATTERN.findall(tag)
    }
    if tag[1:5].lower() == "link":
        return (
            attrs.get("href")
            if "canonical" in attrs.get("rel", "").lower().split()
            else None
        )
    refresh = _META_REFRESH_PATTERN.match(attrs.get("content", ""))
    return (
        refresh[1]
        if refresh and attrs.get("http-equiv", "").lower() == "refresh"
        else None
    )


def resolve_url(base: str, target: str | None) -> Url:
    """Resolve `target` against `base`, returning an empty `Url` if it is missing or malformed."""
    try:
        return Url.parse(urljoin(base, target.strip()) if target else None)
    except ValueError:
        return Url()
