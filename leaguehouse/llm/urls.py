"""URL filter: site rules first, then a weighted vocabulary.

A rule names a host and a path, such as ``example.net/en/``. It holds for the host, all its
subdomains and every path that starts with the rule's; the longest rule that holds decides
(on a tie, one that blocks). Where no rule holds, an Aho-Corasick automaton finds the
vocabulary's terms in the URL in one pass. A term counts only between characters that are
neither letters nor digits, so ``sex`` is not found in ``essex``. One strict term rejects a
URL, and so do ``soft_limit`` different soft terms.

A URL that is null or has no ``://`` has an empty host and path; no rule holds for it, and its
text is still searched. Repeated rows give repeated results; an empty table an empty result.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms that mark adult, gambling and pirated content on their own, and terms that do so only together.
STRICT = ("porn", "porno", "xxx", "xvideos", "hentai", "camgirls", "escorts", "warez", "keygen")
SOFT = ("adult", "sex", "sexy", "nude", "naked", "cams", "dating", "casino", "poker", "betting", "slots", "crack", "torrent", "pills")
_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass
class UrlFilter:
    """Rules as pairs of rule and verdict (``allow`` or ``block``), and the two vocabularies."""

    rules: dict[str, str] = field(default_factory=dict)
    strict: tuple[str, ...] = STRICT
    soft: tuple[str, ...] = SOFT
    soft_limit: int = 2

    def __post_init__(self):
        import ahocorasick

        self.terms = ahocorasick.Automaton()
        for term in {*self.strict, *self.soft}:
            self.terms.add_word(term, (len(term), term, term in self.strict))
        self.terms.make_automaton()
        self.by_host: dict[str, list[str]] = {}
        for rule in sorted(self.rules, key=lambda r: (-len(r), self.rules[r] != "block")):
            self.by_host.setdefault(rule.partition("/")[0], []).append(rule)

    def __reduce__(self):
        return UrlFilter, (self.rules, self.strict, self.soft, self.soft_limit)

    def rule_for(self, host: str, path: str) -> str | None:
        """The longest rule that holds for a host and path."""
        found, part = [], host
        while True:
            found += [next(([r] for r in self.by_host.get(part, ()) if path.startswith(r[len(part):])), [])]
            if "." not in part:
                break
            part = part.partition(".")[2]
        return min((r for rules in found for r in rules), key=lambda r: (-len(r), self.rules[r] != "block"), default=None)

    def hits(self, url: str) -> tuple[set[str], set[str]]:
        """Strict and soft terms that stand alone in a URL."""
        text, strict, soft = url.translate(_LOWER), set(), set()
        if text:
            for last, (length, term, is_strict) in self.terms.iter(text):
                start = last - length + 1
                if not (start and text[start - 1].isalnum()) and not text[last + 1: last + 2].isalnum():
                    (strict if is_strict else soft).add(term)
        return strict, soft

    def judge(self, url: str | None) -> tuple[str, str, str | None, str, list[str]]:
        """Host, path, rule, verdict and the terms found."""
        parts = _PARTS.search(url or "")
        host, path = (parts[1].translate(_LOWER), parts[2]) if parts else ("", "")
        rule = self.rule_for(host, path) if parts else None
        strict, soft = self.hits(url or "")
        rejected = strict or len(soft) >= self.soft_limit
        return host, path, rule, self.rules[rule] if rule else "block" if rejected else "allow", sorted(strict | soft)


def judged(url: Column, url_filter: UrlFilter) -> Column:
    """A struct column of ``host``, ``path``, ``rule``, ``verdict`` and the ``terms`` found."""

    @F.arrow_udf("struct<host:string,path:string,rule:string,verdict:string,terms:array<string>>")
    def judge(urls: pa.Array) -> pa.Array:
        columns = list(zip(*map(url_filter.judge, urls.to_pylist()))) or [()] * 5
        kinds = [pa.string()] * 4 + [pa.list_(pa.string())]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["host", "path", "rule", "verdict", "terms"])

    return judge(url)
