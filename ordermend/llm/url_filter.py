"""Filtering web addresses by host rules and by a weighted vocabulary.

Where a rule fits an address, the rule decides. Elsewhere an Aho-Corasick automaton finds all
vocabulary terms in one pass over the address: one strict term rejects it, and so do several
different soft terms, each harmless alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that mark an address by themselves: adult content, gambling, fraud, piracy.
STRICT_TERMS = ("casino", "escorts", "hentai", "jackpot", "malware", "phishing", "porn", "porno", "slots", "spam",
                "viagra", "warez", "xxx")
# Words that also occur in ordinary addresses; two different ones together rarely do.
SOFT_TERMS = ("ad", "ads", "adserver", "affiliate", "banner", "banners", "bet", "betting", "bonus", "click", "clicks",
              "crack", "keygen", "loan", "loans", "pills", "poker", "popup", "promo", "seo", "sex", "sponsored",
              "torrent", "torrents", "track", "tracker", "tracking", "win")
SOFT_LIMIT = 2

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for the host of ``place`` and its subdomains, where the path
    starts with that of ``place``. A place is written like ``example.com/en/``."""

    verdict: str
    place: str


@dataclass(frozen=True)
class UrlFilter:
    """Rules by host, and the vocabulary. Tasks get a copy and build the automaton once."""

    rules: tuple[Rule, ...] = ()
    strict: tuple[str, ...] = STRICT_TERMS
    soft: tuple[str, ...] = SOFT_TERMS
    soft_limit: int = SOFT_LIMIT
    _hosts: dict[str, list[tuple[str, Rule]]] = field(init=False, repr=False, compare=False, default_factory=dict)

    def __post_init__(self):
        for rule in self.rules:
            host, slash, path = rule.place.partition("/")
            self._hosts.setdefault(host, []).append((slash + path, rule))

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for strict, terms in ((False, self.soft), (True, self.strict)):
            for term in terms:
                found.add_word(term.lower(), (term.lower(), strict))
        found.make_automaton()
        return found

    def rule_for(self, host: str, path: str) -> Rule | None:
        """The fitting rule with the longest place; of equally long ones, that with the longest host."""
        best, longest = None, max(map(len, self._hosts), default=0)
        start = len(host) + 1
        while start > 0:
            start = host.rfind(".", 0, start - 1) + 1
            if len(host) - start > longest:
                break
            for prefix, rule in self._hosts.get(host[start:], ()):
                if path.startswith(prefix) and (best is None or len(rule.place) >= len(best.place)):
                    best = rule
        return best

    def terms_in(self, url: str) -> tuple[set[str], set[str]]:
        """The different strict and soft terms that stand in ``url`` as whole words."""
        text = unquote(url).lower()
        found: tuple[set[str], set[str]] = set(), set()
        if text and len(self.automaton):
            for end, (term, strict) in self.automaton.iter(text):
                start = end + 1 - len(term)
                if not (start and text[start - 1].isalnum() or text[end + 1:end + 2].isalnum()):
                    found[not strict].add(term)
        return found

    def judge(self, urls: Iterable[str], hosts: Iterable[str], paths: Iterable[str]) -> list[tuple]:
        """For each address its rule's place, the verdict and its numbers of strict and soft terms."""
        out = []
        for url, host, path in zip(urls, hosts, paths):
            rule, (strict, soft) = self.rule_for(host, path), self.terms_in(url)
            rejected = bool(strict) or len(soft) >= self.soft_limit
            out.append((rule and rule.place, rule.verdict if rule else "block" if rejected else "allow", len(strict), len(soft)))
        return out


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = (), id_col: str = "page_id", url_col: str = "url",
                **vocabulary) -> DataFrame:
    """A verdict for every row of ``pages``; nothing is shuffled.

    Returns the id, ``host`` (A-Z in lower case), ``path``, ``rule`` (the place of the rule that
    decided, or NULL), ``verdict`` (allow or block), ``strict_terms`` and ``soft_terms`` (how many
    different ones the address holds). ``vocabulary`` may set ``strict``, ``soft`` and
    ``soft_limit``. NULL addresses count as empty: no host, no path, allowed. Text without
    ``://`` has no host and no path, but its terms count. Repeated rows are judged alike, an empty
    table gives no rows, and other columns of ``pages`` are left out.
    """
    shared = pages.sparkSession.sparkContext.broadcast(UrlFilter(tuple(rules), **vocabulary))

    @F.arrow_udf("rule string, verdict string, strict_terms bigint, soft_terms bigint")
    def judged(url: pa.Array, host: pa.Array, path: pa.Array) -> pa.Array:
        rows = shared.value.judge(url.to_pylist(), host.to_pylist(), path.to_pylist())
        kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["rule", "verdict", "strict_terms", "soft_terms"])

    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = pages.select(F.col(id_col).alias("_id"), url.alias("_url"), lower_ascii(F.regexp_extract(url, ADDRESS, 1)).alias("host"),
                         F.regexp_extract(url, ADDRESS, 2).alias("path"))
    return parts.withColumn("_judged", judged("_url", "host", "path")).select(F.col("_id").alias(id_col), "host", "path", "_judged.*")
