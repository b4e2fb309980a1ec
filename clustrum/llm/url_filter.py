"""Judge page addresses by host rules and a weighted vocabulary.

Explicit rules for hosts and paths come first.  Addresses without a rule are
read against a vocabulary of strict and soft terms: an Aho-Corasick automaton
finds all terms in one pass over host and path, a term counts only where no
letter or digit touches it, and an address is blocked for one strict term or
for several different soft ones.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One of these is enough to block an address.
STRICT_TERMS = ("casino", "porn", "spam", "viagra", "warez", "xxx")

#: Different terms of this list count together.
SOFT_TERMS = ("ads", "adult", "bet", "bets", "bonus", "cheap", "click", "deals", "free", "loan",
              "pills", "poker", "sex", "track", "win")

#: Number of different soft terms that blocks an address.
SOFT_LIMIT = 2


@dataclass(frozen=True)
class UrlRule:
    """A verdict for ``host`` with all its subdomains, where the path starts with ``path``."""

    action: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return (((host == self.host) | host.endswith("." + self.host))
                & path.startswith(self.path))


#: Rules for whole zones and for language sections of example hosts.
DEFAULT_RULES = (UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"),
                 UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


@lru_cache(8)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for weight, terms in (("soft", soft), ("strict", strict)):
        for term in terms:
            found.add_word(term, (weight, term))
    found.make_automaton()
    return found


def count_terms(address: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Number of different strict and soft terms that stand alone in ``address``."""
    seen = set()
    for end, (weight, term) in _automaton(strict, soft).iter(address):
        start = end - len(term)
        if not (start >= 0 and address[start].isalnum()
                or end + 1 < len(address) and address[end + 1].isalnum()):
            seen.add((weight, term))
    n_strict = sum(weight == "strict" for weight, _ in seen)
    return n_strict, len(seen) - n_strict


def judge_urls(pages: DataFrame, url: str = "url", rules: Sequence[UrlRule] = DEFAULT_RULES,
               strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
               soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Add ``host, path, rule, strict_terms, soft_terms, verdict`` to every row.

    The rule with the longest host, then the longest path, decides; ``rule``
    is null where none fits and the vocabulary decides.  A null address or one
    without ``://`` has an empty host and path and is allowed.  Columns of
    ``pages`` with one of these names are replaced; repeated rows stay.
    """
    strict, soft = tuple(map(str.lower, strict)), tuple(map(str.lower, soft))
    if not strict and not soft:
        raise ValueError("the vocabulary is empty")

    @F.pandas_udf("strict int, soft int")
    def terms(addresses: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_terms(a.lower(), strict, soft) for a in addresses],
                            columns=["strict", "soft"])

    host, path = url_parts(F.col(url))
    out = pages.withColumns({"host": host, "path": path})
    rule, action = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host), len(r.path))):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, action = F.when(fits, r.name).otherwise(rule), F.when(fits, r.action).otherwise(action)
    out = out.withColumns({"rule": rule, "verdict": action,
                           "_terms": terms(F.concat("host", "path"))})
    blocked = (F.col("_terms.strict") > 0) | (F.col("_terms.soft") >= soft_limit)
    return out.withColumns({
        "strict_terms": F.col("_terms.strict"), "soft_terms": F.col("_terms.soft"),
        "verdict": F.coalesce("verdict", F.when(blocked, "block").otherwise("allow"))}).drop("_terms")
