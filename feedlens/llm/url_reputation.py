"""Filtering pages by the reputation of their host.

Labelled pages give each host a share of poor pages. Small hosts prove little,
so their share is shrunk towards that of their registered domain, which is
itself shrunk towards that of its suffix, and that towards the whole corpus:
each level's beta posterior mean is the next level's beta prior. A host without
labelled pages has the share of the nearest level that has some. A page is
blocked when even the lower posterior bound of its host's share is too high.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.textcols import bind
from feedlens.plans.workspace import write_table

LEVELS = ("suffix", "domain", "host")

# Second labels under which the public registers names, by country.
SECOND_LABELS = {
    "ae": "ac co gov mil net org sch",
    "ar": "com edu gob gov mil net org",
    "at": "ac co or",
    "au": "asn com edu gov id net org",
    "bo": "com edu gob mil net org web",
    "br": "com edu gov ind mil net org",
    "cn": "ac com edu gov mil net org",
    "co": "com edu firm gov mil net nom org web",
    "cr": "ac co ed go or",
    "cy": "ac com gov ltd mil net org",
    "do": "com edu gob gov mil net org web",
    "ec": "com edu gob gov mil net org",
    "eg": "com edu gov mil net org",
    "es": "com edu gob nom org",
    "fr": "com nom",
    "gh": "com edu gov mil org",
    "gr": "com edu gov net org",
    "gt": "com edu gob ind mil net org",
    "hk": "com edu gov net org",
    "hu": "co org",
    "id": "ac co go mil net or sch web",
    "il": "ac co gov net org",
    "in": "ac co com edu firm gen gov ind me mil net nic org res",
    "it": "co edu go gov gr me or pe re",
    "jp": "ac ad co ed go gr lg ne or",
    "ke": "ac co go me ne or",
    "kr": "ac co go mil ne or pe re",
    "lk": "ac com edu gov ltd net org sch web",
    "ma": "ac co gov net org",
    "mt": "com edu net org",
    "mx": "com edu gob net org",
    "my": "com edu gov mil net org",
    "ng": "com edu gov mil net org sch",
    "nz": "ac co gen govt mil net org school",
    "pa": "ac com edu gob net nom org",
    "pe": "com edu gob mil net nom org",
    "ph": "com edu gov mil net org",
    "pk": "com edu gob gov net org web",
    "pl": "com edu gov mil net nom org",
    "pt": "com edu gov net org",
    "py": "com edu gov mil net org",
    "ro": "com firm nom org",
    "rs": "ac co edu gov org",
    "sa": "com edu gov net org sch",
    "sg": "com edu gov net org",
    "sv": "com edu gob org",
    "th": "ac co go net or",
    "tr": "com edu gen gov mil net org web",
    "tw": "com edu gov mil net org",
    "tz": "ac co go me mil ne or",
    "ua": "com edu gov lg net org",
    "ug": "ac co com go ne or org",
    "uk": "ac co gov ltd me net nhs org plc police",
    "uy": "com edu mil net org",
    "ve": "co com edu firm gob gov mil net nom org web",
    "vn": "ac com edu gov net org",
    "za": "ac co edu gov mil net nic nom org school web",
    "zm": "ac co com edu gov mil net org sch",
    "zw": "ac co gov mil org",
}
PUBLIC_SUFFIXES = frozenset(f"{label}.{country}" for country, labels in SECOND_LABELS.items() for label in labels.split())


@dataclass(frozen=True)
class Rule:
    """A fixed verdict for the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffix_length(labels: Column, suffixes: Collection[str]) -> Column:
    """How many of a host's last ``labels`` form its public suffix: the longest rule that fits, else one."""
    def ends_with(length: int, tails: list[str]) -> Column:
        tail = F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(length)), length), ".")
        return tail.isin(tails) if tails else F.lit(False)

    found = F.lit(1)
    for length in sorted({rule.count(".") + 1 for rule in suffixes}):
        rules = sorted(rule for rule in suffixes if rule.count(".") + 1 == length)
        plain = ends_with(length, [rule for rule in rules if rule[0] not in "*!"])
        any_label = (F.size(labels) >= length) & ends_with(length - 1, [rule[2:] for rule in rules if rule[0] == "*"])
        found = F.when(plain | any_label, length).otherwise(found)
    for length in sorted({rule.count(".") + 1 for rule in suffixes if rule[0] == "!"}):
        exempt = ends_with(length, [rule[1:] for rule in suffixes if rule[0] == "!" and rule.count(".") + 1 == length])
        found = F.when(exempt, length - 1).otherwise(found)
    return found


def _levels(host: Column, suffixes: Collection[str]) -> dict[str, Column]:
    """The host, its registered domain and its public suffix; numeric addresses share an empty suffix."""
    name = F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")
    numeric = name.rlike(r"^([0-9]+(\.[0-9]+){3}|\[.*)$")
    labels = F.split(name, r"\.")
    length = _suffix_length(labels, suffixes)

    def last(n: Column) -> Column:
        n = F.least(F.size(labels), n)
        return F.array_join(F.slice(labels, -n, n), ".")

    return {"suffix": F.when(numeric, "").otherwise(last(length)),
            "domain": F.when(numeric, name).otherwise(last(length + 1)), "host": host}


def beta_quantile(share: Column, evidence: Column, chance: float, steps: int = 400) -> Column:
    """The value that a beta distribution stays below with this ``chance``.

    ``share`` is its mean, ``evidence`` the sum of its parameters. The density is
    summed up in steps of equal angle, where the share is the square of the
    sine: there its width depends on the evidence alone.
    """
    centre, width = F.asin(F.sqrt(share)), 10 / (2 * F.sqrt(evidence))
    low, high = F.greatest(centre - width, F.lit(0.0)), F.least(centre + width, F.lit(pi / 2))
    a, b = 2 * share * evidence - 1, 2 * (1 - share) * evidence - 1

    def height(angle: Column) -> Column:
        """The density, relative to that at the mean so that it stays within range."""
        return F.exp(a * F.log(F.sin(angle) / F.sin(centre)) + b * F.log(F.cos(angle) / F.cos(centre)))

    def find(grid: Column) -> Column:
        heights = F.transform(F.sequence(F.lit(0), F.lit(steps - 1)), lambda i: height(grid["low"] + (i + 0.5) * grid["step"]))

        def passed(h: Column) -> Column:
            wanted = F.aggregate(h, F.lit(0.0), lambda total, x: total + x) * chance
            start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("steps"))
            return bind(wanted, lambda w: F.aggregate(h, start, lambda s, x: F.struct(
                (s["total"] + x).alias("total"),
                (s["steps"] + F.greatest(F.least((w - s["total"]) / x, F.lit(1.0)), F.lit(0.0))).alias("steps")))["steps"])

        return F.pow(F.sin(grid["low"] + bind(heights, passed) * grid["step"]), 2)

    return bind(F.struct(low.alias("low"), ((high - low) / steps).alias("step")), find)


def host_reputation(labelled: DataFrame, path: str, doubt: float = 0.05,
                    suffixes: Collection[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """Posterior share of poor pages per host of ``labelled`` (``host``, ``poor`` 0, 1 or null if unknown).

    Returns host, pages (with a known outcome), share and floor, below which the
    true share lies with a chance of ``doubt``. How strongly a level pulls towards its
    parent is estimated from how much more its shares vary than chance would
    make them. A host without known outcomes takes its parent's share; its
    deviation adds how much hosts vary to how uncertain the parent is. Rows with
    a null host are ignored. The counts per host and the levels go to ``path``.

    A registered domain is one label more than the longest of ``suffixes`` that
    the host ends with, or than its last label. The rules of the Public Suffix
    List can be given as they are, with ``*.`` for any label and ``!`` for
    exceptions, in lower case and, for other scripts, in the ``xn--`` form.
    """
    counts = labelled.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("poor").alias("pages"), F.coalesce(F.sum("poor"), F.lit(0)).alias("bad"))
    counts = write_table(counts.select("pages", "bad", *(c.alias(k) for k, c in _levels(F.col("host"), suffixes).items())),
                         f"{path}/counts")
    # One false and one true page keep every share strictly between 0 and 1.
    bad, pages = (F.coalesce(F.sum(c), F.lit(0)) for c in ("bad", "pages"))
    parents = counts.agg(((bad + 1) / (pages + 2)).alias("prior"), (pages + 3).cast("double").alias("prior_evidence"))
    groups = None
    for depth, level in enumerate(LEVELS):
        keys = list(LEVELS[: depth + 1])
        own = counts.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        joined = own.join(parents, keys[:-1]) if depth else own.join(F.broadcast(parents))
        excess = (F.sum((F.col("bad") - F.col("pages") * F.col("prior")) ** 2
                        / (F.col("pages") * F.col("prior") * (1 - F.col("prior")))) - F.count("*"))
        spare = F.sum("pages") - F.count("*")
        spread = joined.where("pages > 0").agg(F.greatest(F.lit(0.001), F.least(F.lit(0.5), F.coalesce(
            excess / F.when(spare > 0, spare), F.lit(0.5)))).alias("spread"))
        groups = joined.join(F.broadcast(spread)).withColumn("strength", 1 / F.col("spread") - 1)
        share = (F.col("bad") + F.col("strength") * F.col("prior")) / (F.col("pages") + F.col("strength"))
        # The variance of a share is share * (1 - share) / evidence.
        evidence = F.col("pages") + F.col("strength") + 1
        inherited = 1 / (1 - (1 - 1 / F.col("prior_evidence")) * (1 - 1 / evidence))
        groups = groups.select(*keys, "pages", share.alias("share"),
                               F.when(F.col("pages") > 0, evidence).otherwise(inherited).alias("evidence"))
        groups = write_table(groups, f"{path}/{level}")  # read again by the next level
        parents = groups.select(*keys, F.col("share").alias("prior"), F.col("evidence").alias("prior_evidence"))
    return groups.select("host", "pages", "share", beta_quantile(F.col("share"), F.col("evidence") - 1, doubt).alias("floor"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[Rule], work_path: str, most_poor: float = 0.5,
               suffixes: Collection[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """Allow or block every row of ``pages`` (``page_id``, ``url``).

    ``labels`` (``page_id``, ``poor``) holds the outcomes of some pages. Returns
    page_id, host, path, rule, verdict and the host's reputation (share, floor),
    which hosts without labelled pages take from their domain, suffix or the
    whole corpus. ``suffixes`` are the public suffixes of more than one label. The
    longest fitting rule wins over the reputation. Work tables go to ``work_path``.

    A null or malformed url has an empty host and path, no reputation, and is allowed. Repeated
    rows are judged alike; a page labelled more than once counts once, as poor
    if any label says so. Other columns are ignored.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    outcomes = labels.groupBy("page_id").agg(F.max("poor").alias("poor"))
    hosts = parsed.where(F.col("host") != "").dropDuplicates(["page_id", "host"]).join(outcomes, "page_id", "left")
    judged = parsed.join(host_reputation(hosts, f"{work_path}/hosts", suffixes=suffixes).drop("pages"), "host", "left")
    longest_first = sorted(rules, key=lambda r: (-len(r.text), r.text))
    host, path = F.col("host"), F.col("path")
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("floor") > most_poor, "block").otherwise("allow")
    for r in reversed(longest_first):
        rule = F.when(r.fits(host, path), r.text).otherwise(rule)
        verdict = F.when(r.fits(host, path), r.verdict).otherwise(verdict)
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "share", "floor")
