"""URL filtering: explicit host and path rules, then an empirical-Bayes reputation for the rest.

Labelled page outcomes are scarce for most hosts. Each host's share of bad
pages is therefore shrunk towards its registered domain's, that towards its
suffix's, and that towards the overall share, through beta-binomial priors
whose strengths are estimated from the outcomes themselves. A page is blocked
when even the lower bound of its host's posterior share of bad pages is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retestlens.sources.lineage import cut_lineage

#: Before a country's two letters, these labels belong to the suffix that names are registered under, as in ``co.uk``.
SECOND_LEVEL = ("ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "ltd", "mil", "ne", "net", "nom", "or", "org", "sch")
TWO_LABELS = rf"(^|[.])({'|'.join(SECOND_LEVEL)})[.][a-z][a-z]$"
ADDRESS = r"^([0-9]+([.][0-9]+){3}|\[.*\])$"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column, before: int) -> Column:
    """The suffix and ``before`` labels before it, without user and port; an address has no parts."""
    name = F.regexp_replace(F.regexp_replace(host, "^.*@", ""), ":[0-9]*$", "")
    parts = F.when(name.rlike(TWO_LABELS), F.substring_index(name, ".", -2 - before)).otherwise(F.substring_index(name, ".", -1 - before))
    return F.when(name.rlike(ADDRESS), name).otherwise(parts)


def host_suffix(host: Column) -> Column:
    return _labels(host, 0)


def registered_domain(host: Column) -> Column:
    """The suffix and one label before it."""
    return _labels(host, 1)


def visible_words(html: Column) -> Column:
    """Words of a page outside of tags, comments, scripts and styles."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    return F.filter(F.split(text, r"[ \t-\r]+"), lambda word: word != "")


def page_outcomes(
    pages: DataFrame, id_col: str = "page_id", html_col: str = "html", min_words: int = 10, max_symbols: float = 0.1, min_different: float = 0.25
) -> DataFrame:
    """The id and ``bad`` (0/1) of each page, judged by its own text.

    A page is bad if it has under ``min_words`` words, if more than
    ``max_symbols`` of them end in a run of signs, or if under ``min_different``
    of them are different ones. Pages without html have no outcome (null).
    """
    read = pages.select(id_col, F.col(html_col).isNotNull().alias("read"), visible_words(F.col(html_col)).alias("words"))
    n = F.size("words")
    signs = F.size(F.filter("words", lambda word: word.rlike(r"([#*$%|<>]|&amp;|&lt;|&gt;){2}$")))
    bad = (n < min_words) | (signs > max_symbols * n) | (F.size(F.array_distinct("words")) < min_different * n)
    return read.select(id_col, F.when(F.col("read"), bad.cast("int")).alias("bad"))


def _shrunk(groups: DataFrame) -> DataFrame:
    """Adds ``mean`` and ``strength`` to groups (n, bad, prior): the posterior under a beta prior around ``prior``.

    The prior's strength comes from the spread of the groups' shares around
    their priors, beyond what chance alone explains (method of moments).
    """
    variance = F.col("prior") * (1 - F.col("prior"))
    spread = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)).alias("s"),
        F.sum(variance).alias("v"),
        F.sum(variance * (F.col("n") - 1)).alias("w"),
    )
    # E[s] = v + rho * w, with rho the correlation of outcomes within a group.
    rho = F.coalesce(F.try_divide(F.col("s") - F.col("v"), F.col("w")), F.lit(0.0))
    strength = spread.select((1 / F.least(F.greatest(rho, F.lit(0.001)), F.lit(0.9)) - 1).alias("m"))
    total = F.col("n") + F.col("m")
    return groups.crossJoin(F.broadcast(strength)).select(
        *[c for c in groups.columns if c not in ("prior",)],
        ((F.col("bad") + F.col("m") * F.col("prior")) / total).alias("mean"),
        total.alias("strength"),
    )


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages for every suffix, registered domain and host in ``outcomes`` (host, bad 0/1).

    Returns level (``suffix``, ``domain``, ``host``), name, mean and strength.
    Outcomes are counted per host before anything else, so a host with most
    pages costs no more than any other. Null outcomes are left out.
    """
    # What the next level builds on is written down once; each level has a row per name at most.
    hosts = cut_lineage(
        outcomes.where(F.col("bad").isNotNull() & F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").cast("double").alias("n"), F.sum("bad").cast("double").alias("bad"))
        .select("host", registered_domain(F.col("host")).alias("domain"), host_suffix(F.col("host")).alias("suffix"), "n", "bad")
    )
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = suffixes.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("prior"))
    s = cut_lineage(_shrunk(suffixes.crossJoin(F.broadcast(overall))))
    d = cut_lineage(_shrunk(domains.join(s.select("suffix", F.col("mean").alias("prior")), "suffix")))
    h = _shrunk(hosts.join(d.select("domain", F.col("mean").alias("prior")), "domain"))
    named = lambda df, level: df.select(F.lit(level).alias("level"), F.col(level).alias("name"), "mean", "strength")
    return named(s, "suffix").unionByName(named(d, "domain")).unionByName(named(h, "host"))


def rule_match(host: Column, path: Column, rules) -> Column:
    """The longest of ``rules`` (verdict, host, path start) that fits the host or a parent of it, as struct(rule, verdict)."""
    fit = None
    for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        here = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        hit = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        fit = F.when(here, hit) if fit is None else fit.when(here, hit)
    return fit if fit is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules=(),
    id_col: str = "page_id",
    url_col: str = "url",
    max_bad: float = 0.5,
    z: float = 1.645,
) -> DataFrame:
    """One row per page: id, host, path, ``rule``, ``verdict`` and ``bad_bound``.

    ``outcomes`` has the id and ``bad`` (0/1) of labelled pages. A fitting rule
    decides; otherwise a page is blocked if the lower bound of its host's
    posterior share of bad pages (mean less ``z`` standard deviations) exceeds
    ``max_bad``. Hosts without outcomes take their domain's posterior, else
    their suffix's; unknown suffixes are allowed. A null url, or one without
    ``://``, has an empty host and path. Repeated pages are judged one by one;
    outcomes with a null or repeated id count once, other columns are ignored.
    """
    judged = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    labelled = outcomes.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max("bad").alias("bad"))
    seen = judged.select(id_col, "host").where("host != ''").join(labelled, id_col)
    reputation = host_reputation(seen)
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + 1))
    bounds = reputation.select("level", "name", (F.col("mean") - z * spread).alias("bound"))
    # Each host that occurs is looked up once, most specific level first; pages then meet one row per host.
    hosts = judged.select("host").distinct()
    keys = F.explode(
        F.array(
            F.struct(F.lit(0).alias("rank"), F.lit("host").alias("level"), F.col("host").alias("name")),
            F.struct(F.lit(1).alias("rank"), F.lit("domain").alias("level"), registered_domain(F.col("host")).alias("name")),
            F.struct(F.lit(2).alias("rank"), F.lit("suffix").alias("level"), host_suffix(F.col("host")).alias("name")),
        )
    )
    known = (
        hosts.select("host", keys.alias("k"))
        .select("host", "k.*")
        .join(bounds, ["level", "name"])
        .groupBy("host")
        .agg(F.min_by("bound", "rank").alias("bad_bound"))
    )
    fit = rule_match(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("bad_bound") > max_bad, F.lit("block")).otherwise(F.lit("allow"))
    return judged.join(known, "host", "left").select(
        id_col, "host", "path", fit["rule"].alias("rule"), F.coalesce(fit["verdict"], own).alias("verdict"), "bad_bound"
    )
