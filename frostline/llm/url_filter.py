"""Allowing and blocking pages by URL with a token-indexed rule list.

Testing every rule's regular expression on every URL costs rules x URLs. Here
each rule is indexed by one literal token it cannot match without: the one
that is rarest among the URLs at hand. A URL fetches the rules indexed under
its own tokens, and only those run their regular expressions.

Two kinds of rules exist:

* site rules ``(action, host, path)`` fit the host and all its subdomains if
  the URL's path starts with ``path``; the longest fitting rule decides;
* block patterns are looked for anywhere in the lower-cased URL if no site
  rule fits; ``*`` stands for any text and ``^`` for a token's edge.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN = "[a-z0-9]+"
EDGE = "(?!(?<=[a-z0-9])(?=[a-z0-9]))"
MAX_BROADCAST_BYTES = 32 << 20

#: Hosts that sell or advertise rather than inform.
SPAM_PATTERNS = ("^spam-farm^", "^cheap-pills^", "^casino-win^", "^free-bets^",
                 "^ads-track^", "^adult-*.")


def _lower(column):
    return F.translate(column, UPPER, LOWER)


def _rule_rows(site_rules: Sequence[tuple[str, str, str]],
               patterns: Sequence[str]) -> list[tuple]:
    """(rule, action, on_site, regex, tokens) of every rule.

    Only tokens that a matching URL must hold in full are listed: a token at
    the open end of a path prefix or next to a wildcard may be part of a
    longer one. A rule without such a token is listed under the empty token,
    which every URL carries.
    """
    rows = []
    for action, host, path in site_rules:
        host = host.translate(str.maketrans(UPPER, LOWER))
        text = host + path
        closed = re.sub("[A-Za-z0-9]+$", "", path)
        tokens = re.findall(TOKEN, f"{host} {closed.translate(str.maketrans(UPPER, LOWER))}")
        if not path:
            tokens = re.findall(TOKEN, host)
        rows.append((text, action, True, rf"\A(?:[^/]*\.)?{_quote(text)}" + ("" if path else r"(?=/|\z)"),
                     sorted(set(tokens)) or [""]))
    for pattern in patterns:
        pattern = pattern.translate(str.maketrans(UPPER, LOWER))
        regex = "".join({"*": ".*", "^": EDGE}.get(c) or _quote(c) for c in pattern)
        tokens = re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", pattern)
        rows.append((pattern, "block", False, f"(?s){regex}", sorted(set(tokens)) or [""]))
    return rows


def _quote(text: str) -> str:
    """``text`` as a literal of Java's regular expressions."""
    return "".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text)


def filter_urls(pages: DataFrame, site_rules: Sequence[tuple[str, str, str]],
                patterns: Sequence[str] = SPAM_PATTERNS, default: str = "allow") -> DataFrame:
    """Judge the ``url`` of every row of ``pages``.

    Adds host, path, rule (the deciding site rule as host and path, else
    NULL), pattern (the first fitting pattern if no site rule fits, else NULL)
    and verdict (``allow`` or ``block``), replacing columns of these names.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or
    the end, lower-cased in A-Z; the path follows up to ``?``, ``#`` or the
    end. A NULL URL or one without ``://`` has an empty host and path and gets
    the verdict of the patterns, or ``default``. Equally long site rules are
    decided by their text. Repeated rows are judged alike; each distinct URL
    is tested once.
    """
    spark = pages.sparkSession
    rows = _rule_rows(site_rules, patterns)
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = _lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)
    pages = pages.drop("host", "path", "rule", "pattern", "verdict")
    if not rows:
        return (pages.withColumns({"host": host, "path": path})
                .withColumns({"rule": F.lit(None).cast("string"),
                              "pattern": F.lit(None).cast("string"), "verdict": F.lit(default)}))
    rules = spark.createDataFrame(
        rows, "rule string, action string, on_site boolean, regex string, tokens array<string>")
    small = sum(len(r[0]) + len(r[3]) + sum(map(len, r[4])) for r in rows) <= MAX_BROADCAST_BYTES
    hint = F.broadcast if small else (lambda df: df)

    urls = pages.select("url").where("url IS NOT NULL").distinct()
    tokens = urls.select("url", F.explode(F.array_distinct(F.concat(
        F.array(F.lit("")), F.regexp_extract_all(_lower("url"), F.lit(TOKEN), F.lit(0)))))
        .alias("token"))
    needed = rules.select("rule", "on_site", F.explode("tokens").alias("token"))
    counts = (tokens.join(hint(needed.select("token").distinct()), "token")
              .groupBy("token").agg(F.count("*").alias("urls")))
    rarest = (needed.join(counts, "token", "left").groupBy("rule", "on_site")
              .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token")))
    index = rules.drop("tokens").join(rarest, ["rule", "on_site"])

    subject = F.when(F.col("on_site"), F.concat(host, path)).otherwise(_lower("url"))
    length = F.struct(F.length("rule"), F.col("rule"))
    fits = (tokens.join(hint(index), "token").where(F.regexp_like(subject, F.col("regex")))
            .groupBy("url").agg(
                F.max_by(F.when(F.col("on_site"), F.struct("rule", "action")),
                         F.when(F.col("on_site"), length)).alias("_site"),
                F.min(F.when(~F.col("on_site"), F.col("rule"))).alias("_pattern")))
    return (pages.join(fits, "url", "left")
            .select(*[pages[c] for c in pages.columns], host.alias("host"), path.alias("path"),
                    F.col("_site.rule").alias("rule"),
                    F.when(F.col("_site").isNull(), F.col("_pattern")).alias("pattern"),
                    F.coalesce("_site.action", F.when(F.col("_pattern").isNotNull(), F.lit("block")),
                               F.lit(default)).alias("verdict")))
