"""Allow and block pages by URL rules on host suffixes and path prefixes.

Each URL is expanded into the host-suffix and path-prefix expressions that a
rule could name, the expressions are joined with the rules on a short hash
prefix, and a full digest confirms each hit.  Of the rules that fit, the
longest decides.  Everything is DataFrame code.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of the digest that rules and expressions are joined on.
PREFIX_DIGITS = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL; both are empty without ``://`` or for a null URL.

    The host ends at the first ``/``, ``?`` or ``#`` and has A-Z lower-cased; the
    path runs from there to the first ``?`` or ``#``.
    """
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """Per row of ``pages``: ``keys``, host, path, rule and verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and all its
    subdomains where the URL's path starts with the rule's path.  The longest
    fitting rule wins; of equally long ones, that with the longer host.  The
    column ``rule`` is the rule's host and path joined, or null where none fits;
    the verdict is then ``default``.

    Null or malformed URLs have an empty host and path and fit no rule.
    Repeated rows are judged alike and all returned; other columns of
    ``pages`` are ignored; an empty table gives an empty result.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select(*keys, host.alias("host"), path.alias("path"))
    rules = rules.select(
        F.concat("host", "path").alias("rule"),
        F.col("verdict"),
        F.length("host").alias("host_length"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
    ).dropDuplicates(["rule"])
    # The shapes that rules have are few however many rules there are: a URL's
    # length bounds them.  Only expressions of such shapes can fit a rule.
    shapes = rules.agg(F.collect_set("labels"), F.collect_set("path_length")).first()
    suffixes = F.filter(F.lit(sorted(shapes[0])), lambda n: n <= F.size(F.split("host", r"\.")))
    lengths = F.filter(F.lit(sorted(shapes[1])), lambda n: n <= F.length("path"))
    expressions = F.flatten(
        F.transform(
            suffixes,
            lambda n: F.transform(lengths, lambda m: F.concat(F.call_function("substring_index", F.col("host"), F.lit("."), -n), F.substring(F.col("path"), F.lit(1), m))),
        )
    )
    digest = lambda c: F.sha2(F.col(c).cast("binary"), 256)
    wanted = urls.select("host", "path").distinct().select("host", "path", F.explode(expressions).alias("expression"))
    wanted = wanted.withColumn("digest", digest("expression")).withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
    known = rules.withColumn("rule_digest", digest("rule")).withColumn("short", F.substring("rule_digest", 1, PREFIX_DIGITS))
    best = (
        wanted.join(known, "short")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict")).alias("best"))
    )
    return urls.join(best, ["host", "path"], "left").select(
        *keys, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
