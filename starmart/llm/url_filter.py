"""Judge page addresses by host and path rules, and carry blocks over to the aliases of a blocked page.

Pages that redirect to one another, or that name the same canonical address,
are one page under several addresses. Blocking one of them blocks all, unless
a rule allows one of them outright.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.storage import stored

Rule = tuple[str, str, str]  # verdict, host, path from its first slash on


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path with its first slash, up to the query or fragment; empty for no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct ``rule``, ``verdict`` of the longest rule that fits the host or a parent of it and begins the path."""
    ordered = sorted(rules, key=lambda r: len(r[1]) + len(r[2]), reverse=True)
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, h, p in ordered]
    return F.coalesce(*fits)


def plain_address(url: Column) -> Column:
    """The address to which sites redirect the variants of a page.

    Without scheme, fragment, tracking parameters, ``.html`` and closing slash.
    """
    rest = F.regexp_replace(url, r"#(?s:.*)$", "")
    rest = F.regexp_replace(rest, r"(?<=[?&])(?:utm_\w+|ref|fbclid|gclid)=[^&]*&?", "")
    rest = F.regexp_replace(rest, r"[?&]$", "")
    tail = F.regexp_replace(F.regexp_extract(rest, r"^([^?]*)", 1), r"(?:/|/?index\.html?|\.html?)$", "")
    path = F.regexp_replace(tail, r"^(?s:.*?)://[^/]*", "")
    return F.concat(url_host(rest), path, F.regexp_extract(rest, r"^[^?]*(\?(?s:.*))?$", 1))


def absolute_address(target: Column, page: Column) -> Column:
    """The address that a link of ``page`` names, be it whole or relative; null if it names no page."""
    origin = F.regexp_extract(page, r"^(?s:.*?)://[^/?#]*", 0)
    folder = F.regexp_extract(url_path(page), r"^(?s:.*)/", 0)
    named = F.regexp_extract(target, r"^[^?#]*", 0)
    path = (F.when(named == "", url_path(page)).when(named.startswith("/"), named)
            .otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), named)))
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    plain = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: (
        F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(part == ".", done).otherwise(F.concat(done, F.array(part)))), lambda done: F.array_join(done, "/"))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when((target == "") | (origin == "") | target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
            .when(target.startswith("//"), F.concat(F.regexp_extract(origin, r"^(?s:.*?):", 0), target))
            .otherwise(F.concat(origin, plain, F.regexp_extract(target, r"[?#](?s:.*)$", 0))))


def alias_links(pages: DataFrame) -> DataFrame:
    """``url``, ``target``, ``address``: each page's own address, canonical link and immediate refresh, where it has them.

    The target is the plain form of the address.
    """
    head = [r'(?is)<link\b(?=[^>]*\brel=["\']?canonical)[^>]*\bhref=["\']?([^"\'\s>]+)',
            r'(?is)<meta\b(?=[^>]*http-equiv=["\']?refresh)[^>]*\burl=["\']?([^"\'\s>]+)']
    own = F.when(F.col("url").contains("://"), F.col("url"))
    named = F.array(own, *[absolute_address(F.regexp_extract("html", p, 1), F.col("url")) for p in head])
    return (pages.filter("url IS NOT NULL").select("url", F.explode(F.array_compact(named)).alias("address"))
            .select("url", plain_address(F.col("address")).alias("target"), "address").distinct())


def judge_urls(pages: DataFrame, rules: list[Rule], links: DataFrame | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``.

    A page that a rule fits gets the rule's verdict. Any other is blocked if an
    alias is blocked and none is allowed by a rule, whether or not the alias is
    among the pages; else it is allowed, as is a page without a url. ``links``
    (url, target) replaces the links read from the pages; its targets are
    addresses as ``plain_address`` gives them.
    """
    links = alias_links(pages) if links is None else links.withColumn("address", F.concat(F.lit("http://"), "target"))
    # Nodes are hashes; a page and its target share no hash, so the sides are salted apart.
    edges = stored(links.select("url", "address", F.xxhash64(F.lit("url"), "url").alias("a"),
                                F.xxhash64(F.lit("plain"), "target").alias("b")), "alias-links")
    groups = connected_components(edges)
    judged = (pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
              .withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn("node", F.xxhash64(F.lit("url"), "url"))
              .join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")))
    judged = stored(judged.select("page_id", "url", "host", "path", "own.*", "group"), "judged-urls")
    address = F.col("address")
    targets = (edges.filter("address != url")
               .select(F.col("b").alias("node"), matching_rule(url_host(address), url_path(address), rules).alias("own"))
               .filter("own IS NOT NULL").join(groups, "node", "left")
               .select(F.coalesce("component", "node").alias("group"), "own.verdict"))
    ruled = (judged.filter("rule IS NOT NULL").select("group", "verdict").union(targets).groupBy("group")
             .agg((F.max(F.col("verdict") == "block") & F.min(F.col("verdict") == "block")).alias("blocked")))
    inherited = F.when(F.col("url").isNotNull() & F.col("blocked"), "block").otherwise("allow")
    return (judged.join(ruled, "group", "left")
            .select("page_id", "url", "host", "path", "rule", F.coalesce("verdict", inherited).alias("verdict")))
