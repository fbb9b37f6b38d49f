"""URL filtering with redirect equivalence.

Block lists name hosts and paths, but one page is reachable under many URLs: through redirects,
canonical links, tracking parameters, another scheme or a mobile host. Those pairs are the edges
of a graph; its connected components are the groups of URLs that lead to one page, and a decision
on one URL of a group holds for its aliases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.components import connected_components
from starling.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE_FIELDS = "host string, path string, verdict string"
#: Query parameters that say where a visitor came from and leave the page the same.
TRACKING = "utm_[^=&]*|gclid|fbclid|ref"
_LINK = r"(?i)<link\b[^>]{0,2000}?\brel\s*=\s*[\"']?canonical\b[^>]{0,2000}>"
_REFRESH = r"(?i)<meta\b[^>]{0,2000}?\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]{0,2000}>"


def _after_scheme(url: Column) -> Column:
    return F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def plain_url(url: Column) -> Column:
    """The URL in a common form: https, no user, default port, ``www.`` or ``m.`` host, doubled or
    closing slash, index page, tracking parameter or fragment. Null without a host."""
    host = F.regexp_replace(host_of(url), r"^[^@]*@|:(80|443)$|\.+$|\.+(?=:(80|443)$)", "")
    host = F.regexp_replace(host, r"^(www|m)\.(?=[^.]+\.)", "")
    path = F.regexp_replace(F.regexp_replace(path_of(url), "/+", "/"), r"/(index\.html?)?$", "")
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, f"(^|&)({TRACKING})=[^&]*", ""), "^&", "")
    return F.when(host != "", F.concat(F.lit("https://"), host, path, F.when(query != "", F.concat(F.lit("?"), query))
                                       .otherwise("")))


def _declared(html: Column, url: Column, tag: str, target: str) -> Column:
    """The absolute URL that the first such tag of a page names, or null."""
    found = F.trim(F.regexp_extract(F.regexp_extract(html, tag, 0), target, 1))
    found = F.replace(found, F.lit("&amp;"), F.lit("&"))
    site = F.concat(F.lit("https://"), host_of(url))
    folder = F.concat(site, F.regexp_extract(path_of(url), "^(.*/)?", 0))
    return (F.when(found == "", None).when(found.contains("://"), found)
            .when(found.startswith("//"), F.concat(F.lit("https:"), found))
            .when(found.startswith("/"), F.concat(site, found))
            .when(F.endswith(folder, F.lit("/")), F.concat(folder, found)).otherwise(F.concat(folder, F.lit("/"), found)))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``url, target``: the canonical link and the refresh target that each page's HTML declares."""
    url, html = F.col(f"`{url_col}`"), F.col(f"`{html_col}`")
    targets = F.array(_declared(html, url, _LINK, r"(?i)\bhref\s*=\s*[\"']?([^\"'>\s]*)"),
                      _declared(html, url, _REFRESH, r"(?i)\burl\s*=\s*[\"']?([^\"'>\s]*)"))
    return (pages.filter(host_of(url) != "").select(url.alias("url"), F.explode(targets).alias("target"))
            .filter("target IS NOT NULL"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``id, rule, verdict`` for the rows of ``urls`` (``id, url``) that a rule fits.

    A rule fits its host and all subdomains when the path starts with the rule's; of several the
    longest holds, and of equals ``allow``. Only host suffixes and path beginnings of the sizes that
    rules have are looked up, so the work does not depend on how many rules share a host.
    """
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("at"), F.col("path").alias("under"), "verdict")
    shapes = rules.select((F.length("at") - F.length(F.replace("at", F.lit("."), F.lit(""))) + 1).alias("labels"),
                          F.length("under").alias("chars")).distinct().collect()
    keys = [F.when(F.length("path") >= s.chars, F.struct(F.substring_index("host", ".", -s.labels).alias("at"),
                                                         F.substring("path", 1, s.chars).alias("under")))
            for s in shapes]
    if not keys:
        return urls.select("id", F.lit("").alias("rule"), F.lit("").alias("verdict")).limit(0)
    found = (urls.select("id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
             .select("id", F.explode(F.array_compact(F.array(*keys))).alias("key")).select("id", "key.*")
             .join(rules, ["at", "under"]))
    rule = F.concat("at", "under")
    best = F.max(F.struct(F.length(rule), F.length("at"), F.col("verdict") == "allow", rule.alias("rule"), "verdict"))
    return found.groupBy("id").agg(best.alias("best")).select("id", "best.rule", "best.verdict")


def judge(pages: DataFrame, rules: DataFrame, carry: Sequence[str], redirects: DataFrame | None = None,
          url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``row`` (the ``carry`` columns), ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host, path, verdict`` (``allow`` or ``block``), ``redirects`` (optional, from a
    crawl log) ``url, target``. A page that a rule fits gets that rule's verdict. Any other gets its
    aliases': ``allow`` if a rule allows one of them, else ``block`` if a rule blocks one, else
    ``allow``. Aliases need not be pages of the table. Null URLs and those without ``://`` have an
    empty host and path and no aliases, and are allowed. Repeated pages are judged alike.
    """
    url = F.col(f"`{url_col}`")
    own = pages.select(url.alias("url")).filter(host_of(url) != "").distinct()
    named = page_links(pages, url_col, html_col)
    if redirects is not None:
        named = named.unionByName(redirects.select("url", "target").filter("url IS NOT NULL AND target IS NOT NULL"))
    named = stored(named.distinct(), "url-links")
    urls = own.union(named.select("url")).union(named.select("target")).distinct()
    plain = urls.select("url", plain_url(F.col("url")).alias("target")).filter("target IS NOT NULL")
    links = stored(plain.union(named).select(
        F.md5("url").alias("id"), F.md5("target").alias("alias"), "url", "target"), "url-links")
    nodes = links.select("id", "url").union(links.select("alias", "target")).distinct()
    ruled = stored(match_rules(nodes, rules), "url-rules")
    groups = connected_components(links.select("id", "alias"))
    decided = (groups.join(ruled, F.col("node") == F.col("id")).groupBy("component")
               .agg(F.when(F.bool_or(F.col("verdict") == "allow"), "allow").otherwise("block").alias("inherited")))
    aliases = groups.join(decided, "component").select(F.col("node").alias("id"), "inherited")
    verdicts = ruled.join(aliases, "id", "full").select(
        "id", "rule", F.coalesce("verdict", "inherited").alias("verdict"))
    judged = pages.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.md5(url).alias("id"),
                          F.coalesce(host_of(url), F.lit("")).alias("host"),
                          F.coalesce(path_of(url), F.lit("")).alias("path")).join(verdicts, "id", "left")
    return judged.select("row", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
