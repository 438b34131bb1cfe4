"""URL filtering that follows redirects and canonical links.

A list of rules allows or blocks hosts and paths.  Blocked content often comes
back under another address, so addresses that redirect or declare themselves
canonical to one another are joined into groups, and a decision about one
address holds for all of its group that no rule names.  An explicit allow
anywhere in the group takes precedence over a block.

All of it is DataFrame operations.  Links lead from address to address, so an
address with very many aliases gives one link per alias.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.staging import stored
from feedmerge.operators.graph import connected_components

RULES = "host string, path string, verdict string"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A tag that can declare an address; quoted values may hold ``>``.
_TAG = r"""(?i)<(?:base|link|meta)[\s/](?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+>"""
#: An attribute of a tag with its value; the tag's name passes as one without value.
_ATTRIBUTE = r"""[^\s"'>/=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]++))?+"""
#: Names of the symbols of an address that HTML may spell as character references.
_REFERENCES = {"/": "sol", ":": "colon", "?": "quest", "=": "equals", "#": "num", "%": "percnt", "'": "apos", '"': "quot",
               "&": "amp"}


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """Everything between ``://`` and the path, query or fragment, ASCII letters in lower case."""
    host = F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), r"^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path after the host, without query and fragment."""
    return F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), r"^[^/?#]*([^?#]*)", 1)


def canonical_address(url: Column) -> Column:
    """One spelling for the addresses under which sites serve the same page.

    Drops scheme, fragment, tracking parameters, the ``www.`` and ``m.`` host
    prefixes and the path endings ``/``, ``.html`` and ``/index.html``.  NULL
    if the URL has no host.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(/index)?(\.html?)?/?$", "")
    query = F.regexp_extract(F.regexp_replace(url, r"#[\s\S]*$", ""), r"\?([\s\S]*)$", 1)
    kept = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda part: (part != "") & ~part.rlike(
        r"^(utm_\w+|ref|fbclid|gclid)="))), "&")
    return F.when(url_host(url) != "", F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def _attribute(tag: Column, name: str) -> Column:
    """The value of an HTML tag's attribute, quoted or not; NULL or empty if it has none."""
    parts = F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), F.lit(0))
    own = F.get(F.filter(parts, lambda part: F.lower(F.regexp_extract(part, r"^[^\s=]+", 0)) == name), F.lit(0))
    value = F.regexp_replace(F.regexp_extract(own, r"^[^\s=]+\s*=\s*([\s\S]*)$", 1), r"""^(["'])([\s\S]*)\1$""", "$2")
    for symbol, names in _REFERENCES.items():
        value = F.regexp_replace(value, f"(?i)&(?:{names}|#0*{ord(symbol)}|#x0*{ord(symbol):x});", symbol)
    return F.trim(F.regexp_replace(value, r"\s+", " "))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _without_dots(url: Column) -> Column:
    """``url`` with the ``.`` and ``..`` steps of its path taken."""
    start = F.regexp_extract(url, r"^[^:]*://[^/?#]*", 0)
    path = F.regexp_replace(url_path(url), r"/\.\.?$", "$0/")
    steps = F.aggregate(
        F.split(F.regexp_replace(path, "^/", ""), "/"), F.array().cast("array<string>"),
        lambda taken, step: F.when(step == "..", F.slice(taken, F.lit(1), F.greatest(F.size(taken) - 1, F.lit(0))))
        .when(step == ".", taken).otherwise(F.concat(taken, F.array(step))))
    rest = F.regexp_extract(url, r"[?#][\s\S]*$", 0)
    return F.when(url_path(url).rlike(r"/\.\.?(/|$)"), F.concat(start, F.lit("/"), F.array_join(steps, "/"), rest)).otherwise(url)


def resolved(target: Column, base: Column) -> Column:
    """The full address of a link on the page ``base``; NULL if it leads to no host."""
    def full(target: Column, base: Column) -> Column:
        site = F.regexp_extract(base, r"^[^:/?#]+://[^/?#]*", 0)
        folder = F.regexp_replace(url_path(base), r"[^/]*$", "")
        return F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target) \
            .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"^[^:/?#]+:", 0), target)) \
            .when(target.startswith("/"), F.concat(site, target)) \
            .when(target.startswith("?"), F.concat(site, url_path(base), target)) \
            .when(target.startswith("#"), F.concat(F.regexp_replace(base, r"#[\s\S]*$", ""), target)) \
            .when(target != "", F.concat(site, F.when(folder == "", "/").otherwise(folder), target))

    return _once(_once(target, lambda own: _once(base, lambda page: full(own, page))),
                 lambda url: F.when(url.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), _without_dots(url)))


def declared_links(pages: DataFrame) -> DataFrame:
    """``page_id, url, target``: the canonical links and redirects that a page's HTML declares.

    Relative ones are resolved against the page's ``<base>`` and its ``url``.
    Pages without the column ``url`` give ``page_id, target``.
    """
    url = F.col("url") if "url" in pages.columns else F.lit(None).cast("string")
    tags = pages.select("page_id", url.alias("url"), F.regexp_extract_all("html", F.lit(_TAG), F.lit(0)).alias("tags"))
    base = F.get(F.filter("tags", lambda tag: tag.rlike(r"(?i)^<base[\s/]") & (_attribute(tag, "href") != "")), F.lit(0))
    linking = F.filter("tags", lambda tag: tag.rlike(r"(?i)^<link[\s/][\s\S]*canonical|^<meta[\s/][\s\S]*refresh"))
    # Most pages declare nothing, so attributes are read after the others are gone.
    found = tags.where(F.size(linking) > 0).select("page_id", "url", base.alias("base"), F.explode(linking).alias("tag"))
    tag = F.col("tag")
    wait = r"^[\d.]*+[\s;,]*+(?:(?i:url)\s*=\s*)?+([\s\S]+)$"
    canonical = F.when(_attribute(tag, "rel").rlike(r"(?i)(^| )canonical( |$)"), _attribute(tag, "href"))
    redirect = F.when(F.lower(_attribute(tag, "http-equiv")) == "refresh", F.regexp_replace(
        F.regexp_extract(_attribute(tag, "content"), wait, 1), r"""^(["'])([\s\S]*?)(?:\1[\s\S]*)?$""", "$2"))
    links = found.select("page_id", "url", F.coalesce(resolved(_attribute(F.col("base"), "href"), F.col("url")), "url").alias("base"),
                         F.when(tag.rlike("(?i)^<link"), canonical).otherwise(redirect).alias("link"))
    return links.select(*[name for name in ("page_id", "url") if name in pages.columns],
                        resolved(F.trim("link"), F.col("base")).alias("target")).where("target IS NOT NULL")


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``addresses`` with the ``rule`` and ``verdict`` of the longest rule that fits ``host`` and ``path``.

    A rule fits its host and all subdomains if the path starts with the rule's.
    Every ending of the host is looked up, so a long list of rules costs no more.
    ``id`` must differ from row to row.
    """
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
                         F.col("verdict").alias("rule_verdict"), F.concat("host", "path").alias("rule"))
    tried = addresses.withColumn("ending", F.explode(endings))
    fits = (F.col("ending") == F.col("rule_host")) & F.startswith("path", "rule_path")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(
        F.length("rule").alias("size"), F.length("rule_host").alias("host_size"), "rule", "rule_verdict")))
    kept = [name for name in addresses.columns if name != "id"]
    return tried.join(named, fits, "left").groupBy("id").agg(*[F.first(name).alias(name) for name in kept], best.alias("best")) \
        .select("id", *kept, F.col("best.rule").alias("rule"), F.col("best.rule_verdict").alias("verdict"))


def _place(page_id: str, url: str) -> Column:
    """What links a page to others: its canonical address, or the page itself if its URL has no host."""
    itself = F.when(F.coalesce(F.col(page_id).cast("string"), url).isNotNull(), F.concat_ws(" ", F.lit("#"), page_id, url))
    return F.coalesce(canonical_address(F.col(url)), itself)


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages``, also if ids repeat or are NULL.

    ``links`` (``page_id, url, target``) are redirects and canonical links of
    the page with that id and URL; without the column ``url`` they hold for all
    pages with the id.  Pages are also linked by the canonical spelling of
    their addresses.  ``verdict`` is that of the page's rule; without one,
    ``allow`` if a rule allows any address of its group, else ``block`` if a
    rule blocks one, else ``allow``.  A page without URL and links belongs to
    no group.
    """
    if "url" not in links.columns:
        links = links.join(pages.select("page_id", "url"), "page_id")
    links = stored(links.select(_place("page_id", "url").alias("place"), "target",
                                canonical_address(F.col("target")).alias("address")).where("address IS NOT NULL").distinct(), "links")
    # Rows are told apart by a number of their own, which stays the same once it is written.
    rows = stored(pages.select(F.monotonically_increasing_id().alias("id"), "page_id", "url"), "pages")
    own = stored(match_rules(rows.select("id", "page_id", _place("page_id", "url").alias("place"), url_host(F.col("url")).alias("host"),
                                         url_path(F.col("url")).alias("path")), rules), "page-rules")
    groups = connected_components(links.where("place != address"), "place", "address").withColumnRenamed("node", "place")
    # An address that only links name can be ruled on as well.
    named = links.select(F.col("target").alias("id"), F.col("address").alias("place"), url_host(F.col("target")).alias("host"),
                         url_path(F.col("target")).alias("path")).distinct()
    decided = own.select("place", "verdict").unionByName(match_rules(named, rules).select("place", "verdict")) \
        .where("place IS NOT NULL AND verdict IS NOT NULL").groupBy("place").agg(F.min("verdict").alias("verdict"))
    group = F.coalesce("component", "place")
    shared = decided.join(groups, "place", "left").groupBy(group.alias("group")).agg(
        F.min("verdict").alias("group_verdict"))  # "allow" sorts before "block"
    return own.join(groups, "place", "left").withColumn("group", group).join(shared, "group", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "group_verdict", F.lit("allow")).alias("verdict"))
