"""Block and allow rules for web addresses, carried over to equivalent pages.

Pages often reach the same content under several addresses. Redirects, canonical
links and the usual variants of an address connect them into components; a rule
that fits one address of a component then decides for those that no rule names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.text_columns import ascii_lower
from blotter.session import ensure_checkpoint_dir
from blotter.sources.tables import table_path

#: Host and path of each rule, with its verdict.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; else empty."""
    return ascii_lower(F.regexp_extract(url, _PARTS, 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def plain_address(url: Column) -> Column:
    """The address without what commonly varies between links to one page.

    These go: the scheme, a leading ``www.`` or ``m.``, a port, tracking
    parameters, the fragment, and a ``.html`` or slash at the end of the path.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.(?=.*\.)|:\d*$", "")
    path = F.regexp_replace(url_path(url), r"(?s)(/index)?(\.html?)?/*$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), r"(^|&)(utm_[^=&]*|ref|gclid|fbclid)(=[^&]*)?(?=&|$)", "")
    return F.concat(F.lit("//"), host, path, F.when(query != "", F.concat(F.lit("?"), F.ltrim(query, F.lit("&")))).otherwise(""))


def absolute_address(link: Column, url: Column) -> Column:
    """The address that ``link`` means on the page at ``url``; null for other schemes and places on the page."""
    origin = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    path = F.when(link.startswith("/"), F.regexp_extract(link, r"(?s)^[^?#]*", 0)).otherwise(
        F.concat(F.coalesce(F.nullif(F.regexp_extract(url_path(url), r"(?s)^.*/", 0), F.lit("")), F.lit("/")),
                 F.regexp_extract(link, r"(?s)^[^?#]*", 0)))
    # "." stays in a folder and ".." leaves it; both name a folder at the end of a path.
    steps = F.aggregate(
        F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/"), F.expr("CAST(array() AS array<string>)"),
        lambda above, step: F.when(step == ".", above).when(step == "..", F.slice(above, F.lit(1), F.greatest(F.size(above) - 1, F.lit(1))))
        .otherwise(F.concat(above, F.array(step))))
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
            .when(link.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|#|$)"), F.lit(None))
            .when(link.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^.*?:(?=//)", 0), link))
            .when(link.startswith("?"), F.concat(origin, url_path(url), link))
            .otherwise(F.concat(origin, F.array_join(steps, "/"), F.regexp_extract(link, r"(?s)[?#].*$", 0))))


def link_edges(pages: DataFrame) -> DataFrame:
    """Columns url and same_as: canonical links, refresh redirects, and the plain addresses of all these."""
    href = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
    refresh = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
    links = F.array(F.lit(None), *(F.regexp_extract("html", pattern, 1) for pattern in (href, refresh)))
    links = pages.where(F.col("url").contains("://")).select("url", F.explode(links).alias("link")).where("link IS NULL OR link <> ''")
    targets = links.select("url", F.when(F.col("link").isNull(), F.col("url")).otherwise(
        absolute_address(F.col("link"), F.col("url"))).alias("target")).where("target IS NOT NULL")
    # The target stays a node of its own, as rules may need what its plain address lacks.
    both = F.array(F.struct("url", F.col("target").alias("same_as")),
                   F.struct(F.col("target").alias("url"), plain_address(F.col("target")).alias("same_as")))
    return targets.select(F.inline(both)).where("url <> same_as")


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Columns url, rule and rule_verdict for each distinct url that a rule fits.

    ``rules`` has the columns rule (host and path) and verdict. A rule fits its
    host and all subdomains where the url's path starts with the rule's path.
    The longest rule wins, and of equal rules one that allows.
    """
    slash = F.instr("rule", "/")
    rules = rules.select(
        "rule", F.col("verdict").alias("rule_verdict"),
        F.when(slash > 0, F.expr("left(rule, instr(rule, '/') - 1)")).otherwise(F.col("rule")).alias("domain"),
        F.when(slash > 0, F.expr("substring(rule, instr(rule, '/'))")).otherwise("").alias("rule_path"))
    labels = F.split(url_host(F.col("url")), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    by_domain = urls.select("url").distinct().select(
        "url", url_path(F.col("url")).alias("path"), F.explode(domains).alias("domain"))
    best = F.max(F.struct(F.length("rule").alias("n"), (F.col("rule_verdict") == "allow").alias("allows"), "rule", "rule_verdict"))
    return (by_domain.join(rules, "domain").where(F.expr("startswith(path, rule_path)"))
            .groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.rule_verdict"))


def judge_urls(pages: DataFrame, edges: DataFrame, rules: DataFrame, id_col: str = "page_id") -> DataFrame:
    """The verdict on each row of ``pages``: ``id_col``, host, path, rule, verdict.

    ``edges`` links equivalent addresses (see :func:`link_edges`). A url keeps
    the verdict of its own rule. Otherwise it is allowed if a rule allows any
    equivalent address, blocked if a rule blocks one, and else allowed; that
    address need not be a row of ``pages``. A null
    or malformed url has an empty host and path, fits no rule and is allowed.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    nodes = connected_components(edges)
    nodes = nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())
    addresses = pages.select("url").unionByName(nodes.select(F.col("node").alias("url")))
    fits = fitting_rules(addresses.where(F.col("url").contains("://")), rules).checkpoint()
    named = fits.join(nodes.withColumnRenamed("node", "url"), "url")
    decided = named.groupBy("component").agg(F.min("rule_verdict").alias("shared_verdict"))  # allow sorts first
    shared = nodes.join(decided, "component").select(F.col("node").alias("url"), "shared_verdict")
    return (pages.select(id_col, "url").join(fits, "url", "left").join(shared, "url", "left")
            .select(id_col, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
                    F.coalesce("rule_verdict", "shared_verdict", F.lit("allow")).alias("verdict"),
                    F.coalesce("url", F.lit("")).alias("url")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`judge_urls` of all pages by :data:`RULES`."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    return judge_urls(pages, link_edges(pages), rules)
