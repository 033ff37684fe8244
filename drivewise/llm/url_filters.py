"""Allow and block decisions for URLs, shared by all addresses of one page.

Built-in DataFrame functions only.  Rules are looked up by host and all its
parent domains.  Pages that redirect to each other or name a common canonical
address form one group, with the addresses they lead to even if these are no
pages of the table: an address without a rule of its own takes over the group's
decision, where an explicit allow outweighs any block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivewise.llm.components import components
from drivewise.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)([^#]*)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def part(url: Column, number: int) -> Column:
    """Host (1, letters A to Z lower-cased), path (2) or query (3); empty without a scheme."""
    found = F.coalesce(F.regexp_extract(url, PARTS, number), F.lit(""))
    return F.translate(found, UPPER, LOWER) if number == 1 else found


def address(url: Column) -> Column:
    """What identifies a page whatever its scheme and fragment; null without a host."""
    return F.when(part(url, 1) != "", F.concat(part(url, 1), part(url, 2), part(url, 3)))


def without_dots(path: Column) -> Column:
    """The path after following its ``.`` and ``..`` steps."""
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    follow = lambda done, x: F.when(x == ".", done).when(x == "..", up(done)).otherwise(F.concat(done, F.array(x)))
    return F.when(path.contains("/."), F.array_join(F.aggregate(steps, F.array().cast("array<string>"), follow), "/")).otherwise(path)


def resolved(target: Column, url: Column) -> Column:
    """The address that a page's link leads to; null if it is none of a page."""
    host, path = F.concat(F.lit("http://"), part(url, 1)), part(url, 2)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, "(?s)^.*/", 0))
    whole = (
        F.when(target.startswith("/"), F.concat(host, target))
        .when(target.startswith("?"), F.concat(host, path, target))
        .when(~target.startswith("#"), F.concat(host, folder, target))
    )
    inside = F.when(part(url, 1) != "", F.concat(part(whole, 1), without_dots(part(whole, 2)), part(whole, 3)))
    return (
        F.when(target.startswith("//"), address(F.concat(F.lit("http:"), target)))
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(target.rlike("^[^:]*://"), address(target)))
        .otherwise(inside)
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Edges (a, b) from each page's address to its canonical one and its redirect's target."""
    targets = []
    for word, pattern in (("canonical", CANONICAL), ("refresh", REFRESH)):
        hinted = F.col("html").contains(word) | F.col("html").contains(word.upper()) | F.col("html").contains(word.capitalize())
        targets.append(F.when(hinted, F.regexp_extract("html", pattern, 1)))
    found = pages.select("url", F.explode(F.array(*targets)).alias("target")).where("target != ''")
    # In HTML, an ampersand within an address is written as an entity.
    target = F.regexp_replace("target", "(?i)&(amp|#38|#x26);", "&")
    return found.select(address(F.col("url")).alias("a"), resolved(target, F.col("url")).alias("b")).where("a is not null and b is not null")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """url, host, path and the longest rule that fits, if any, with its verdict.

    `rules` has rule, like ``example.com/en/``, and verdict.  Of equally long
    rules an allow wins.
    """
    split = rules.select(
        "rule", F.col("verdict").alias("ruled"), F.substring_index("rule", "/", 1).alias("domain"), F.regexp_extract("rule", "/.*", 0).alias("start")
    )
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = urls.select("url", part(F.col("url"), 1).alias("host"), part(F.col("url"), 2).alias("path"))
    order = F.struct(F.length("rule"), F.col("ruled") == "allow", "rule")
    best = (
        parts.where("host != ''")
        .select("url", "path", F.explode(domains).alias("domain"))
        .join(split, "domain")
        .where(F.col("path").startswith(F.col("start")))
        .groupBy("url")
        .agg(F.max_by(F.struct("rule", "ruled"), order).alias("best"))
    )
    return parts.join(best, "url", "left").select("url", "host", "path", "best.rule", "best.ruled")


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule, verdict for every page, and the group's decision as `group_verdict`.

    `pages` has page_id, url and html.  Repeated rows are judged each; a null
    url, or one without ``://``, has an empty host and path, fits no rule and
    gets `default`, as does any address whose group has no decision.
    """
    pages = pages.select("page_id", "url", "html")
    links = stored(page_links(pages), "page-links")
    urls = pages.select("url").where("url is not null").union(links.select(F.concat(F.lit("http://"), "b")))
    matched = stored(match_rules(urls.distinct(), rules), "matched-urls")
    groups = components(links).withColumnRenamed("node", "address")
    ruled = matched.where("ruled is not null").select(address(F.col("url")).alias("address"), "ruled")
    decided = (
        groups.join(ruled, "address")
        .groupBy("component")
        # "allow" sorts before "block", so the smallest verdict gives it precedence.
        .agg(F.min("ruled").alias("group_verdict"))
        .join(groups, "component")
        .select("address", "group_verdict")
    )
    return (
        pages.select("page_id", "url")
        .join(matched, "url", "left")
        .withColumn("address", address(F.col("url")))
        .join(decided, "address", "left")
        .select(
            "page_id",
            F.coalesce("host", F.lit("")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
            "rule",
            F.coalesce("ruled", "group_verdict", F.lit(default)).alias("verdict"),
            "group_verdict",
        )
    )
