"""Block or allow pages by URL rules that also hold for the pages' aliases.

Addresses that redirect to each other, name each other as canonical, or differ only in
scheme, fragment, tracking parameters and the like, lead to one page.  They form the components
of a graph, and a decision on one address holds for all that have no rule of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.tables import keep, read_corpus

ALLOW, BLOCK = "allow", "block"

# Query parameters that only tell where a visitor came from.
TRACKING = r"(utm_[a-z]+|ref|fbclid|gclid)"


@dataclass(frozen=True)
class Rule:
    """Holds for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


# The corpus's standing policy.
RULES = (Rule(ALLOW, "org", "/"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "example.org", "/en/1"),
         Rule(ALLOW, "com", "/fr/"), Rule(BLOCK, "com", "/de/"))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """(rule, verdict) of the longest rule that fits, or NULL; of equally long ones an allowing one."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.verdict == ALLOW)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def plain_address(url: Column) -> Column:
    """One spelling for addresses of the same page; NULL without a host.

    Scheme, fragment, tracking parameters, a leading ``www.`` or ``m.`` and a closing slash are left out.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, rf"(^|&){TRACKING}=[^&]*", ""), "^&", "")
    address = F.concat(host, F.regexp_replace(path_of(url), "/$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))
    return F.when(host != "", address)


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps taken."""
    steps = F.aggregate(
        F.split(path, "/"), F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step))))
    return F.concat(F.array_join(steps, "/"), F.when(path.rlike(r"/\.\.?$"), "/").otherwise(""))


def resolve(target: Column, page: Column) -> Column:
    """The address that a link to ``target`` on ``page`` leads to; NULL if either has no host."""
    origin = F.regexp_extract(page, r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)", 1)
    own_path = F.regexp_extract(page, r"(?s)^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    own_query = F.regexp_extract(page, r"(?s)^[^?#]*(\?[^#]*)", 1)
    path, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(own_path, r"(?s)^/(.*/)?", 1))
    local = (F.when(target.startswith("/"), F.concat(_without_dots(path), rest))
             .when(path != "", F.concat(_without_dots(F.concat(folder, path)), rest))
             .when(target.startswith("?"), F.concat(own_path, target)).otherwise(F.concat(own_path, own_query, target)))
    return (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(~target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") & (origin != ""), F.concat(origin, local)))


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target): addresses that pages redirect to or name as canonical, from their HTML."""
    tags = F.regexp_extract_all("html", F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), F.lit(0))
    tag = F.col("tag")
    canonical = F.when(tag.rlike(r"""(?i)\brel\s*=\s*["']?canonical\b"""),
                       F.regexp_extract(tag, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1))
    redirect = F.when(tag.rlike(r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b"""),
                      F.regexp_extract(tag, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1))
    found = pages.select(F.col("url").alias("source"), F.explode(tags).alias("tag"))
    target = F.regexp_replace(F.coalesce(canonical, redirect), "&amp;", "&")
    return (found.select("source", target.alias("target")).where("target != ''")
            .select("source", resolve(F.col("target"), F.col("source")).alias("target")).where("target is not null"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...] = RULES,
               default: str = ALLOW) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages`` (page_id, url).

    ``links`` (source, target) are redirects and canonical links between addresses, also of pages not in
    ``pages``.  A page with a matching rule gets that rule's verdict.  Any other is allowed if
    a rule allows one of its aliases, else blocked if a rule blocks one, else gets ``default``.  A URL that
    is NULL or has no ``://`` has an empty host and path, no rule and no alias.
    """
    ends = links.select("source", "target")
    edges = ends.select(plain_address(F.col("source")).alias("source"), plain_address(F.col("target")).alias("target"))
    groups = connected_components(edges.where("source != target"), "page-aliases")
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = keep(judged.select("page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("own"),
                                plain_address(F.col("url")).alias("address")), "page-rules")
    urls = ends.select(F.explode(F.array("source", "target")).alias("url"))
    linked = urls.select(plain_address(F.col("url")).alias("address"),
                         matching_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"].alias("verdict"))
    ruled = judged.select("address", F.col("own.verdict").alias("verdict")).union(linked)
    ruled = ruled.where("address is not null and verdict is not null").distinct()
    # Addresses without a link are components of their own.
    grouped = ruled.join(groups, ruled.address == groups.node, "left").select(
        F.coalesce("component", "address").alias("component"), "verdict")
    decided = grouped.groupBy("component").agg(F.min("verdict").alias("shared"))  # allow comes first
    open_pages = judged.where("own is null")
    found = (open_pages.join(groups, open_pages.address == groups.node, "left")
             .withColumn("component", F.coalesce("component", "address")).join(decided, "component", "left"))
    columns = ["page_id", "host", "path", "rule", "verdict"]
    by_rule = judged.where("own is not null").select("page_id", "host", "path", "own.rule", "own.verdict")
    by_alias = found.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
                            F.coalesce("shared", F.lit(default)).alias("verdict"))
    return by_rule.select(columns).union(by_alias.select(columns))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page is allowed or blocked, with the rule that says so, if it has one itself."""
    pages = read_corpus(spark, root, "pages")
    return judge_urls(pages, keep(page_links(pages), "page-links"))
