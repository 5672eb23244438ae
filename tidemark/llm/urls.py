"""Judge urls by host and path rules, and their aliases by redirect equivalence.

Addresses that redirect to each other or name the same canonical address are
one group. A url that no rule fits takes the decision of its group: allowed if
a member is explicitly allowed, else blocked if a member is blocked.
"""

from __future__ import annotations

import html
import re
import string
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
TRACKING = r"(?i)(?<=[?&])(utm_[^=&#]*|ref|fbclid|gclid)=[^&#]*(&|(?=#|$))"
LINK_TAG = r"(?is)<(?:link|meta|base)\b[^>]*>"
HREF = r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
ENTITY = re.compile(r"&(?:#\d+|#[xX][0-9a-fA-F]+|[a-zA-Z][a-zA-Z0-9]*);")
SCHEME = re.compile(r"[a-zA-Z][a-zA-Z0-9+.-]*:")


def host(url: str) -> F.Column:
    """Host of a url, A-Z in lower case; empty without ``://``."""
    found = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: str) -> F.Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def usual_address(url: str) -> F.Column:
    """Where sites commonly redirect a url: https, no www or m host, no tracking, no fragment."""
    address = F.regexp_replace(F.regexp_replace(F.col(url), TRACKING, ""), r"(?s)#.*", "")
    address = F.regexp_replace(address, r"^(?i:https?)://(?:(?i:www|m)\.(?=[^/?]*\.))?", "https://")
    return F.regexp_replace(address, r"[?&/]+$", "")


def resolve(url: str, target: str) -> str | None:
    """The absolute address of a link as written in the page at ``url``; null if it is malformed."""
    target = ENTITY.sub(lambda m: html.unescape(m[0]), target)
    try:
        return target if SCHEME.match(target) else urljoin(url, target)
    except ValueError:
        return None


def resolve_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        urls, bases, targets = (column.to_pylist() for column in batch.columns)
        found = [resolve(resolve(url, base or "") or url, target) for url, base, target in zip(urls, bases, targets, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=["url", "target"])


def declared_links(pages: DataFrame) -> DataFrame:
    """Addresses that a page names as its canonical one or redirects to, made absolute."""
    tags = pages.where("url like '%://%'").select("url", F.regexp_extract_all("html", F.lit(LINK_TAG), F.lit(0)).alias("tags"))
    base = F.get(F.filter("tags", lambda tag: tag.rlike(r"(?i)^<base\b.*\bhref\s*=")), F.lit(0))
    tags = tags.select("url", F.regexp_extract(base, HREF, 1).alias("base"), F.explode("tags").alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"), F.regexp_extract("tag", HREF, 1))
    refresh = F.when(F.col("tag").rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b"), F.regexp_extract("tag", r"(?i)\burl\s*=\s*['\"]?([^\"'\s>]+)", 1))
    links = tags.select("url", "base", F.coalesce(canonical, refresh).alias("target")).where("target != ''")
    return links.mapInArrow(resolve_links, "url string, target string").where("target like '%://%'")


def alias_links(pages: DataFrame) -> DataFrame:
    """Links from urls to their usual addresses, and to those that pages declare."""
    addresses = pages.select("url").where("url like '%://%'")
    if "html" in pages.columns:
        declared = declared_links(pages)
        usual = addresses.union(declared.select("target"))
        return usual.select("url", usual_address("url").alias("target")).union(declared).where("url != target")
    return addresses.select("url", usual_address("url").alias("target")).where("url != target")


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``verdict`` of the longest rule that fits ``host`` and ``path``.

    Rules are found per distinct host, then compared with each path, so a busy
    host costs one lookup. Of equally long rules the first by name wins.
    """
    parts = rules.dropna().select(
        "rule", F.col("verdict"), F.substring_index("rule", "/", 1).alias("domain"), F.expr("substr(rule, instr(rule, '/'))").alias("start")
    )
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    found = urls.select("host").distinct().select("host", F.explode(parents).alias("domain")).join(parts, "domain")
    order = F.struct((-F.length("rule")).alias("size"), "rule", "verdict", "start")
    by_host = found.groupBy("host").agg(F.array_sort(F.collect_set(order)).alias("rules"))
    best = F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"]))
    return urls.join(by_host, "host", "left").withColumn("best", F.get(best, F.lit(0))).select(
        *urls.columns, F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict")
    )


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` has ``rule`` (a domain and the start of a path, such as
    ``example.org/en/``) and ``verdict`` (``allow`` or ``block``); a rule also
    fits subdomains. ``links`` are further redirects (two url columns). A url
    that neither a rule nor its aliases decide is allowed, as are null urls
    and texts that are no url. Repeated pages each get their row.
    """
    aliases = alias_links(pages)
    if links is not None:
        aliases = aliases.union(links)
    groups = components(aliases)
    parts = lambda df, url: df.withColumns({"host": host(url), "path": path(url)})
    known = fitting_rules(parts(groups, "node"), rules).where("verdict is not null")
    decided = known.groupBy("component").agg(F.min("verdict").alias("inherited"))
    inherited = groups.join(decided, "component").select(F.col("node").alias("url"), "inherited")
    judged = fitting_rules(parts(pages.select("page_id", "url"), "url"), rules).join(inherited, "url", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"))
