"""Link tables: URL parts of page links, third-party links and host block/allow lists.

Links are resolved against their page's address as RFC 3986 says, in column expressions throughout, so every job here
runs without Python workers once the pages are parsed.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageloom.functions.text import let

#: Characters left as they are in an escaped path, besides ASCII letters and digits; % starts an escape.
PATH_SAFE = "-._~%/;:@&=+$,!*'()"
UNSAFE = "[^A-Za-z0-9" + "".join("\\" + c for c in PATH_SAFE) + "]"
#: What an address in brackets looks like: an IPv6 address, or a later version named as such.
BRACKETED = r"(?i)^([0-9a-f.:]*:[0-9a-f.:]*:[0-9a-f.:]*(%.+)?|v[0-9a-f]+\..+)$"


def _lookalikes() -> str:
    """Characters beyond ASCII that become a separator of URLs when normalised; no host may have them."""
    return "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if set("/?#@:") & set(unicodedata.normalize("NFKC", c)))


LOOKALIKES = f"[{_lookalikes()}]"


def _named(**fields: Column) -> Column:
    return F.named_struct(*[x for name, value in fields.items() for x in (F.lit(name), value)])


def _split(url: Column) -> Column:
    """scheme (lower case), netloc and path of an address; empty text where it has none."""
    clean = F.regexp_replace(F.regexp_replace(url, r"^[\x00-\x20]+", ""), r"[\t\r\n]", "")
    parts = r"^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)"
    return let(clean, lambda u: _named(
        scheme=F.lower(F.regexp_extract(u, parts, 1)), netloc=F.regexp_extract(u, parts, 2), path=F.regexp_extract(u, parts, 3)
    ))


def _parameters(path: Column) -> Column:
    """What the last segment of a path has from its first semicolon on."""
    return F.regexp_extract(path, ";[^/]*$", 0)


def _without_dots(segments: Column) -> Column:
    """A path from its segments, '.' left out and '..' taking the segment before it away."""
    kept = F.aggregate(segments, F.slice(segments, 1, 0), lambda path, s: F.when(
        s == "..", F.slice(path, F.lit(1), F.greatest(F.size(path) - 1, F.lit(0)))
    ).when(s == ".", path).otherwise(F.concat(path, F.array(s))))
    ends_open = F.element_at(segments, -1).isin(".", "..")
    return F.array_join(F.when(ends_open, F.concat(kept, F.array(F.lit("")))).otherwise(kept), "/")


def _merged(path: Column, page_path: Column) -> Column:
    """A path that a page at page_path names, relative or from the root."""
    own, base = (F.regexp_replace(p, ";[^/]*$", "") for p in (path, page_path))
    folder = F.regexp_replace(base, "[^/]*$", "")
    below = let(F.concat(F.split(folder, "/"), F.split(own, "/")), lambda s: F.concat(
        F.slice(s, 1, 1), F.array_remove(F.slice(s, F.lit(2), F.size(s) - 2), ""), F.slice(s, -1, 1)
    ))
    merged = F.when(own.startswith("/"), let(F.split(own, "/"), _without_dots)).otherwise(let(below, _without_dots))
    return F.concat(merged, _parameters(path))


def _upper_escapes(path: Column) -> Column:
    pieces = F.transform(F.split(path, "%"), lambda piece, i: F.when(
        (i > 0) & piece.rlike("^[0-9A-Fa-f]{2}"), F.concat(F.upper(F.substring(piece, 1, 2)), F.substring(piece, 3, 1 << 30))
    ).otherwise(piece))
    return F.when(path.contains("%"), F.array_join(pieces, "%")).otherwise(path)


def _escaped(path: Column) -> Column:
    """Percent-encode what a path may not have as it is, and write all escapes in upper case."""
    each = F.transform(F.regexp_extract_all(path, F.lit("(?s)(.)"), 1), lambda c: F.when(
        c.rlike(UNSAFE), F.regexp_replace(F.hex(F.encode(c, "UTF-8")), "(..)", "%$1")
    ).otherwise(c))
    return _upper_escapes(F.when(path.rlike(UNSAFE), F.array_join(each, "")).otherwise(path))


def _parts(scheme: Column, netloc: Column, path: Column) -> Column:
    """The struct of link_parts_column from an address' three parts."""
    place = F.regexp_replace(netloc, "^.*@", "")
    named = r"^(?:\[([^\]]*)\]|([^:]*))[^:]*(?::(.*))?$"
    bracketed = F.regexp_extract(place, named, 1)
    host = F.lower(F.concat(bracketed, F.regexp_extract(place, named, 2)))
    given = F.regexp_extract(place, named, 3)
    right = (
        scheme.isin("http", "https") & (host != "") & given.rlike("^[0-9]*$")
        & (~place.rlike(r"[\[\]]") | bracketed.rlike(BRACKETED)) & ~netloc.rlike(LOOKALIKES)
    )
    port = F.when(given == "", F.when(scheme == "https", 443).otherwise(80)).otherwise(given.try_cast("int"))
    rooted = F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path))
    return let(_named(host=host, port=port, right=right), lambda p: F.when(p["right"] & (p["port"] <= 65535), _named(
        scheme=scheme,
        host=p["host"],
        eff_host=F.when(p["host"].rlike("[.]|[0-9]$"), p["host"]).otherwise(F.concat(p["host"], F.lit(".local"))),
        port=p["port"],
        path=let(rooted, _escaped),
    )))


def link_parts_column(href: Column, base: Column) -> Column:
    """scheme, host, eff_host, port and escaped path of href resolved against base, as a struct.

    Null for what isn't http or https, has no host or no valid port. A null base leaves href as it is.
    """

    def resolved(both: Column) -> Column:
        link, page = both["link"], both["page"]
        inherits = both["based"] & ((link["scheme"] == "") | (link["scheme"] == page["scheme"]))
        scheme = F.when(inherits, page["scheme"]).otherwise(link["scheme"])
        netloc = F.when(inherits & (link["netloc"] == ""), page["netloc"]).otherwise(link["netloc"])
        own = F.when(link["netloc"] != "", link["path"]).when(link["path"] == "", page["path"]).otherwise(
            _merged(link["path"], page["path"])
        )
        # a semicolon without parameters after it is dropped
        path = F.when(inherits, F.regexp_replace(own, "(^|/)([^/;]*);$", "$1$2")).otherwise(link["path"])
        return let(_named(scheme=scheme, netloc=netloc, path=path), lambda u: _parts(u["scheme"], u["netloc"], u["path"]))

    page = F.coalesce(base, F.lit(""))
    return let(_named(link=_split(href), page=_split(page), based=page != ""), resolved)


def page_host(url) -> Column:
    """Lower-case host of a page address, or null."""
    return link_parts_column(F.col(url) if isinstance(url, str) else url, F.lit(None).cast("string"))["host"]


def link_parts(records: DataFrame) -> DataFrame:
    """Each kept link (id, pos, href) with the scheme, host, eff_host, port and escaped path of its
    target, resolved against the page's url. The url rides along the explode, so the records are
    read once."""
    rows = records.select("id", "url", F.posexplode("links").alias("pos", "href"))
    parts = link_parts_column(F.col("href"), F.col("url"))
    return rows.select("id", F.col("pos").cast("int").alias("pos"), "href", parts.alias("p")).select(
        "id", "pos", "href", "p.scheme", "p.host", "p.eff_host", "p.port", "p.path"
    )


def is_host_name(h: Column) -> Column:
    """Non-empty, no leading or trailing dot, and not an IP address (not ending in '.' + digits)."""
    return (
        h.isNotNull() & (F.length(h) > 0) & ~h.startswith(".") & ~h.endswith(".") & ~h.rlike("\\.[0-9]+$")
    )


def reach(p: Column) -> Column:
    """'.' + the part after the first dot when P is a host name and that part has a dot or is 'local'."""
    after = F.regexp_extract(p, "^[^.]*\\.(.*)$", 1)
    has_dot = F.instr(p, ".") > 0
    return F.when(
        is_host_name(p) & has_dot & ((F.instr(after, ".") > 0) | (after == "local")),
        F.concat(F.lit("."), after),
    ).otherwise(p)


def is_first_party(h: Column, p: Column) -> Column:
    r = reach(p)
    suffix = (
        is_host_name(h)
        & r.startswith(".")
        & (F.length(h) > F.length(r))
        & h.endswith(r)
        & is_host_name(F.substring(r, 2, 1 << 30))
    )
    return (h == r) | suffix


def linked_hosts(records: DataFrame, keep: list[str]) -> DataFrame:
    """The keep columns, host, link_host and third_party of every link of pages with a url.

    Pages without links keep one row through an outer explode; there, and for links without a host, link_host is
    null and third_party false.
    """
    pages = records.where(F.col("url").isNotNull()).select(
        *keep, "url", page_host("url").alias("host"), F.explode_outer("links").alias("href")
    )
    linked = pages.select(*keep, "host", link_parts_column(F.col("href"), F.col("url"))["host"].alias("link_host"))
    third = F.coalesce(~is_first_party(F.col("link_host"), F.col("host")), F.lit(True))
    return linked.withColumn("third_party", F.col("link_host").isNotNull() & third)


def third_party_links(records: DataFrame) -> DataFrame:
    """Per page with a url: its host, links with a host, and how many are third party (pages without links: zero)."""
    counts = linked_hosts(records, ["id"]).groupBy("id", "host").agg(
        F.count("link_host").alias("links"), F.count_if("third_party").alias("third_party")
    )
    return counts.select(
        "id", "host", F.col("links").cast("long").alias("links"), F.col("third_party").cast("long").alias("third_party"),
        F.when(F.col("links") > 0, F.col("third_party") / F.col("links")).alias("share"),
    )


def link_hosts_by_site(records: DataFrame) -> DataFrame:
    """(site host, link host) for every link with a host; null site host for pages without a url."""
    rows = records.select("url", F.explode("links").alias("href"))
    return rows.select(
        page_host("url").alias("host"), link_parts_column(F.col("href"), F.col("url"))["host"].alias("link_host")
    ).where(F.col("link_host").isNotNull())


def host_suffixes(h: Column) -> Column:
    """The host itself and every '.'-led suffix of it: x.a.com -> [x.a.com, .a.com, .com]."""
    pieces = F.split(h, "\\.")
    n = F.size(pieces)
    sfx = F.transform(
        F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
        lambda i: F.concat(F.lit("."), F.array_join(F.slice(pieces, i, n), ".")),
    )
    return F.when(n > 1, F.concat(F.array(h), sfx)).otherwise(F.array(h))


def filter_domains(hosts: DataFrame, rules: DataFrame, policy: str) -> DataFrame:
    """blocked / allowed / kept per distinct host under one policy's rules (block wins)."""
    r = (
        rules.where(F.col("policy") == F.lit(policy))
        .select(F.lower(F.trim("action")).alias("action"), F.lower(F.trim("rule")).alias("rule"))
        .distinct()
    )
    n_allow = r.where(F.col("action") == "allow").count()
    hs = hosts.select(F.lower("host").alias("host")).where(F.col("host").isNotNull()).distinct()
    cands = hs.select("host", F.explode(host_suffixes(F.col("host"))).alias("cand"))
    # an exact rule can only equal the host itself; a '.'-led rule only a '.'-led suffix
    hits = cands.join(r, cands["cand"] == r["rule"]).groupBy("host").agg(
        F.max(F.col("action") == "block").alias("_b"), F.max(F.col("action") == "allow").alias("_a")
    )
    out = hs.join(hits, "host", "left")
    blocked = F.coalesce(F.col("_b"), F.lit(False))
    allowed = F.lit(True) if n_allow == 0 else F.coalesce(F.col("_a"), F.lit(False))
    return out.select("host", blocked.alias("blocked"), allowed.alias("allowed"), (allowed & ~blocked).alias("kept"))
