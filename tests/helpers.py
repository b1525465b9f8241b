"""Comparison helpers: run reference SQL in DuckDB over the Parquet tables, compare row multisets."""

from __future__ import annotations

import math
import os
import re
from urllib.parse import quote, urljoin, urlsplit

import duckdb


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    """Sort key that tolerates float noise: floats rounded to 6 places, None first."""

    def k(x):
        if isinstance(x, float):
            return (0, str(round(x, 6)))
        if isinstance(x, tuple):
            return (0, str(tuple(k(y) for y in x)))
        return (x is None, str(x))

    return tuple(k(x) for x in row)


def _close(x, y, tol) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    numbers = (int, float)
    if isinstance(x, numbers) and isinstance(y, numbers) and not isinstance(x, bool) and not isinstance(y, bool):
        return abs(x - y) <= tol * max(1.0, abs(y))
    return x == y


def same_rows(spark_rows, duck_rows, tol: float = 1e-6) -> tuple[bool, str]:
    """Equal as multisets of rows, numbers (also inside arrays) within a relative tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        if not _close(ra, rb, tol):
            return False, f"{ra} != {rb}"
    return True, ""


# characters left as they are in an escaped path (besides ASCII letters and digits)
PATH_SAFE = "-._~%/;:@&=+$,!*'()"


def _escape_path(path: str) -> str:
    escaped = quote(path, safe=PATH_SAFE)
    return re.sub(r"%([0-9a-fA-F]{2})", lambda m: "%" + m.group(1).upper(), escaped)


def url_parts(href: str | None, base: str | None) -> tuple:
    """(scheme, host, eff_host, port, path) of href resolved against base; Nones when not http(s)."""
    none = (None, None, None, None, None)
    if href is None:
        return none
    try:
        if base is not None:
            full = urljoin(base, href)
        else:
            full = href
        parts = urlsplit(full)
        scheme = (parts.scheme or "").lower()
        if scheme not in ("http", "https"):
            return none
        host = parts.hostname
        if not host:
            return none
        host = host.lower()
        try:
            port = parts.port
        except ValueError:
            return none
        if port is None:
            port = 443 if scheme == "https" else 80
        eff = host
        if "." not in host and not host[-1:].isdigit():
            eff = host + ".local"
        path = parts.path or "/"
        return scheme, host, eff, int(port), _escape_path(path)
    except Exception:
        return none
