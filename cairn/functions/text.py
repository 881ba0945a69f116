"""Text helpers: joining without NULLs, markup escaping and stripping, word
truncation, byte widths and literal substring tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markup characters and their entities; '&' comes first so entities produced by
# the later replacements are not escaped again.
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]

# A markup tag: from a '<' to the next '>', both included.
TAG = "<[^>]*>"
# Runs of whitespace separating words (Unicode white space).
WORD_GAP = "(?U)\\s+"
# Marker appended to a summary cut short: a space and a horizontal ellipsis.
TRUNCATION_MARK = " …"


def concat_skip_nulls(*cols: Column, sep: str = "") -> Column:
    """Join values as text, skipping NULLs ('SMITH-' when the job is NULL)."""
    return F.concat_ws(sep, *[c.cast("string") for c in cols])


def escape_html(c: Column) -> Column:
    out = c
    for ch, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(ch), F.lit(entity))
    return out


def strip_tags(c: Column) -> Column:
    """Remove every span from a '<' to the next '>'; a '<' with no later '>'
    stays, and entities are not decoded."""
    return F.regexp_replace(c, TAG, "")


def words(c: Column) -> Column:
    return F.filter(F.split(c, WORD_GAP, -1), lambda w: w != F.lit(""))


def truncate_words(c: Column, n: int) -> Column:
    """The first ``n`` words joined by one space, with ' …' when cut short."""
    w = words(c)
    head = F.array_join(F.slice(w, 1, n), " ")
    return F.when(F.size(w) > n, F.concat(head, F.lit(TRUNCATION_MARK))).otherwise(head)


def utf8_bytes(c: Column) -> Column:
    """Length of the value in bytes of UTF-8."""
    return F.octet_length(c)


def contains_literal(c: Column, text: str, mode: str = "contains") -> Column:
    """Case-sensitive literal test; '%', '_' and quotes have no meaning."""
    lit = F.lit(text)
    if mode == "contains":
        return F.contains(c, lit)
    if mode == "startswith":
        return F.startswith(c, lit)
    if mode == "endswith":
        return F.endswith(c, lit)
    raise ValueError(f"mode must be contains, startswith or endswith, got {mode!r}")
