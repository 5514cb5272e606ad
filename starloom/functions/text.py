"""Text cleaning rules for warehouse attributes.

All functions are NULL-preserving and use only built-in Spark expressions.
``trim`` in Spark removes U+0020 spaces only, which is the trimming rule the
warehouse uses throughout (tabs and other white space are kept).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions._col import as_col

# Entity-id prefixes and the entity type each one names.
ENTITY_PREFIXES = {"c:": "company", "f:": "fund", "p:": "person"}

# Characters deleted from names: anything but a-z, ASCII white space and the hyphen.
NAME_DROP_PATTERN = r"[^a-z \t\n\x0B\f\r-]"


def lower_trim(c) -> Column:
    """Lower-case and trim; an empty result stays ``''``."""
    return F.trim(F.lower(as_col(c)))


def blank_to_null(c) -> Column:
    """Lower-case and trim; an empty result becomes NULL."""
    return F.nullif(lower_trim(c), F.lit(""))


def upper_code(c) -> Column:
    """Upper-case and trim a code such as a country code; ``''`` becomes NULL."""
    return F.nullif(F.trim(F.upper(as_col(c))), F.lit(""))


def has_ascii_letter(c) -> Column:
    """True when the (already lower-cased) value holds a letter a-z."""
    return as_col(c).rlike("[a-z]")


def is_junk_text(c, min_length: int = 3) -> Column:
    """True for text without an ASCII letter or shorter than ``min_length`` after trimming."""
    c = as_col(c)
    return ~has_ascii_letter(F.lower(c)) | (F.length(F.trim(c)) < min_length)


def clean_address(c, min_length: int = 3) -> Column:
    """Clean one address line.

    Lower-cases, removes a leading run of ``#`` and ``.`` (before trimming, so a
    leading space protects it), trims, and returns NULL when no ASCII letter is
    left or fewer than ``min_length`` characters remain.
    """
    s = F.trim(F.regexp_replace(F.lower(as_col(c)), r"^[#.]+", ""))
    return F.when(has_ascii_letter(s) & (F.length(s) >= min_length), s)


def clean_name(c, min_length: int = 3) -> Column:
    """Clean one part of a person's name.

    NULL unless the raw value starts with an ASCII letter; otherwise
    lower-cases, deletes every character other than a-z, white space and
    ``-``, trims, and returns NULL when fewer than ``min_length`` remain.
    """
    raw = as_col(c)
    s = F.trim(F.regexp_replace(F.lower(raw), NAME_DROP_PATTERN, ""))
    return F.when(raw.rlike("^[A-Za-z]") & (F.length(s) >= min_length), s)


def concat_present(sep: str, *parts) -> Column:
    """Join the non-NULL, non-empty parts with ``sep``; NULL when none is left."""
    cleaned = [F.nullif(as_col(p), F.lit("")) for p in parts]
    return F.nullif(F.concat_ws(sep, *cleaned), F.lit(""))


def sentinel_to_null(c, sentinel: str = ".") -> Column:
    """NULL when the raw value equals ``sentinel`` exactly, else lower-case and trim."""
    return lower_trim(F.nullif(as_col(c), F.lit(sentinel)))


def clean_stock_symbol(c) -> Column:
    """Lower-case and trim a ticker; NULL when non-empty without an ASCII letter."""
    s = lower_trim(c)
    return F.when((s != F.lit("")) & ~has_ascii_letter(s), F.lit(None).cast("string")).otherwise(s)


def entity_type(c, prefixes: dict[str, str] | None = None) -> Column:
    """Classify a prefixed entity id (case-sensitive, untrimmed); NULL when no prefix matches."""
    c = as_col(c)
    prefixes = prefixes or {"c:": "company", "f:": "fund"}
    expr = None
    for prefix, label in prefixes.items():
        cond = c.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def entity_class(c) -> Column:
    """Like :func:`entity_type` over all prefixes, with 'null' and 'other' for the rest."""
    c = as_col(c)
    return F.when(c.isNull(), F.lit("null")).otherwise(
        F.coalesce(entity_type(c, ENTITY_PREFIXES), F.lit("other"))
    )


def collapse_spaces(c) -> Column:
    """Lower-case, trim and collapse runs of spaces to one."""
    return F.regexp_replace(lower_trim(c), " {2,}", " ")
