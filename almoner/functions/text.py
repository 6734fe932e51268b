"""Normalisation and matching of manually entered text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data-entry placeholders for missing values.
NULL_MARKERS = ("s/d", "sin dato", "-")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive Unicode whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def matches_name(text: Column | str, name: str) -> Column:
    """Check whether the text equals `name`, ignoring case and surrounding Unicode whitespace."""
    return F.rlike(text, F.lit(rf"(?iU)\A\s*{re.escape(name)}\s*\z"))


def clean_text(text: Column | str, markers: Sequence[str] = ()) -> Column:
    """Normalise whitespace, then map empty strings and `markers` (ignoring ASCII case) to null."""
    normalized = normalize_whitespace(text)
    if markers:
        marker_pattern = "|".join(re.escape(marker) for marker in markers)
        normalized = F.regexp_replace(normalized, rf"(?i)\A(?:{marker_pattern})\z", "")
    return F.nullif(normalized, F.lit(""))


def match_key(text: Column | str) -> Column:
    """Build a match key: normalise whitespace, uppercase and strip accents from vowels only."""
    return F.translate(F.upper(normalize_whitespace(text)), "ÁÉÍÓÚÜ", "AEIOUU")


def document_key(document_no: Column | str) -> Column:
    """Return an identity number's ASCII digits without leading zeros, or null if none remain."""
    return F.nullif(F.regexp_replace(document_no, r"\A[^1-9]+|[^0-9]+", ""), F.lit(""))


def words(text: Column | str) -> Column:
    """Tokenise text into uppercase letter sequences, without precomposed or combining accents."""
    normalized = F.translate(
        F.upper(F.regexp_replace(text, r"\p{M}", "")), "ÁÉÍÓÚÜÑ", "AEIOUUN"
    )
    return F.regexp_extract_all(normalized, F.lit(r"\p{L}+"), 0)
