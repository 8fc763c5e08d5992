"""Slug and URL-encoding expressions for page anchors and query strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that form encoding escapes but that are valid unescaped in a URI component.
_UNRESERVED_MARKS = "!'()~"


def slug(text: Column) -> Column:
    """Lowercase the text and replace each run of Unicode whitespace with one hyphen."""
    return F.regexp_replace(F.lower(text), r"\p{IsWhite_Space}+", "-")


def uri_component(text: Column) -> Column:
    """Percent-encode the text as UTF-8, except for ASCII letters, digits and ``-_.!~*'()``."""
    encoded = F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))
    for char in _UNRESERVED_MARKS:
        encoded = F.replace(encoded, F.lit(f"%{ord(char):02X}"), F.lit(char))
    return encoded
