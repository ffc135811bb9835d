"""Unicode-aware text cleaning for any script."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, initcap, lit, regexp_replace, when

# The characters that have Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_LOWER = r"\p{IsLowercase}"
_UPPER = r"\p{IsUppercase}\p{IsTitlecase}"
_UNCASED = f"[^{_LOWER}{_UPPER}]"
_NORMALIZED_ASCII_PATTERN = r"\A[A-Z][a-z]*+(?:[ .,'-]++[A-Z][a-z]*+)*+\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def title(text: Column) -> Column:
    """Convert to title case: lowercase letters that follow a cased letter and capitalize the rest.

    ``initcap`` only treats spaces as word boundaries and would produce "O'hara", so a space is
    temporarily inserted after every uncased character.
    """
    spaced = regexp_replace(text, f"({_UNCASED})", "$1 ")
    return regexp_replace(initcap(spaced), f"({_UNCASED}) ", "$1")


def normalize_text(text: Column) -> Column:
    """Strip and title-case text, with a fast path for the common case of normalized ASCII."""
    return when(text.rlike(_NORMALIZED_ASCII_PATTERN), text).otherwise(
        title(strip(text))
    )


def is_lower(text: Column) -> Column:
    """Check whether the text has a lowercase letter and no capitals. Returns false for null."""
    return coalesce(~text.rlike(f"[{_UPPER}]") & text.rlike(_LOWER), lit(False))
