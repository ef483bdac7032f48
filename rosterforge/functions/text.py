"""String expressions for trimming whitespace and normalizing codes and names."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. By default, Spark trims only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The equivalent regex character class.
SPACE = r"\p{IsWhite_Space}"


@cache
def strip(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(column, F.lit(WHITE_SPACE))


@cache
def is_blank(column: str) -> Column:
    """Return true for null, empty or whitespace-only strings. The result is never null."""
    return F.isnull(column) | (F.ltrim(column, F.lit(WHITE_SPACE)) == "")


@cache
def as_code(column: str) -> Column:
    """Trim and lowercase a code or status value for use as a lookup key."""
    return F.lower(strip(column))


@cache
def normalize_name(column: str) -> Column:
    """Apply Unicode case folding and keep only `a-z0-9`: `Strauß` -> `strauss`, `José` -> `jos`.

    Spark has no case folding. Lowercasing and then uppercasing expands ß and ligatures in the same
    way. The only difference is the dotless ı, which case folding does not map to ASCII.
    """
    expanded = F.upper(F.replace(F.lower(column), F.lit("ı")))
    return F.lower(F.regexp_replace(expanded, "[^A-Z0-9]+", ""))


@cache
def comparable_name(column: str) -> Column:
    """Normalize a name. If the result is empty, as for non-Latin names, only trim and lowercase it."""
    return F.coalesce(F.nullif(normalize_name(column), F.lit("")), as_code(column))


def normalize_employer_id(column: str) -> Column:
    """Trim and uppercase an employer group id. Return null if it is blank."""
    return F.when(~is_blank(column), F.upper(strip(column)))
