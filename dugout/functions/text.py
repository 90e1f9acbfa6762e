"""String expressions shared by the jobs (all JVM-side column expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of the Unicode White_Space property: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITE_SPACE = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
OUTER_WHITE_SPACE_RE = f"^[{UNICODE_WHITE_SPACE}]+|[{UNICODE_WHITE_SPACE}]+$"


def strip_unicode(col: Column | str) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col,
                            OUTER_WHITE_SPACE_RE, "")


def clean_team_code(col: Column | str) -> Column:
    """Team code with outer Unicode white space removed, upper-cased."""
    return F.upper(strip_unicode(col))


def normalize_header(col: Column | str) -> Column:
    """Header name lower-cased, trimmed, and each inner space made one ``_``."""
    return F.replace(F.lower(strip_unicode(col)), F.lit(" "), F.lit("_"))
