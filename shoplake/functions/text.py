"""Text columns: category paths and identifiers as labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def main_category(code: Column | str) -> Column:
    """Text before the first '.', or the whole text when it has none.

    ``substring_index`` takes the dot literally (``split`` would read it as a
    regular expression).  NULL stays NULL.
    """
    c = F.col(code) if isinstance(code, str) else code
    return F.substring_index(c, ".", 1)


def id_to_string(ident: Column | str) -> Column:
    """Exact decimal digits of an integer identifier (never through a double)."""
    c = F.col(ident) if isinstance(ident, str) else ident
    return c.cast("long").cast("string")
