"""Expressions for cleaning short, manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code point offset from the printable ASCII characters to their Unicode full-width forms.
_FULL_WIDTH_OFFSET = 0xFEE0
_PRINTABLE = "".join(map(chr, range(ord("!"), ord("~") + 1)))
_FULL_WIDTH = "".join(
    chr(ord(character) + _FULL_WIDTH_OFFSET) for character in _PRINTABLE
)

# Space, tab, no-break space and ideographic space.
_PADDING = " \t\u00a0\u3000"


def normalize_text(text: Column) -> Column:
    """Trim whitespace, convert full-width characters to ASCII and lowercase the text."""
    return F.lower(F.translate(F.btrim(text, F.lit(_PADDING)), _FULL_WIDTH, _PRINTABLE))
