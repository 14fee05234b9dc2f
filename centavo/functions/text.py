"""Text standardisation."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from centavo.functions.columns import ColumnOrName, as_column

# No code point after the Unicode Letterlike Symbols block decomposes into a Latin letter.
_END_OF_LETTERLIKE_SYMBOLS = 0x2150


def upper_strings(rows: DataFrame) -> DataFrame:
    """Upper-case every string column regardless of its name, preserving whitespace and accents."""
    string_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    return rows.withColumns({name: F.upper(as_column(name)) for name in string_columns})


def normalize_letters(text: ColumnOrName) -> Column:
    """Normalise a string to the letters A-Z so that comparisons ignore case, accents, whitespace and punctuation."""
    return F.regexp_replace(_to_unaccented_upper(text), "[^A-Z]+", "")


def normalize_alphanumeric(text: ColumnOrName) -> Column:
    """Like ``normalize_letters``, but keep digits and other scripts, which may be needed to distinguish merchants."""
    return F.regexp_replace(_to_unaccented_upper(text), r"[^\p{L}\p{N}]+", "")


def _to_unaccented_upper(text: ColumnOrName) -> Column:
    accented, unaccented = _build_accent_mapping()
    return F.translate(F.upper(text), accented, unaccented)


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return two aligned strings: the characters whose NFD form starts with A-Z, and their base letters."""
    chars = map(chr, range(0x80, _END_OF_LETTERLIKE_SYMBOLS))
    base_by_char = {char: unicodedata.normalize("NFD", char)[0] for char in chars}
    accent_mapping = {
        char: base
        for char, base in base_by_char.items()
        if base in string.ascii_uppercase
    }
    return "".join(accent_mapping), "".join(accent_mapping.values())
