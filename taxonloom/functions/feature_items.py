"""Parsing of genome feature attribute strings, such as ``gene_id "g1"; tag "basic";``.

Every ';' terminates an item, even inside quotes. An item is valid only if it has exactly two
tokens, a name and a value. If a name is repeated, its last valid item takes precedence.
"""

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxonloom.functions.structs import named_struct

# Fast path: a well-formed string has only valid items, common characters and single spaces. Nearly
# all strings qualify, so one cheap check lets them skip the general patterns. Characters are listed
# explicitly because Java matches them with a lookup table, whereas it tests ranges one by one.
_WELL_FORMED_ITEM = (
    f'([{ascii_letters}{digits}_]+) [{ascii_letters}{digits}_".:,()/+-]+;'
)
_WELL_FORMED_INFO = rf"\A{_WELL_FORMED_ITEM}(?: {_WELL_FORMED_ITEM})*+\z"

_FIRST_TOKEN = r"(?U)(?:\A|;)\s*+([^\s;]++)"
_VALUE_TOKEN = r"\s++[^\s;]++\s*+(?=;|\z)"
_ITEM_WITH_UNQUOTED_NAME = r'(?:\A|;) ?+([^ ;"]++ [^ ;]++) ?+(?=;|\z)'


def tokenize_items(info: Column) -> Column:
    """Return the unquoted tokens of all valid items in reverse order, for ``get_item_value``.

    Names are prefixed with ';' to distinguish them from values.
    """
    normalized = F.regexp_replace(info, r"(?U)\s+", " ")
    items = F.regexp_extract_all(normalized, F.lit(_ITEM_WITH_UNQUOTED_NAME))
    cleaned = F.when(info.rlike(_WELL_FORMED_INFO), info).otherwise(
        F.array_join(items, "; ")
    )
    prefixed = F.replace(
        F.concat(F.lit("; "), cleaned, F.lit(" ")), F.lit("; "), F.lit(" ;")
    )
    return F.reverse(F.split(F.replace(prefixed, F.lit('"')), " "))


def get_item_value(tokens_col: str, name: str) -> Column:
    """Return the value of the last item called ``name`` from ``tokens_col``, or null if absent."""
    return F.expr(
        f"get({tokens_col}, int(array_position({tokens_col}, ';{name}')) - 2)"
    )


def extract_item_names(info: Column) -> Column:
    """Extract each item's first token into ``counting`` (valid) or ``misshapen`` (malformed)."""

    def extract_names(pattern: str) -> Column:
        return F.regexp_extract_all(info, F.lit(pattern))

    fallback = named_struct(
        counting=extract_names(_FIRST_TOKEN + _VALUE_TOKEN),
        misshapen=extract_names(f"{_FIRST_TOKEN}(?!{_VALUE_TOKEN})"),
    )
    fast_path = named_struct(
        counting=extract_names(_WELL_FORMED_ITEM), misshapen=F.array()
    )
    return F.when(info.rlike(_WELL_FORMED_INFO), fast_path).otherwise(fallback)
