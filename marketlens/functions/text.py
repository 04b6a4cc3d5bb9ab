"""Text cleaning and the two numeric grammars used on raw exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default missing-value tokens of common CSV readers, matched exactly
# (case and surrounding whitespace matter).
DEFAULT_NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Tokens the audit also counts as missing, compared after stripping and lower-casing.
AUDIT_MISSING_TOKENS = ("", "na", "n/a", "null", "none", "nan", "-", "--")

# Whitespace in the Unicode sense: the ASCII controls that count as space,
# the next-line mark, and every space, line and paragraph separator
# (no-break space, en and em spaces, ideographic space and the like).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression class.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"

# A plain ASCII decimal number: sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The looser grammar of the audit's numeric test: digits may be separated by
# underscores, and inf, infinity and nan are numbers in any case.
LOOSE_NUMBER = (
    r"^[+-]?(([0-9](_?[0-9])*)(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?$"
    r"|^[+-]?(?i:inf|infinity|nan)$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove surrounding whitespace including tabs and no-break spaces.

    ``trim`` only removes the ASCII space; ``btrim`` with the full set of
    whitespace characters does the job without a regular expression.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def null_if_token(c: Column | str, tokens=DEFAULT_NULL_TOKENS) -> Column:
    """NULL when the cell equals one of ``tokens`` exactly, else the cell unchanged."""
    col = _col(c)
    return F.when(~col.isin(*tokens) | col.isNull(), col)


def is_blank_token(c: Column | str, tokens=AUDIT_MISSING_TOKENS) -> Column:
    """True when the cell is NULL or, stripped and lower-cased, one of ``tokens``."""
    col = _col(c)
    return col.isNull() | F.lower(strip_unicode(col)).isin(*tokens)


def looks_numeric(c: Column | str) -> Column:
    """True if the text is a number once every ``$``, ``,`` and ``%`` is removed.

    Surrounding whitespace is ignored; blank text is not numeric. Only ASCII
    digits count.
    """
    cleaned = strip_unicode(F.translate(_col(c), "$,%", ""))
    return F.coalesce(cleaned.rlike(LOOSE_NUMBER), F.lit(False))


def plain_number(c: Column | str) -> Column:
    """The cell as a double when it is a plain ASCII number, else NULL.

    Decorations such as ``$`` or thousands separators make a cell unreadable.
    """
    cleaned = strip_unicode(_col(c))
    return F.when(cleaned.rlike(PLAIN_NUMBER), cleaned.try_cast("double"))


def whole_number(c: Column | str) -> Column:
    """The cell as a bigint when it is a plain number with no fractional part.

    ``4.0`` gives 4; ``4.5``, ``--``, other text and numbers beyond the
    bigint range give NULL.
    """
    value = plain_number(c)
    return F.when(value == F.floor(value), value.try_cast("bigint"))
