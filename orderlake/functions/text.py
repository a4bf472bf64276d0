"""Column functions for text cleaning, money and quantity parsing.

All of these are native Spark expressions, so they stay inside whole-stage
code generation.  Patterns use Java regular expressions; where a rule speaks of
Unicode white space or digits the pattern spells the classes out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it (str.isspace): ASCII controls
# TAB..CR and FS..US, space, NEL, no-break space and the Unicode space separators.
WS_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

# Contact patterns read from body text ((?U) makes \d match every decimal digit).
PHONE_PATTERN = "(?U)\\(?\\d{3}\\)?[" + WS_CLASS + "-]\\d{3}[" + WS_CLASS + "-]\\d{4}"
EMAIL_PATTERN = "[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}"
ORDER_NUMBER_PATTERN = "(?U)#(\\d+)"
# The link pattern that names an order page: '/orders/' and a lower-case UUID.
ORDER_UUID_PATTERN = "/orders/([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})"

# A page money text once '$' and ',' are gone: sign, digits with at most one
# '.', at least one digit, optional exponent.
MONEY_SYNTAX = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"
INTEGER_SYNTAX = "^[+-]?[0-9]+\\z"
# Export amounts: sign, digits, optional fraction; no exponent.
AMOUNT_SYNTAX = "^[+-]?[0-9]+(\\.[0-9]+)?\\z"

MONEY_LIMIT = 100_000_000  # DECIMAL(10,2) holds magnitudes below 10^8

DEC = "decimal(10,2)"
# Wide enough for any value that matters (the limit is 10^8) while staying in
# Spark's 64-bit decimal fast path; larger values fail the cast and count as overflow.
FAST_DEC = "decimal(18,3)"


def strip_ws(c: Column) -> Column:
    """Remove outer white space (no-break space included); NULL stays NULL."""
    return F.regexp_replace(c, "^[" + WS_CLASS + "]+|[" + WS_CLASS + "]+$", "")


def clean_text(c: Column) -> Column:
    """Strip outer white space; a missing text becomes ''."""
    return F.coalesce(strip_ws(c), F.lit(""))


def blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def clean_brand(c: Column) -> Column:
    """Remove every lower-case 'by ' (anywhere, as the capture job does), strip, '' -> NULL."""
    return blank_to_null(clean_text(F.replace(c, F.lit("by "), F.lit(""))))


def round_decimal_text(text: Column) -> Column:
    """Exact DECIMAL(18,2) value of a decimal text, half away from zero.

    Rounding to cents depends only on the third fractional digit, so the text
    is cut after it and cast exactly; exponent forms are read through DOUBLE.
    NULL when the value cannot be held at all.
    """
    cut = F.regexp_extract(text, "^([+-]?[0-9]*(\\.[0-9]{0,3})?)", 1)
    plain = F.round(cut.try_cast(FAST_DEC), 2)
    with_exp = text.try_cast("double").try_cast("decimal(18,2)")
    return F.when(text.rlike("[eE]"), with_exp).otherwise(plain).cast("decimal(18,2)")


def parse_money(c: Column) -> tuple[Column, Column]:
    """(amount, overflow) of a page money text such as '$1,234.50'.

    Every '$' and ',' is removed and the rest stripped.  Text that is not a
    plain number becomes 0.00; a number of magnitude 10^8 or more sets
    ``overflow`` (the row must be rejected) and gives a NULL amount.
    """
    text = strip_ws(F.translate(c, "$,", ""))
    ok = F.coalesce(text.rlike(MONEY_SYNTAX), F.lit(False))
    value = round_decimal_text(text)
    overflow = ok & (value.isNull() | (F.abs(value) >= MONEY_LIMIT))
    amount = F.when(overflow, F.lit(None)).when(ok, value).otherwise(F.lit(0)).cast(DEC)
    return amount, overflow


def parse_quantity(c: Column) -> Column:
    """Integer quantity of a page text: junk or blank gives 0, then 0 becomes 1."""
    text = strip_ws(c)
    q = F.coalesce(F.when(text.rlike(INTEGER_SYNTAX), text.try_cast("int")), F.lit(0))
    return F.when(q == 0, F.lit(1)).otherwise(q)


def parse_amount(c: Column) -> tuple[Column, Column]:
    """(amount, bad) of an export amount: NULL stays NULL, bad syntax or >= 10^8 is bad."""
    ok = c.rlike(AMOUNT_SYNTAX)
    # Valid text is digits with an optional fraction, so cutting after the third
    # fractional digit is plain string slicing; the cast and rounding are exact.
    dot = F.instr(c, ".")
    cut = F.when(dot > 0, c.substr(F.lit(1), dot + 3)).otherwise(c)
    value = F.round(cut.try_cast(FAST_DEC), 2)
    bad = c.isNotNull() & (~ok | value.isNull() | (F.abs(value) >= MONEY_LIMIT))
    amount = F.when(~bad, value).cast(DEC)
    return amount, bad


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
