"""Validation and parsing expressions for the raw inputs.

Every function here returns a ``Column`` built from built-in Spark expressions, so parsing stays
inside whole-stage code generation and runs where the data is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Characters at or below U+0020 (controls and space), the set a JVM String.trim() removes.
LOW_CHARS = "[\\x00-\\x20]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_low(c: str | Column) -> Column:
    """Strip leading and trailing characters at or below U+0020 (tabs included, unlike ``trim``)."""
    return F.regexp_replace(_col(c), f"^{LOW_CHARS}+|{LOW_CHARS}+$", "")


# White space removed around money text: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CHARS = " \t\n\x0b\f\r"


def trim_space(c: str | Column) -> Column:
    """Strip leading and trailing white space (space, tab, line breaks, form feed)."""
    return F.trim(_col(c), F.lit(SPACE_CHARS))


def valid_rating(movie_id: str | Column = "movie_id", rating: str | Column = "rating") -> Column:
    """A rating row counts when it names a movie and carries a rating that is neither null nor NaN."""
    r = _col(rating)
    return _col(movie_id).isNotNull() & r.isNotNull() & ~F.isnan(r)


def is_missing_reading(value: str | Column = "value", marker: int = -9999) -> Column:
    """A station reading is missing when null or equal to the missing marker."""
    v = _col(value)
    return v.isNull() | (v == F.lit(marker))


# Decimal number: optional sign, digits with an optional point (or a leading point), optional exponent.
_NUMBER = "^([+-]?)([0-9]*)(?:\\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$"
# The same without an exponent and with at most {scale} decimals once trailing zeros are ignored.
_PLAIN = "^[+-]?(?=\\.?[0-9])[0-9]*(?:\\.[0-9]{{0,{scale}}}0*)?$"


def _exponent_amount(text: Column, precision: int, scale: int) -> Column:
    """Exact value of exponent-notation text, or null when it has more than ``scale`` decimals.

    The decimals are counted from the digits rather than after a cast, because a cast rounds
    silently: the value has ``len(fraction) - exponent - trailing_zeros(all digits)`` decimals.
    """
    int_digits = F.regexp_extract(text, _NUMBER, 2)
    frac_digits = F.regexp_extract(text, _NUMBER, 3)
    exp_text = F.regexp_extract(text, _NUMBER, 4)
    digits = F.concat(int_digits, frac_digits)
    significant = F.regexp_replace(digits, "0+$", "")
    trailing_zeros = F.length(digits) - F.length(significant)
    exponent = exp_text.try_cast("int")
    decimals = F.when(significant == "", F.lit(0)).otherwise(F.length(frac_digits) - exponent - trailing_zeros)
    ok = text.rlike(_NUMBER) & (F.length(digits) > 0) & exponent.isNotNull() & (decimals <= scale)
    return F.when(ok, text.try_cast(f"decimal({precision},{scale})"))


def exact_amount(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Parse money text into an exact ``decimal(precision, scale)``, or null when the text is not valid.

    Valid text, once surrounding white space is removed, is a decimal number, optionally signed,
    optionally in exponent notation (``1e3``), whose exact value has at most ``scale`` decimals and
    fits the integer digits of the type (fewer than 17 for ``decimal(18,2)``). ``68.800`` and
    ``82.3`` are valid; ``12.345``, ``N/A``, ``USD 1.00`` and ``15.77,`` are not.

    Plain text is settled by one pattern match and a cast; only text with an exponent takes the
    slower digit-counting path. The expression stays small because Catalyst copies it into every
    filter that tests the parsed value.
    """
    text = trim_space(c)
    return (F.when(text.rlike(_PLAIN.format(scale=scale)), text.try_cast(f"decimal({precision},{scale})"))
            .when(text.rlike("[eE]"), _exponent_amount(text, precision, scale)))


def amount_reason(raw: str | Column, parsed: str | Column) -> Column:
    """Why an order row is set aside: ``null_amount`` for null text, ``bad_amount`` for text that does not parse."""
    return F.when(_col(raw).isNull(), F.lit("null_amount")).when(_col(parsed).isNull(), F.lit("bad_amount"))


def decode_lenient(c: str | Column) -> Column:
    """Decode bytes (or a string that may hold invalid UTF-8) as UTF-8, replacing each invalid
    sequence with U+FFFD instead of failing."""
    return F.make_valid_utf8(_col(c).cast("string"))


def catalog_fields(line: str | Column = "line") -> dict[str, Column]:
    """Fields of a pipe-separated catalog line ``id|title|...`` (no quoting).

    Returns ``movie_id`` (null unless field 0 is plain digits that fit a long), ``title`` (field 1
    exactly as decoded; null when there is no field 1) and ``reason`` (null for a valid line,
    ``bad_id`` or ``no_title`` otherwise).
    """
    text = decode_lenient(line)
    parts = F.split(text, "\\|", 3)
    field0 = F.get(parts, 0)
    id_value = F.when(field0.rlike(r"^[0-9]+\z"), field0.try_cast("bigint"))
    title = F.get(parts, 1)
    reason = F.when(id_value.isNull(), F.lit("bad_id")).when(title.isNull(), F.lit("no_title"))
    return {"movie_id": id_value, "title": title, "reason": reason}


def name_line_fields(line: str | Column = "line") -> dict[str, Column]:
    """Fields of a character name line ``id "NAME"``.

    The id is the text before the first double quote, trimmed of characters at or below U+0020,
    and must be a base-10 integer. The name is the text between the first and second double quote
    (or line end), trimmed the same way. ``usable`` is false for lines with no quote, with nothing
    but quotes after the first one, or with a non-integer id.
    """
    text = _col(line)
    quote = F.instr(text, '"')
    before = F.when(quote > 0, F.substring(text, F.lit(1), quote - 1))
    after = F.when(quote > 0, F.substring(text, quote + 1, F.lit(2147483647)))
    id_text = trim_low(before)
    node_id = F.when(id_text.rlike("^[+-]?[0-9]+$"), id_text.try_cast("bigint"))
    name = trim_low(F.regexp_extract(after, '^([^"]*)', 1))
    quoted = (quote > 0) & after.rlike('[^"]')
    usable = F.coalesce(quoted & node_id.isNotNull(), F.lit(False))
    return {"node_id": node_id, "name": name, "usable": usable}


def fahrenheit(readings: DataFrame, tenths: str) -> Column:
    """A column of ``readings`` in tenths of °C as exact °F: tenths × 0.18 + 32.

    Whole tenths give two decimals, decimal tenths two more than they have.
    """
    kind = readings.schema[tenths].dataType
    scale = kind.scale if isinstance(kind, DecimalType) else 0
    return (F.col(tenths).cast(f"decimal({10 + scale},{scale})") * F.expr("0.18BD") + F.expr("32BD")).cast(
        f"decimal({14 + scale},{2 + scale})")
