"""Column expressions that read numbers out of raw text.

Three readers exist because the three inputs were written by three different
programs, and each reader reproduces what the program consuming that input
does:

* elevation export lines are cleaned by deleting every character that is not
  an ASCII digit, ``.`` or ``-`` and then read as a plain decimal
  (:func:`read_cleaned_decimal`);
* tile request coordinates are trimmed and read as a decimal with optional
  sign, fraction and exponent (:func:`read_request_number`);
* stored tile values are read like a C/JavaScript ``parseInt``: leading white
  space, optional sign, the longest run of digits (:func:`read_int_prefix`).

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them raises on bad text (they return NULL), which
keeps them safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the export-line cleaner: ASCII digits, '.' and '-'.
NOT_NUMERIC_CHARS = r"[^0-9.\-]"
# A plain decimal: optional leading '-', digits with at most one '.', and at
# least one digit ('5.', '.5' and '-.5' read; '', '-', '1.2.3', '1-2' do not).
PLAIN_DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A request coordinate: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
REQUEST_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Leading integer of a stored value: white space, optional sign, digits.
INT_PREFIX = r"^\s*([+-]?[0-9]+)"
# Surrounding white space of a request parameter.
EDGE_SPACE = r"^\s+|\s+$"


def strip_non_numeric(text: Column) -> Column:
    """Delete every character except ASCII digits, '.' and '-'."""
    return F.regexp_replace(text, NOT_NUMERIC_CHARS, "")


def read_plain_decimal(text: Column) -> Column:
    """Read an already cleaned field as a double, or NULL when it is not a plain decimal.

    Once every character but digits, '.' and '-' is gone, the JVM's double
    parser accepts exactly the plain decimals of ``PLAIN_DECIMAL`` (and
    rejects '', '-', '.', '1.2.3' and '1-2'), so a ``try_cast`` reads the
    field without a second regular expression.
    """
    return text.try_cast("double")


def read_cleaned_decimal(field: Column) -> Column:
    """Clean one export field and read it; a NULL or unreadable field gives NULL."""
    cleaned = strip_non_numeric(field)
    return read_plain_decimal(cleaned)


def trim_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, EDGE_SPACE, "")


def read_request_number(text: Column) -> Column:
    """Read a request coordinate; NULL, empty, 'undefined', 'NaN' or other text give NULL."""
    return read_trimmed_request_number(trim_space(text))


def read_trimmed_request_number(trimmed: Column) -> Column:
    """Read an already trimmed request coordinate (see :func:`read_request_number`)."""
    return F.when(trimmed.rlike(REQUEST_DECIMAL), trimmed.try_cast("double"))


def read_int_prefix(text: Column) -> Column:
    """Read the leading integer of a stored value, NULL when no digit follows the sign."""
    digits = F.regexp_extract(text, INT_PREFIX, 1)
    return F.when(digits != "", digits.try_cast("int"))
