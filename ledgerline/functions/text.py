"""Byte and text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing characters U+0000..U+0020 (controls and space), which a
# JSON reader skips before looking for the opening brace.
EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+$"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark may evaluate an expression again wherever it is referenced inside
    conditional branches; binding it through a one-element ``transform`` makes
    an expensive parse run once per row.
    """
    return F.transform(F.array(value), body)[0]


def decode_utf8(col: Column) -> Column:
    """Bytes as UTF-8 text; each maximal invalid subsequence becomes U+FFFD. Null stays null."""
    return F.make_valid_utf8(col.cast("string"))


def is_valid_utf8(col: Column) -> Column:
    return F.is_valid_utf8(col.cast("string"))


def strip_edge_controls(text: Column) -> Column:
    return F.regexp_replace(text, EDGE_CONTROLS, "")


def upper_text(text: Column) -> Column:
    """Full Unicode uppercasing (one character may become several, as ß to SS), whatever the JVM's locale."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def byte_length(col: Column) -> Column:
    """Length in bytes of a binary column (null for null)."""
    return F.octet_length(col)
