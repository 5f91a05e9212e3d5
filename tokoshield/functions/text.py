"""Text helpers: reason lists, rupiah labels and normalized emails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reason_labels(reasons_text: Column) -> Column:
    """Labels of a stored reasons text '{a,b}' as an array; '{}' has none."""
    inner = F.regexp_replace(reasons_text, r"^\{|\}$", "")
    return F.when(reasons_text.isNull(), F.lit(None)).when(
        inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, ",", -1))


def reasons_text(labels: Column) -> Column:
    """Render a label array as stored: '{a,b}', or '{}' when empty."""
    return F.concat(F.lit("{"), F.array_join(labels, ","), F.lit("}"))


def rupiah_label(amount: Column) -> Column:
    """'Rp.' + amount with two decimals, '.' as thousands and decimal separator:
    12500000.00 gives 'Rp.12.500.000.00'."""
    return F.concat(F.lit("Rp."), F.regexp_replace(F.format_number(amount, 2), ",", "."))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def normalize_email(email: Column) -> Column:
    """Email without surrounding white space, lower-cased."""
    return F.lower(strip_space(email))
