"""Text normalisation used where spellings must be compared rather than matched byte for byte."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space trimmed from both ends of a value: space, tab, newline, carriage return,
# form feed and vertical tab.
_EDGE_SPACE = " \t\n\r\f\v"


def _nfc_trim_value(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip(_EDGE_SPACE)


@F.pandas_udf(T.StringType())
def nfc_trim(values: pd.Series) -> pd.Series:
    """Unicode NFC form with white space trimmed at both ends; case is kept.

    Spark has no Unicode normalisation expression, so this runs as an Arrow-batched UDF. Callers
    apply it after aggregating to distinct values, never per sales row.
    """
    return values.map(_nfc_trim_value)


def trim_space(c: Column) -> Column:
    """Trim space, tab, newline and carriage return (and other \\s characters) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    """True for an empty value or one made only of space, tab, newline or carriage return."""
    return c.rlike(r"^[ \t\n\r]*$")


def canonical_spelling(c: Column, canonical: Sequence[str]) -> Column:
    """The canonical value equal to `c` once edge white space is trimmed and case ignored; NULL
    when none matches."""
    lookup = F.create_map(*[x for v in canonical for x in (F.lit(v.lower()), F.lit(v))])
    return F.element_at(lookup, F.lower(trim_space(c)))
