"""Text normalisation for labels and names.

Unicode composition (NFC) has no built-in Spark expression, so it runs as an
Arrow-batched pandas function; spacing and case are folded with native
expressions.  White space is Unicode white space, not only ASCII.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each value; null stays null."""
    return text.str.normalize("NFC")


def squeeze_spaces(text: Column) -> Column:
    """Trim white space at both ends and make each inner run one space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def clean_text(text: Column) -> Column:
    """NFC, spacing folded; an empty result becomes null."""
    return F.nullif(squeeze_spaces(nfc(text)), F.lit(""))


def fold_label(text: Column) -> Column:
    """The comparison form of a label: :func:`clean_text`, then lower case."""
    return F.lower(clean_text(text))
