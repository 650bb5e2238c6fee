"""Whitespace and Unicode normalization."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, pandas_udf, regexp_replace, trim

# All Unicode whitespace characters; the ideographic space U+3000 has the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` removes only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def normalize_unicode(text: Column, form: str) -> Column:
    """Convert `text` to a Unicode normalization form such as 'NFC'.

    Spark has no built-in for this, so it uses a pandas UDF. Apply it to distinct values only.
    """

    @pandas_udf("string")
    def normalize(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: unicodedata.normalize(form, value), na_action="ignore"
        )

    return normalize(text)
