"""Number formatting for report texts and cleaning of free-text columns."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

NOT_AVAILABLE = "n/a"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


UNKNOWN_CITY = "unknown"


def clean_city_text(value: str | None) -> str:
    """Unicode NFC, outer white space trimmed, inner runs made one space, lower case."""
    if value is None:
        return UNKNOWN_CITY
    text = " ".join(unicodedata.normalize("NFC", value).split()).lower()
    return text or UNKNOWN_CITY


def _city_cleaner():
    # Built inside a function so the body travels with the task by value and the
    # Python workers do not need this package installed.
    def clean(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(v):
            if v is None:
                return "unknown"
            return " ".join(ud.normalize("NFC", v).split()).lower() or "unknown"

        return values.map(one).astype(object)

    return pandas_udf(clean, T.StringType())


def clean_city(c) -> Column:
    """Vectorised ``clean_city_text``; the operators apply it to distinct values only."""
    return _city_cleaner()(_col(c))


# The same formats as SQL text, for large expressions built in one piece.


def fmt_count_sql(x: str) -> str:
    return f"CASE WHEN ({x}) IS NULL THEN '{NOT_AVAILABLE}' ELSE format_string('%d', CAST(({x}) AS BIGINT)) END"


def fmt_fixed_sql(x: str, digits: int) -> str:
    return (
        f"CASE WHEN ({x}) IS NULL THEN '{NOT_AVAILABLE}' "
        f"ELSE format_string('%.{digits}f', CAST(({x}) AS DOUBLE)) END"
    )


def fmt_pct_sql(x: str, digits: int = 2) -> str:
    return (
        f"CASE WHEN ({x}) IS NULL THEN '{NOT_AVAILABLE}' "
        f"ELSE concat(format_string('%.{digits}f', CAST(({x}) AS DOUBLE)), '%') END"
    )


def fmt_date_sql(x: str) -> str:
    return f"CASE WHEN ({x}) IS NULL THEN '{NOT_AVAILABLE}' ELSE date_format(({x}), 'yyyy-MM-dd') END"


def sql_string(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
