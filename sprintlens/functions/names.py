"""Author-name folding.

Reports compare names exactly.  ``fold_name`` gives the form under which
names that differ only by case, surrounding white space or Unicode
composition coincide, so such variants can be found and reviewed.  Spark has
no Unicode normalisation function, so this is a vectorised pandas UDF; it is
meant to run on distinct names, not on every commit row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(name: str | None) -> str | None:
    """Strip surrounding white space, compose (NFC), then lower-case."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name.strip()).lower()


def _fold_udf():
    # Built inside a function so the body travels to the Python workers by
    # value: they need not be able to import this package.
    def fold(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        return names.map(lambda n: ud.normalize("NFC", n.strip()).lower(), na_action="ignore")

    return F.pandas_udf(fold, T.StringType())


def fold_name(names: Column | str) -> Column:
    """The folded form of each name (NULL stays NULL)."""
    return _fold_udf()(names)
