"""Case- and accent-insensitive comparison keys for text.

Spark's built-in collations follow ICU's rules, which equate more than the
source database's unique constraint does (for instance a stroked ``ø``
with ``o``).  The comparison key here is exactly: canonical decomposition
(NFD), removal of combining marks, then full case folding.  It runs as an
Arrow-batched pandas UDF, a small per-value helper with no state.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def fold_text(value: str | None) -> str | None:
    """Decompose, drop combining marks, case-fold; NULL stays NULL."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.casefold()


def _text_udf(accent_blind: bool):
    """A pandas UDF applying the comparison key to a batch of text.

    Built as a closure over standard-library code only, so it is shipped
    to Python workers by value and needs no package installed there.
    """

    def key_batch(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        def key(v: str) -> str:
            if accent_blind:
                v = "".join(ch for ch in ud.normalize("NFD", v) if not ud.combining(ch))
            return v.casefold()

        return values.map(key, na_action="ignore")

    return pandas_udf(key_batch, T.StringType())


_fold_udf = _text_udf(accent_blind=True)
_casefold_udf = _text_udf(accent_blind=False)


def folded(c: str | Column) -> Column:
    """Comparison key of a text column: accents removed and case folded."""
    return _fold_udf(F.col(c) if isinstance(c, str) else c)


def case_folded(c: str | Column) -> Column:
    """Case folding alone, keeping accents."""
    return _casefold_udf(F.col(c) if isinstance(c, str) else c)
