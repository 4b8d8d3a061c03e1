"""Loose forms of criteria, for finding near misses.

Matching itself is always exact.  The loose form is only used to report keys
that a subscriber probably meant: surrounding whitespace (including a stray
CR) removed, composed to Unicode NFC and case-folded.  Spark has no Unicode
normalisation function, so this one small step runs as a vectorised pandas
UDF; it is applied to distinct keys only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

PREFIXES = ("#", "@")


def _loose(text):
    if text is None:
        return None
    return unicodedata.normalize("NFC", text.strip()).casefold()


@pandas_udf(StringType())
def loose_key(texts: pd.Series) -> pd.Series:
    """Trimmed, NFC-composed and case-folded text (null stays null)."""
    return texts.map(_loose, na_action="ignore")


def loose_candidates(loose: Column) -> Column:
    """The loose keys a loose criterion may stand for: itself when it starts
    with ``#`` or ``@``, otherwise both prefixed forms."""
    has_prefix = loose.startswith(PREFIXES[0]) | loose.startswith(PREFIXES[1])
    return F.when(has_prefix, F.array(loose)).when(
        loose.isNotNull(), F.array(*[F.concat(F.lit(p), loose) for p in PREFIXES])
    )
