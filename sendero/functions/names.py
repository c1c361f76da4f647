"""Name matching keys: Unicode NFC, Python whitespace strip and case folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ..session import ship_package


def match_key_text(name):
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().casefold()


@pandas_udf(StringType())
def _match_key(names: pd.Series) -> pd.Series:
    return names.map(match_key_text, na_action="ignore")


def match_key(name: Column) -> Column:
    """Key under which two place names count as the same (Arrow-batched)."""
    ship_package()
    return _match_key(name)
