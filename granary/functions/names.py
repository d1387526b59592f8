"""Names compared without regard to case, surrounding white space and Unicode form."""

from __future__ import annotations

import unicodedata

import pandas as pd


def plain_names(names: pd.Series) -> pd.Series:
    """Names in composed Unicode form, without outer white space and in lower case. Spark cannot compose."""
    return names.map(lambda n: unicodedata.normalize("NFC", n).strip().lower(), na_action="ignore")
