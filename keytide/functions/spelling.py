"""Normalisation of join keys that look alike but do not compare equal."""

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, translate, trim
from pyspark.sql.types import StringType


def _normalize_nfc(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC")


def normalize_text(text: Column | str) -> Column:
    """Normalise text to Unicode NFC, trim spaces and lowercase ASCII letters.

    Spark has no built-in Unicode normalisation, so that step runs in a pandas UDF.
    """
    nfc_text = pandas_udf(_normalize_nfc, StringType())(text)
    return translate(trim(nfc_text), string.ascii_uppercase, string.ascii_lowercase)
