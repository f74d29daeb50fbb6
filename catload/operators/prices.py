"""Amounts and currencies read from free-text prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _amount(run: Column) -> Column:
    """The value of a run of digits, commas and full stops that ends in a digit.

    The last comma or stop marks the decimals, unless it is a comma before
    exactly three digits; all others only group digits."""
    decimals = F.substring_index(F.translate(run, ",", "."), ".", -1)
    digits = F.translate(run, ".,", "")
    mark = F.substr(run, F.length(run) - F.length(decimals), F.lit(1))
    whole = (F.length(decimals) == F.length(run)) | ((mark == ",") & (F.length(decimals) == 3))
    split = F.concat(F.substr(digits, F.lit(1), F.length(digits) - F.length(decimals)), F.lit("."), decimals)
    return F.when(whole, digits).otherwise(split).cast("double")


def product_prices(valid: DataFrame) -> DataFrame:
    """seq, parent_asin, price, currency, low and high of every row with a price.

    ``currency`` is the first currency symbol in the text, ``low`` and ``high`` its least and greatest
    amount. Each is NULL where the text has none, as in 'None'. Minus signs are ignored."""
    runs = F.transform(F.regexp_extract_all("price", F.lit("[0-9.,]++"), F.lit(0)), lambda run: F.rtrim(run, F.lit(".,")))
    amounts = F.transform(F.filter(runs, lambda run: run != ""), _amount)
    priced = valid.where("price IS NOT NULL").select("seq", "parent_asin", "price", amounts.alias("amounts"))
    currency = F.nullif(F.regexp_extract("price", r"\p{Sc}", 0), F.lit(""))
    return priced.select("seq", "parent_asin", "price", currency.alias("currency"), F.array_min("amounts").alias("low"), F.array_max("amounts").alias("high"))
