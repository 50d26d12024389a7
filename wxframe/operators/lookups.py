"""Dictionary lookups: weather code labels and condition icons.

The code dictionary is a fixed provider table (23 codes in two variants), so
it is broadcast: its size does not grow with the data. Repeated dictionary
rows are collapsed first so a lookup never multiplies readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_VARIANT = "model"
STORE_VARIANT = "store"


def code_labels(codes: DataFrame, variant: str) -> DataFrame:
    """``code -> label`` of one dictionary variant, one row per code."""
    return (codes.where(F.col("variant") == variant)
            .groupBy("code").agg(F.min("label").alias("label")))


def label_icons(codes: DataFrame, variant: str = MODEL_VARIANT) -> DataFrame:
    """``label -> icon`` of one variant; labels without an icon are left out."""
    return (codes.where((F.col("variant") == variant) & F.col("icon").isNotNull())
            .groupBy("label").agg(F.min("icon").alias("icon")))


def describe_weather_code(df: DataFrame, codes: DataFrame, variant: str,
                          code_col: str = "weather_code",
                          out: str = "weather_description") -> DataFrame:
    """Add the text label of each row's weather code; unknown or NULL gives NULL."""
    labels = code_labels(codes, variant).withColumnRenamed("label", out)
    return (df.join(F.broadcast(labels), F.col(code_col) == labels["code"], "left")
            .drop(labels["code"]))


def condition_icon(df: DataFrame, codes: DataFrame, label_col: str = "desc",
                   out: str = "icon") -> DataFrame:
    """Add the display icon class of each condition label (exact match)."""
    icons = label_icons(codes).withColumnRenamed("icon", out)
    return (df.join(F.broadcast(icons), F.col(label_col) == icons["label"], "left")
            .drop(icons["label"]))
