"""Feature derivation: usable rows, calendar parts, codes and feature vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.functions.dates import date_part_columns
from foldline.operators.encoding import attach_code, keep_known
from foldline.schemas import FULL_FEATURES, PROFILE_FEATURES, REDUCED_FEATURES


def with_date_parts(df: DataFrame, dates: str = "dates") -> DataFrame:
    return df.withColumns(date_part_columns(F.col(dates)))


def usable_records(records: DataFrame, dictionaries: DataFrame, feature_set: str,
                   require_label: bool = True) -> DataFrame:
    """Records usable for ``feature_set`` ('reduced' or 'full'), with their features.

    Usable: dates is set, day_of_week and pd_district have exact codes, and,
    when ``require_label``, category is a declared class. The full set also
    needs finite-or-marker coordinates: x and y set and not NaN. Every input
    column is kept beside label, dow, district and the calendar parts.
    """
    out = records.where(F.col("dates").isNotNull())
    if feature_set == "full":
        out = out.where(F.col("x").isNotNull() & ~F.isnan("x") & F.col("y").isNotNull() & ~F.isnan("y"))
    out = attach_code(out, dictionaries, "day_of_week", "day_of_week", "dow", how="inner")
    out = attach_code(out, dictionaries, "pd_district", "pd_district", "district", how="inner")
    if require_label:
        out = keep_known(out, dictionaries, "category", "category")
        out = out.withColumn("label", F.col("category"))
    return with_date_parts(out)


def feature_columns(feature_set: str) -> list[str]:
    return list(REDUCED_FEATURES if feature_set == "reduced" else FULL_FEATURES)


def feature_vector(columns: list[str]) -> Column:
    """The features as ARRAY<DOUBLE> in weight order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def reduced_features(records: DataFrame, dictionaries: DataFrame) -> DataFrame:
    out = usable_records(records, dictionaries, "reduced")
    return out.select("batch_id", "label", *REDUCED_FEATURES)


def full_features(records: DataFrame, dictionaries: DataFrame) -> DataFrame:
    out = usable_records(records, dictionaries, "full")
    return out.select("batch_id", "label", *FULL_FEATURES)


def profile_features(records: DataFrame, dictionaries: DataFrame,
                     address_codes: DataFrame, require_label: bool = False) -> DataFrame:
    """The ten profiling features; ``address_codes`` is (value, code) of addresses.

    A row needs dates, an address with a code, x and y set and not NaN, and
    exact weekday and district codes. With ``require_label`` it also needs a declared category,
    which is kept as label; else the category plays no part.
    """
    out = usable_records(records, dictionaries, "full", require_label)
    codes = address_codes.select(F.col("value").alias("_addr_value"), F.col("code").alias("addr"))
    out = out.join(codes, out["address"] == codes["_addr_value"], "inner")
    return out.select("batch_id", *["label"] * require_label, *PROFILE_FEATURES)


def reject_reason(dictionaries_known: dict[str, Column]) -> Column:
    """First reason a history row is unfit for training, else NULL.

    ``dictionaries_known`` maps 'code' and 'label' to boolean columns telling
    whether weekday and district have codes and whether category is a class.
    """
    fields = ["dates", "category", "descript", "day_of_week", "pd_district",
              "resolution", "address", "x", "y"]
    any_null = F.lit(False)
    for c in fields:
        any_null = any_null | F.col(c).isNull()
    return (F.when(any_null, F.lit("null_field"))
            .when(F.isnan("x") | F.isnan("y"), F.lit("nan_coordinate"))
            .when(~dictionaries_known["code"], F.lit("unknown_code"))
            .when(~dictionaries_known["label"], F.lit("unknown_label")))


def mark_rejects(records: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Every history row with reject_reason (NULL for a row fit for training)."""
    cols = records.columns
    out = attach_code(records, dictionaries, "day_of_week", "day_of_week", "_dow")
    out = attach_code(out, dictionaries, "pd_district", "pd_district", "_district")
    out = attach_code(out, dictionaries, "category", "category", "_class")
    known = {"code": F.col("_dow").isNotNull() & F.col("_district").isNotNull(),
             "label": F.col("_class").isNotNull()}
    return out.select(*cols, reject_reason(known).alias("reject_reason"))
