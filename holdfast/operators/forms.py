"""Validate web form submissions and map them to model features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from holdfast.functions.columns import any_of
from holdfast.functions.numbers import finite_or_null, parse_leading_decimal
from holdfast.functions.text import is_email, is_null_or_empty
from holdfast.telecom import CONTINUOUS_FEATURES, FEATURES

ACCEPTED = "accepted"


def extract_form_features(forms_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each form's ID, timestamp, validation ``status`` and features, which are populated for any status."""
    features_df = forms_df.withColumns(
        {
            "tenure": finite_or_null(col("tenure")),
            "internet_service_fiber_optic": col("internet_service").eqNullSafe(
                "Fiber optic"
            ),
            "contract_two_year": col("contract").eqNullSafe("Two year"),
            "payment_method_electronic_check": col("payment_method").eqNullSafe(
                "Electronic check"
            ),
            "no_internet_service": col("no_internet_service")
            .eqNullSafe(True)
            .cast("int"),
            "total_charges": parse_leading_decimal(col("total_charges")),
            "monthly_charges": parse_leading_decimal(col("monthly_charges")),
            "paperless_billing": col("paperless_billing").eqNullSafe(True).cast("int"),
        }
    )
    status = (
        when(
            is_null_or_empty(col("full_name")) | is_null_or_empty(col("email")),
            "missing_contact",
        )
        .when(~is_email(col("email")), "bad_email")
        .when(any_of(col(name).isNull() for name in CONTINUOUS_FEATURES), "bad_number")
        .otherwise(ACCEPTED)
    )
    return features_df.select(
        "submission_id", "ts", status.alias("status"), *FEATURES, *passthrough_cols
    )
