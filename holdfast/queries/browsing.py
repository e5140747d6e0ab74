"""Full-table search, filter and sort queries for the staff UI."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.browsing import (
    browse_records,
    collated_sort_key,
    find_search_matches,
)
from holdfast.operators.ordering import with_global_row_number
from holdfast.sources.tables import (
    read_deduplicated_log,
    read_table,
    read_table_or_empty,
)
from holdfast.telecom import FEATURES, LABEL

SEARCHED_FORM_FIELDS = (
    "full_name",
    "email",
    "internet_service",
    "contract",
    "payment_method",
    "message",
)
DEFAULT_SEARCH_TERMS = ("RÉSEAU", '"contract":"two', 'message":null', "50%", "")


def browse_production(
    spark: SparkSession,
    data_dir: str,
    search_text: str = '"Contract_Two_Year":false',
    outcome_filter: str = "Yes",
    sort_by: str = "monthly_charges",
    descending: bool = True,
) -> DataFrame:
    """List production records; by default, predicted churners without a two-year contract, highest charges first."""
    return browse_records(
        read_table_or_empty(spark, data_dir, "production_records"),
        shown=["ts", "tenure", "monthly_charges"],
        searched=[*FEATURES, LABEL],
        outcome=LABEL,
        text=search_text,
        choice=outcome_filter,
        sort_by=sort_by,
        descending=descending,
    )


def search_forms(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_SEARCH_TERMS
) -> DataFrame:
    """Run a case-insensitive search of the forms' full text for multiple terms in a single scan."""
    return find_search_matches(
        read_table(spark, data_dir, "survey_forms"),
        "submission_id",
        SEARCHED_FORM_FIELDS,
        terms,
    )


def sort_forms_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ascending and descending row numbers to the forms, ordered by name using Unicode collation."""
    forms = read_deduplicated_log(spark, data_dir, "survey_forms", "full_name")
    ranked_asc = with_global_row_number(
        forms, [collated_sort_key(forms, "full_name"), "submission_id"], "position_asc"
    )
    return with_global_row_number(
        ranked_asc,
        [collated_sort_key(forms, "full_name", descending=True), "submission_id"],
        "position_desc",
    )
