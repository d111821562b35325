"""Standardize the column names and types of staged loan-month records.

Source schemas vary, so each step applies only to the columns that are present.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydown.functions.months import month_key
from paydown.functions.parsing import parse_mmyyyy, parse_number, parse_yyyymm
from paydown.functions.speeds import prepay_event
from paydown.schemas import get_existing_columns, require_columns

FIXED_RATE = "FRM"

# Source-to-canonical column names, for those that differ by more than case.
CLEAN_NAMES = {
    "cscore_b": "fico",
    "first_pay": "first_pay_date",
    "matr_dt": "maturity_date",
    "num_bo": "num_borrowers",
    "occ_stat": "occupancy",
    "ocltv": "cltv",
    "oltv": "ltv",
    "prop": "property_type",
    "rem_months": "remain_term",
    "zb_dte": "zb_date",
    "zero_bal_code": "zb_code",
}

# Numeric and date columns, by canonical name.
NUMBER_FIELDS = (
    "cltv",
    "curr_rate",
    "current_upb",
    "dti",
    "fico",
    "ltv",
    "orig_rate",
    "orig_term",
    "orig_upb",
    "remain_term",
)
MMYYYY_FIELDS = ("act_period", "zb_date")
YYYYMM_FIELDS = ("orig_date", "first_pay_date", "maturity_date")


def clean_loans(staged: DataFrame) -> DataFrame:
    """Return fixed-rate loan-months with canonical names, numbers as doubles and months as dates."""
    return filter_product(cast_loan_columns(staged))


def cast_loan_columns(staged: DataFrame) -> DataFrame:
    """Rename and cast columns as in `clean_loans`, without filtering by product."""
    return convert_types(rename_columns(staged))


def rename_columns(staged: DataFrame) -> DataFrame:
    """Lowercase the source column names and map them to their canonical names."""
    lowercase_names = [name.lower() for name in staged.columns]
    return staged.toDF(*(CLEAN_NAMES.get(name, name) for name in lowercase_names))


def filter_product(rows: DataFrame, product: str = FIXED_RATE) -> DataFrame:
    """Filter rows to the given product."""
    return rows.filter(is_product(rows, product))


def is_product(rows: DataFrame, product: str = FIXED_RATE) -> Column:
    """Return a case-insensitive predicate matching `product`. Whitespace is not trimmed.

    If the schema has no product column, every row matches.
    """
    if "product" not in rows.columns:
        return F.lit(True)
    # An IN list of case variants is pushed down to the Parquet scan; a filter on upper() is not.
    case_variants = itertools.product(
        *zip(product.upper(), product.lower(), strict=True)
    )
    return F.col("product").isin(sorted(set(map("".join, case_variants))))


def convert_types(rows: DataFrame) -> DataFrame:
    """Parse numeric columns in place, and add ``year_month`` and a ``<field>_dt`` per date field."""
    require_columns(rows, ["act_period"], "The loan table")
    parsed_cols = {
        name: parse_number(F.col(name))
        for name in get_existing_columns(rows, NUMBER_FIELDS)
    }
    for fields, parse in ((MMYYYY_FIELDS, parse_mmyyyy), (YYYYMM_FIELDS, parse_yyyymm)):
        parsed_cols |= {
            f"{name}_dt": parse(F.col(name))
            for name in get_existing_columns(rows, fields)
        }
    return rows.withColumns(parsed_cols).withColumn(
        "year_month", month_key(F.col("act_period_dt"))
    )


def get_prepayment_flag(typed_df: DataFrame) -> Column:
    """Return the prepayment flag for typed rows, using the zero-balance date if that column exists."""
    require_columns(typed_df, ["zb_code"], "The loan table")
    zero_balance_date = (
        F.col("zb_date_dt") if "zb_date_dt" in typed_df.columns else None
    )
    return prepay_event(F.col("zb_code"), F.col("act_period_dt"), zero_balance_date)
