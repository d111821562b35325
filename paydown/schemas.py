"""Column lists and declared schemas shared across the library."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

DEFAULT_QUARTERS = tuple(
    f"{year}Q{quarter}" for year in (2022, 2023) for quarter in (1, 2, 3, 4)
)

# The fields kept from a raw loan line, with their zero-based positions in it.
RAW_POSITIONS = {
    "loan_id": 1,
    "act_period": 2,
    "channel": 3,
    "orig_rate": 7,
    "orig_upb": 9,
    "current_upb": 11,
    "orig_term": 12,
    "oltv": 19,
    "dti": 22,
    "cscore_b": 23,
    "purpose": 26,
    "state": 30,
    "product": 34,
    "zero_bal_code": 43,
    "zb_dte": 44,
}
RAW_FIELDS = tuple(RAW_POSITIONS)

# The further fields of the wide layout.
WIDE_FIELDS = (
    "servicer",
    "curr_rate",
    "rem_months",
    "ocltv",
    "orig_date",
    "first_pay",
    "matr_dt",
    "prop",
    "occ_stat",
    "num_bo",
)

# The model's numeric inputs, in the order in which feature lists and matrices hold them.
NUMERIC_FEATURES = (
    "refi_incentive",
    "refi_incentive_sigmoid",
    "rate_ratio",
    "burnout_months",
    "burnout_factor",
    "age_m",
    "seasoning_ramp",
    "ltv",
    "current_ltv",
    "log_orig_upb",
    "fico",
    "dti",
    "season_sin",
    "season_cos",
    "is_summer",
    "fico_x_incentive",
    "age_x_incentive",
    "upb_x_incentive",
    "ltv_bin",
    "rate_ratio_bin",
)
CATEGORICAL_FEATURES = ("state", "purpose", "channel")

LOAN_MONTH_KEYS = ["loan_id", "act_period_dt"]
POOL_KEYS = ["year_month", "coupon_bucket"]


def build_columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Schema text for columns that share one type."""
    return ", ".join(f"{name} {data_type}" for name in names)


LOAN_TAPE_SCHEMA = (
    f"row_id bigint, {build_columns_ddl(RAW_FIELDS, 'string')}, file_quarter string"
)
TAPE_LINES_SCHEMA = "line_id bigint, file_name string, line_text string"
TAPE_UPDATES_SCHEMA = f"update_id bigint, sent_at timestamp, {build_columns_ddl(RAW_FIELDS + WIDE_FIELDS, 'string')}"
PRICE_QUOTES_SCHEMA = (
    "quote_id bigint, quote_date string, fncl_2_5 double, fncl_3 double, fncl_3_5 double, "
    "fncl_4 double, fncl_4_5 double, fncl_5 double, fncl_5_5 double, fncl_6 double, "
    "fncl_6_5 double, fncl_7 double"
)
PRICE_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
PRICES_SCHEMA = "file_name string, quote_date date, year_month string, coupon_bucket double, price double"
MARKET_RATES_SCHEMA = "year_month string, market_rate double"
MODEL_TERMS_SCHEMA = "model_name string, feature string, feature_mean double, feature_std double, coefficient double"


def require_columns(table: DataFrame, names: Iterable[str], what: str) -> None:
    """Raise a ``ValueError`` that names the columns `table` lacks. Runs no job."""
    absent = [name for name in names if name not in table.columns]
    if absent:
        raise ValueError(f"{what} lacks required column(s): {', '.join(absent)}")


def get_existing_columns(table: DataFrame, names: Iterable[str]) -> list[str]:
    """Those of `names` that `table` has, in the order given."""
    columns = set(table.columns)
    return [name for name in names if name in columns]
