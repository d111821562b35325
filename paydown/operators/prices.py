"""Parse bond prices, aggregate them by month and coupon, and join them to pools."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paydown.functions.aggregates import count_rows
from paydown.functions.constants import constant_array
from paydown.functions.months import month_key
from paydown.functions.numeric import finite_or_null
from paydown.functions.parsing import parse_number, parse_quote_date
from paydown.schemas import POOL_KEYS, require_columns

# The coupons that are traded. There is no 6.5.
COUPONS = (2.5, 3.0, 3.5, 4.0, 4.5, 5.0, 5.5, 6.0, 7.0)
DATE_HEADER = "Date"


class Dialect(NamedTuple):
    """A vendor's CSV format: whether fields may be quoted, and any additional date formats."""

    quoted: bool = False
    date_formats: tuple[str, ...] = ()

    def cells(self, line: Column) -> Column:
        """Split a CSV line into fields. Quoted fields may contain commas and doubled quotes."""
        if not self.quoted:
            return F.split(line, ",")
        field_pattern = F.lit(r',"?+((?<=")(?:[^"]++|"")*+|[^,]*+)[^,]*+')
        return F.regexp_extract_all(F.concat(F.lit(","), line), field_pattern, 1)


DEFAULT_DIALECT = Dialect()


def ticker(coupon: float) -> str:
    """Return a coupon's short column header, such as FNCL_5_5."""
    return f"FNCL_{coupon:g}".replace(".", "_")


def get_coupon_headers(coupon: float) -> tuple[str, str]:
    """Return the two column headers that exports use for a coupon."""
    return f"FNCL {coupon:g} ALL Mtge", ticker(coupon)


def parse_export_layout(header: Column, dialect: Dialect = DEFAULT_DIALECT) -> Column:
    """Return the 1-based column positions of an export's ``date`` and ``prices``, null if absent.

    If several columns match, the leftmost is used.
    """
    column_names = dialect.cells(header)

    def find_position(name: str) -> Column:
        return F.nullifzero(F.array_position(column_names, name)).cast("int")

    price_positions = F.array(
        *(
            F.least(*map(find_position, get_coupon_headers(coupon)))
            for coupon in COUPONS
        )
    )
    return F.struct(
        find_position(DATE_HEADER).alias("date"), price_positions.alias("prices")
    )


def parse_exports(
    lines: DataFrame, layouts: DataFrame, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Parse exports into one typed price per line and coupon, using each file's ``layout``.

    Header lines are dropped implicitly because their date field fails to parse.
    """
    quote_date = parse_quote_date(
        F.try_element_at("cells", "layout.date"), dialect.date_formats
    )
    parsed_lines = (
        lines.join(layouts, "file_name")
        .withColumn("cells", dialect.cells(F.col("line_text")))
        .withColumn("quote_date", quote_date)
        .withColumn("year_month", month_key(F.col("quote_date")))
    )
    price_positions = F.when(F.isnotnull("quote_date"), F.col("layout.prices"))
    prices = parsed_lines.select(
        "*", F.posexplode(price_positions).alias("coupon_no", "place")
    ).select(
        "file_name",
        "quote_date",
        "year_month",
        F.get(constant_array(COUPONS, "double"), "coupon_no").alias("coupon_bucket"),
        # The generator blocks pushdown of the filter below, so the price is parsed only once.
        F.explode(F.array(parse_number(F.try_element_at("cells", "place")))).alias(
            "price"
        ),
    )
    return prices.dropna(subset="price")


def unpivot_quotes(quotes: DataFrame) -> DataFrame:
    """Unpivot wide snapshots by traded coupon, keeping rows with a valid date and finite price."""
    require_columns(quotes, ["quote_date"], "The price table")
    columns = {name.upper() for name in quotes.columns}
    quoted_coupons = [coupon for coupon in COUPONS if ticker(coupon) in columns]
    prices = F.array(*map(ticker, quoted_coupons)).cast("array<double>")
    with_month = quotes.withColumn(
        "year_month", month_key(parse_quote_date(F.col("quote_date")))
    )
    unpivoted = with_month.select(
        "year_month",
        F.posexplode(F.when(F.isnotnull("year_month"), prices)).alias(
            "coupon_no", "price"
        ),
    )
    coupon = F.get(constant_array(quoted_coupons, "double"), "coupon_no").alias(
        "coupon_bucket"
    )
    return unpivoted.filter(finite_or_null(F.col("price")).isNotNull()).select(
        "year_month", coupon, "price"
    )


def monthly_prices(prices: DataFrame) -> DataFrame:
    """Compute the mean price and quote count per month and coupon."""
    return prices.groupBy(POOL_KEYS).agg(
        F.avg("price").alias("price"), count_rows().alias("n_quotes")
    )


def join_prices(pools: DataFrame, monthly_prices: DataFrame) -> DataFrame:
    """Inner join pools to prices on month and coupon. Pools without a price are dropped."""
    return pools.join(monthly_prices.select(*POOL_KEYS, "price"), POOL_KEYS)


def find_coverage_gaps(pools: DataFrame, monthly_prices: DataFrame) -> DataFrame:
    """Return the pools and prices left unmatched by `join_prices`, with the reason for each."""
    joined = pools.select(*POOL_KEYS, "n_loans").join(
        monthly_prices.select(*POOL_KEYS, "price"), POOL_KEYS, "full"
    )

    def has_no_quotes(column: str) -> Column:
        return F.count("price").over(Window.partitionBy(column)) == 0

    reason = (
        F.when(F.isnull("n_loans"), "no_pool")
        .when(has_no_quotes("coupon_bucket"), "coupon_never_quoted")
        .when(has_no_quotes("year_month"), "month_not_quoted")
        .when(F.isnull("price"), "quote_missing")
    )
    with_reason = joined.select(*POOL_KEYS, reason.alias("reason"), "n_loans", "price")
    return with_reason.dropna(subset="reason").fillna(0, "n_loans")
