"""Relative-value trading signals based on the gap between model and market-implied CPR."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_Z_SCALE = 5
DEFAULT_BAND = 2


def implied_cpr(
    mean_cpr: Column, price_z: Column, scale: Column | float = DEFAULT_Z_SCALE
) -> Column:
    """Estimate market-implied CPR from the price z-score; a higher price implies a lower CPR."""
    return mean_cpr - price_z * scale


def signal(cpr_model: Column, cpr_implied: Column) -> Column:
    """Return model CPR minus market-implied CPR."""
    return cpr_model - cpr_implied


def position(disagreement: Column, band: Column | float = DEFAULT_BAND) -> Column:
    """Return 1 (long) for a signal below the no-trade band, -1 (short) above it, else 0 (flat)."""
    return F.when(disagreement < -band, 1).when(disagreement > band, -1).otherwise(0)
