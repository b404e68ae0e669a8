"""Geo-fence zones and the risk score, as column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Zone:
    """An inclusive latitude/longitude box with its zone name and base score."""

    name: str
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float
    base_score: int


# Default geo-fence, in priority order (the first box containing a point wins):
# name, latitude range, longitude range, base score.
DEFAULT_ZONES = (
    Zone("HIGH_RISK", 1.0, 10.0, 100.0, 115.0, 80),
    Zone("HIGH_RISK", 5.0, 15.0, 30.0, 50.0, 75),
    Zone("MEDIUM_RISK", 35.0, 45.0, 25.0, 45.0, 50),
    Zone("MEDIUM_RISK", -35.0, -20.0, 15.0, 35.0, 45),
)
# Zone and base score of a point outside every box.
DEFAULT_ZONE_NAME = "STANDARD"
DEFAULT_BASE_SCORE = 10

# Zones that count as flagged in the fraud summaries.
FLAGGED_ZONES = ("HIGH_RISK", "MEDIUM_RISK")

# Amount factor: 5 points per full 500 of amount, at most 20; score capped at 100.
AMOUNT_STEP = 500
POINTS_PER_STEP = 5
MAX_AMOUNT_FACTOR = 20
MAX_SCORE = 100


def _inside(zone: Zone, lat: Column, lon: Column) -> Column:
    return lat.between(zone.lat_min, zone.lat_max) & lon.between(zone.lon_min, zone.lon_max)


def zone_name(lat: Column, lon: Column, zones=DEFAULT_ZONES, default: str = DEFAULT_ZONE_NAME) -> Column:
    """Name of the first zone whose box contains (lat, lon), edges included."""
    expr = None
    for z in zones:
        expr = (F.when if expr is None else expr.when)(_inside(z, lat, lon), F.lit(z.name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def zone_base_score(lat: Column, lon: Column, zones=DEFAULT_ZONES, default: int = DEFAULT_BASE_SCORE) -> Column:
    """Base score of the first zone whose box contains (lat, lon)."""
    expr = None
    for z in zones:
        expr = (F.when if expr is None else expr.when)(_inside(z, lat, lon), F.lit(z.base_score))
    out = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return out.cast("bigint")


def amount_factor(amount: Column) -> Column:
    """5 points per full 500 of amount, at most 20, whatever the currency."""
    # Decimals round when divided, so the fraction of the amount goes first.
    whole = F.least(F.floor(amount), F.lit(AMOUNT_STEP * MAX_AMOUNT_FACTOR // POINTS_PER_STEP)).cast("bigint")
    return F.floor(whole / AMOUNT_STEP) * POINTS_PER_STEP


def risk_score(base_score: Column, amount: Column) -> Column:
    """Base score plus the amount factor, capped at 100."""
    return F.least(base_score + amount_factor(amount), F.lit(MAX_SCORE).cast("bigint"))


def is_flagged(risk_zone: Column) -> Column:
    """Flagged means an elevated zone: HIGH_RISK or MEDIUM_RISK."""
    return F.coalesce(risk_zone.isin(*FLAGGED_ZONES), F.lit(False))
