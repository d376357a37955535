"""Per-permit disruption points and the promoter sector.

Points are exact decimals (one decimal place) so that street totals are exact sums; callers cast
to double only on output.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

POINTS_TYPE = "decimal(3,1)"

# Points by work category; any other value, or NULL, scores 0.
CATEGORY_POINTS: dict[str, str] = {
    "Major": "5",
    "Immediate - urgent": "4",
    "Immediate - emergency": "4",
    "Standard": "2",
    "HS2 (Highway)": "2",
    "Minor": "1",
}
TTRO_POINTS = "0.5"          # is_ttro_required = 'Yes'
TRAFFIC_SENSITIVE_POINTS = "0.5"  # is_traffic_sensitive = 'Yes'

# Points by traffic management type; NULL scores as some_carriageway_incursion, others 0.
TRAFFIC_MANAGEMENT_POINTS: dict[str, str] = {
    "road_closure": "2",
    "contra_flow": "2",
    "lane_closure": "2",
    "convoy_workings": "2",
    "multi_way_signals": "2",
    "two_way_signals": "2",
    "give_and_take": "1",
    "stop_go_boards": "1",
    "priority_working": "1",
    "some_carriageway_incursion": "0.5",
}
TRAFFIC_MANAGEMENT_NULL_POINTS = "0.5"

# Property bands: (inclusive upper limit of linked properties, points); above the last, 1.6.
PROPERTY_BANDS: tuple[tuple[int, str], ...] = (
    (5, "0.2"), (10, "0.4"), (25, "0.6"), (50, "0.8"), (100, "1.0"), (200, "1.2"), (500, "1.4"),
)
PROPERTY_TOP_POINTS = "1.6"

# Sector of a promoter: the first licence column that is not NULL, in this order.
SECTOR_ORDER: tuple[tuple[str, str], ...] = (
    ("ofcom_licence", "Telecoms"),
    ("ofgem_electricity_licence", "Electricity"),
    ("ofgem_gas_licence", "Gas"),
    ("ofwat_licence", "Water"),
)
OTHER_SECTOR = "Other"
SECTORS: tuple[str, ...] = tuple(s for _, s in SECTOR_ORDER) + (OTHER_SECTOR,)


def _points(value: str) -> Column:
    return F.lit(Decimal(value)).cast(POINTS_TYPE)


def _lookup(c: Column, table: dict[str, str]) -> Column:
    by_points: dict[str, list[str]] = {}
    for key, pts in table.items():
        by_points.setdefault(pts, []).append(key)
    expr = None
    for pts, keys in by_points.items():
        cond = c.isin(*keys)
        expr = F.when(cond, _points(pts)) if expr is None else expr.when(cond, _points(pts))
    return expr


def category_points(work_category: Column) -> Column:
    return _lookup(work_category, CATEGORY_POINTS).otherwise(_points("0"))


def flag_points(flag: Column, points: str) -> Column:
    return F.when(flag == F.lit("Yes"), _points(points)).otherwise(_points("0"))


def traffic_management_points(tm_ref: Column) -> Column:
    return (
        F.when(tm_ref.isNull(), _points(TRAFFIC_MANAGEMENT_NULL_POINTS))
        .otherwise(_lookup(tm_ref, TRAFFIC_MANAGEMENT_POINTS).otherwise(_points("0")))
    )


def property_band_points(uprn_count: Column) -> Column:
    """Points of the property band; a NULL count is treated as 0 properties."""
    n = F.coalesce(uprn_count, F.lit(0))
    expr = None
    for limit, pts in PROPERTY_BANDS:
        expr = F.when(n <= limit, _points(pts)) if expr is None else expr.when(n <= limit, _points(pts))
    return expr.otherwise(_points(PROPERTY_TOP_POINTS))


def works_points(work_category: Column, ttro: Column, sensitive: Column, tm_ref: Column) -> Column:
    """The four per-permit components that do not depend on the street's property count."""
    return (
        category_points(work_category)
        + flag_points(ttro, TTRO_POINTS)
        + flag_points(sensitive, TRAFFIC_SENSITIVE_POINTS)
        + traffic_management_points(tm_ref)
    ).cast("decimal(4,1)")


def promoter_sector(ofcom: Column, electricity: Column, gas: Column, water: Column) -> Column:
    """Telecoms, Electricity, Gas, Water or Other: the first licence present (any text counts)."""
    return (
        F.when(ofcom.isNotNull(), F.lit("Telecoms"))
        .when(electricity.isNotNull(), F.lit("Electricity"))
        .when(gas.isNotNull(), F.lit("Gas"))
        .when(water.isNotNull(), F.lit("Water"))
        .otherwise(F.lit(OTHER_SECTOR))
    )

