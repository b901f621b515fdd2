"""Helpers for writing the check SQL (DuckDB dialect) that states what a report returns."""


def round2(expr: str) -> str:
    """Round a double to two decimals, halves away from zero on its shortest decimal form."""
    return f"CAST(ROUND(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE)"


def pct(num: str, den: str) -> str:
    """round(100 * num / den, 2), null on a zero or null denominator."""
    return round2(f"100.0 * ({num}) / NULLIF({den}, 0)")


RENEWABLE = "(OffshoreWindCapacity + OnshoreWindCapacity + SolarPowerCapacity)"
THERMAL = "(CapacityGe100MW + CapacityLt100MW)"
TOTAL5 = "(CapacityGe100MW + CapacityLt100MW + OffshoreWindCapacity + OnshoreWindCapacity + SolarPowerCapacity)"
COMPLETE5 = (
    "CapacityGe100MW IS NOT NULL AND CapacityLt100MW IS NOT NULL AND OffshoreWindCapacity IS NOT NULL "
    "AND OnshoreWindCapacity IS NOT NULL AND SolarPowerCapacity IS NOT NULL"
)
