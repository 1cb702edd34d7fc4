"""The standard point names and their engineering units. Units are labels; nothing is converted."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard point names by unit. kWh_rec measures energy but is labelled kilowatts because
# downstream consumers of the exports expect that; use an override to change it.
POINTS_BY_UNIT = {
    "amperes": ("Current", "Current_A", "Current_B", "Current_C"),
    "hertz": ("Frequency",),
    "no-units": ("PF", "PF_A", "PF_B", "PF_C"),
    "volts": (
        "Volts_AB",
        "Volts_AN",
        "Volts_BC",
        "Volts_BN",
        "Volts_CA",
        "Volts_CN",
        "Volts_LL",
        "Volts_LN",
    ),
    "kilovolt-amperes-reactive": ("kVAR", "kVAR_Demand"),
    "kilovolt-amperes": ("kVA", "kVA_Demand"),
    "kilowatts": ("kW", "kW_A", "kW_B", "kW_C", "kWh_rec"),
    "kilowatt-hours": ("kWh",),
    "degrees-fahrenheit": ("Temperature",),
    "cubic-feet-per-hour": ("GasFlowRate_Unscaled",),
    "cubic-feet": ("GasFlowTotal_Unscaled",),
    "us-gallons-per-minute": ("WaterFlowRate",),
    "us-gallons": ("WaterFlowTotal", "water_volume_accumulator"),
}
STANDARD_UNITS = {
    point: unit for unit, points in POINTS_BY_UNIT.items() for point in points
}


def standard_units_map() -> Column:
    """Return ``STANDARD_UNITS`` as a constant map column, so unit lookups need no join."""
    return F.str_to_map(F.lit(",".join(map(":".join, STANDARD_UNITS.items()))))


def standard_units(point_name: Column) -> Column:
    """Look up the standard units by exact point name; null if the name is unknown."""
    return F.try_element_at(standard_units_map(), point_name)


def is_unknown_point(point_name: Column) -> Column:
    """Check whether a point name has no exact match among the standard names."""
    return ~point_name.isin(*STANDARD_UNITS)
