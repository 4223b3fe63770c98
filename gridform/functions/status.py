"""Categorization of race outcomes from the free-text status."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MECHANICAL = "Mechanical"
OTHER_RETIREMENT = "Other DNF"

# Keywords for each status category. Categories are matched in order.
STATUS_KEYWORDS = {
    "Finished": ("finished", "lap"),
    "Crash": ("accident", "collision", "damage", "front wing", "spun off"),
    MECHANICAL: (
        "battery",
        "brakes",
        "cooling",
        "differential",
        "driveshaft",
        "electrical",
        "electronics",
        "engine",
        "exhaust",
        "fuel",
        "gearbox",
        "hydraulics",
        "leak",
        "mechanical",
        "oil",
        "overheating",
        "power",
        "puncture",
        "radiator",
        "rear wing",
        "steering",
        "suspension",
        "throttle",
        "transmission",
        "turbo",
        "tyre",
        "undertray",
        "vibrations",
        "water",
        "wheel",
    ),
}


def status_category(status: Column) -> Column:
    """Return the first category with a keyword anywhere in the status (case-insensitive), or 'Other DNF'."""
    text = F.lower(status)
    matches = [
        F.when(text.rlike("|".join(keywords)), category)
        for category, keywords in STATUS_KEYWORDS.items()
    ]
    return F.coalesce(*matches, F.lit(OTHER_RETIREMENT))
