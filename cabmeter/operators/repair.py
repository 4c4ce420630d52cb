"""Repairing trips that cleaning would reject only for their form.

Two faults are put right: times in another common notation or with stray white space, and
coordinates that changed places.  Everything else, such as an impossible date, stays as
delivered, so repairing a repaired table changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.times import parse_trip_time
from cabmeter.operators.cleaning import YELLOW, TripLayout

_CLOCK = r"[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$"
YEAR_FIRST = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]" + _CLOCK
MONTH_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} " + _CLOCK
WHITE_SPACE = " \t\r\n"


def repaired_time(text: str) -> Column:
    """The time as ``yyyy-MM-dd HH:mm:ss`` without a fraction, or the text itself if it names no real time."""
    t = F.btrim(F.col(text), F.lit(WHITE_SPACE))
    clock = t.substr(12, 8)
    written = F.when(t.rlike(YEAR_FIRST), F.concat_ws(" ", t.substr(1, 10), clock)).when(
        t.rlike(MONTH_FIRST), F.concat(t.substr(7, 4), F.lit("-"), t.substr(1, 2), F.lit("-"), t.substr(4, 2), F.lit(" "), clock))
    return F.when(parse_trip_time(written).isNotNull(), written).otherwise(F.col(text))


def repairs(layout: TripLayout = YELLOW) -> dict[str, Column]:
    """The repaired value of every column that a repair can change."""
    found = {text: repaired_time(text) for text in (layout.pickup_text, layout.dropoff_text)}
    for end in ("pickup", "dropoff"):
        lat, lon = F.col(f"{end}_latitude"), F.col(f"{end}_longitude")
        swapped = (lat < 0) & (lon > 0) & ~F.isnan(lon)
        found[f"{end}_latitude"] = F.when(swapped, lon).otherwise(lat)
        found[f"{end}_longitude"] = F.when(swapped, lat).otherwise(lon)
    return found


def repair_trips(trips: DataFrame, layout: TripLayout = YELLOW) -> DataFrame:
    """All rows with repaired values, and ``repaired``: whether any value changed."""
    new = repairs(layout)
    changed = F.lit(False)
    for name, value in new.items():
        changed = changed | ~value.eqNullSafe(F.col(name))
    return trips.select(*(new.get(c, F.col(c)).alias(c) for c in trips.columns), changed.alias("repaired"))


def repair_log(trips: DataFrame, layout: TripLayout = YELLOW) -> DataFrame:
    """One row per changed value: trip_id, column, old_value and new_value, as texts."""
    entries = F.array(*(F.struct(F.lit(name).alias("column"), F.col(name).cast("string").alias("old_value"),
                                 value.cast("string").alias("new_value")) for name, value in repairs(layout).items()))
    changed = F.filter(entries, lambda e: ~e["old_value"].eqNullSafe(e["new_value"]))
    return trips.select("trip_id", F.explode(changed).alias("e")).select("trip_id", "e.*")
