"""Cleaning rules of the duration and fare flows.

Each rule is a boolean column that is true when a row passes.  The flows
combine them into one filter, so Catalyst sees a single predicate it can push
into the scan where possible.

Rules, with New York's bounds (``Bounds`` holds others):

* ``null``: every checked column is non-null and no double is NaN.
* ``bad_time``: both time texts parse (``cabmeter.functions.times``), and the pickup lies in the
  period, if one is set.
* ``pickup_box``: pickup latitude in [40.53, 40.88] and longitude in
  [-74.09, -73.72], each value first narrowed to single precision and then
  compared with the decimal bounds.  So latitudes of exactly 40.53 or 40.88
  fail while both longitude edges pass.
* ``distance``: 0.25 <= trip_distance < 31.  The duration flow narrows the value to single precision
  first, so 30.9999999 fails there; the fare flow compares the stored value.
* ``passengers``: 1 <= passenger_count <= 6.
* ``total_amount``: 2.5 < total_amount < 500.
* ``speed``: drop-off strictly after pickup (a positive speed).

The duration flow uses all of them; the fare flow has no time or speed rule.
Drop-off place and fare_amount have no rule, so (0, 0) drop-offs and refunds stay.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.functions.times import parse_trip_time


@dataclass(frozen=True)
class Bounds:
    """Value ranges of both flows: the city's pickup box in degrees, miles, riders and dollars.

    The defaults are New York's; another city or period passes its own.
    """

    latitude: tuple[float, float] = (40.53, 40.88)
    longitude: tuple[float, float] = (-74.09, -73.72)
    distance: tuple[float, float] = (0.25, 31.0)
    passengers: tuple[int, int] = (1, 6)
    total: tuple[float, float] = (2.5, 500.0)
    period: tuple[str, str] | None = None
    """First pickup time, and the time before which pickups lie; any pickup if not set."""


NEW_YORK = Bounds()
RULE_ORDER = ("null", "bad_time", "pickup_box", "distance", "passengers", "total_amount", "speed")


@dataclass(frozen=True)
class TripLayout:
    """Column names of one fleet's trip table."""

    pickup_text: str
    dropoff_text: str
    unchecked: tuple[str, ...] = ()


YELLOW = TripLayout("tpep_pickup_datetime", "tpep_dropoff_datetime")
GREEN = TripLayout("lpep_pickup_datetime", "lpep_dropoff_datetime",
                   unchecked=("ehail_fee", "trip_type"))


def all_of(conds: Iterable[Column]) -> Column:
    """Conjunction of conditions (true for none)."""
    conds = list(conds)
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def complete_rule(df: DataFrame, skip: Iterable[str] = ()) -> Column:
    """True when every column (but ``skip``) is non-null and no double is NaN."""
    skip = set(skip)
    conds = []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        c = F.col(f.name)
        conds.append(c.isNotNull())
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            conds.append(~F.isnan(c))
    return all_of(conds)


def pickup_box_rule(lat: str = "pickup_latitude", lon: str = "pickup_longitude",
                    bounds: Bounds = NEW_YORK) -> Column:
    la = F.col(lat).cast("float")
    lo = F.col(lon).cast("float")
    return ((la >= F.lit(bounds.latitude[0])) & (la <= F.lit(bounds.latitude[1]))
            & (lo >= F.lit(bounds.longitude[0])) & (lo <= F.lit(bounds.longitude[1])))


def distance_rule(col: str = "trip_distance", bounds: Bounds = NEW_YORK) -> Column:
    c = F.col(col)
    return (c >= F.lit(bounds.distance[0])) & (c < F.lit(bounds.distance[1]))


def narrowed_distance_rule(col: str = "trip_distance", bounds: Bounds = NEW_YORK) -> Column:
    """The distance rule on the value narrowed to single precision.

    The slightly wider plain range changes nothing, but reaches the file reader.
    """
    low, high = bounds.distance
    c, narrow = F.col(col), F.col(col).cast("float")
    return ((c >= F.lit(low - 1e-6 * abs(low))) & (c < F.lit(high + 1e-6 * abs(high)))
            & (narrow >= F.lit(low)) & (narrow < F.lit(high)))


def passengers_rule(col: str = "passenger_count", bounds: Bounds = NEW_YORK) -> Column:
    c = F.col(col)
    return (c >= F.lit(bounds.passengers[0])) & (c <= F.lit(bounds.passengers[1]))


def total_amount_rule(col: str = "total_amount", bounds: Bounds = NEW_YORK) -> Column:
    c = F.col(col)
    return (c > F.lit(bounds.total[0])) & (c < F.lit(bounds.total[1]))


def times_rule(layout: TripLayout = YELLOW, bounds: Bounds = NEW_YORK) -> Column:
    pickup = parse_trip_time(layout.pickup_text)
    parsed = pickup.isNotNull() & parse_trip_time(layout.dropoff_text).isNotNull()
    if bounds.period is None:
        return parsed
    first, end = (F.lit(t).cast("timestamp") for t in bounds.period)
    return parsed & (pickup >= first) & (pickup < end)


def positive_duration_rule(layout: TripLayout = YELLOW) -> Column:
    return parse_trip_time(layout.dropoff_text) > parse_trip_time(layout.pickup_text)


FARE_RULES = ("null", "pickup_box", "stored_distance", "passengers", "total_amount")
"""Rules of the fare flow; the duration flow uses those of ``RULE_ORDER``."""


def rule_conditions(df: DataFrame, layout: TripLayout = YELLOW, bounds: Bounds = NEW_YORK) -> dict[str, Column]:
    """Every rule as a plain condition, null where it can't be judged.

    Filters drop rows with a null condition, and plain ranges reach the file reader.
    """
    return {
        "null": complete_rule(df, layout.unchecked),
        "bad_time": times_rule(layout, bounds),
        "pickup_box": pickup_box_rule(bounds=bounds),
        "distance": narrowed_distance_rule(bounds=bounds),
        "stored_distance": distance_rule(bounds=bounds),
        "passengers": passengers_rule(bounds=bounds),
        "total_amount": total_amount_rule(bounds=bounds),
        "speed": positive_duration_rule(layout),
    }


def rule_columns(df: DataFrame, layout: TripLayout = YELLOW, bounds: Bounds = NEW_YORK) -> dict[str, Column]:
    """Every rule as a pass flag for reports; a null result counts as failing."""
    return {k: F.coalesce(v, F.lit(False)) for k, v in rule_conditions(df, layout, bounds).items()}


def duration_rules(df: DataFrame, layout: TripLayout = YELLOW, bounds: Bounds = NEW_YORK) -> Column:
    r = rule_columns(df, layout, bounds)
    return all_of(r[k] for k in RULE_ORDER)


def fare_rules(df: DataFrame, layout: TripLayout = YELLOW, bounds: Bounds = NEW_YORK) -> Column:
    r = rule_columns(df, layout, bounds)
    return all_of(r[k] for k in FARE_RULES)


def clean_for_duration(df: DataFrame, layout: TripLayout = YELLOW, bounds: Bounds = NEW_YORK) -> DataFrame:
    """Rows passing every duration-flow rule, columns unchanged, copies kept."""
    conditions = rule_conditions(df, layout, bounds)
    return df.filter(all_of(conditions[k] for k in RULE_ORDER))


def clean_for_fare(df: DataFrame, layout: TripLayout = YELLOW, bounds: Bounds = NEW_YORK) -> DataFrame:
    """Rows passing the fare-flow rules (no time or speed rule), columns unchanged."""
    conditions = rule_conditions(df, layout, bounds)
    return df.filter(all_of(conditions[k] for k in FARE_RULES))


def clean_green_for_fare(df: DataFrame) -> DataFrame:
    """Fare rules on green trips; the blank e-hail fee and trip type are not checked."""
    return clean_for_fare(df, GREEN)


def first_failing_rule(df: DataFrame, layout: TripLayout = YELLOW, bounds: Bounds = NEW_YORK) -> Column:
    """Name of the first rule a row fails, in ``RULE_ORDER``; null when it passes all."""
    rules = rule_columns(df, layout, bounds)
    expr = None
    for name in RULE_ORDER:
        expr = (F.when(~rules[name], F.lit(name)) if expr is None
                else expr.when(~rules[name], F.lit(name)))
    return expr


def rejected_rows(df: DataFrame, layout: TripLayout = YELLOW, bounds: Bounds = NEW_YORK) -> DataFrame:
    """Rows the duration flow rejects, with the first failing rule as ``reason``."""
    return (df.withColumn("reason", first_failing_rule(df, layout, bounds))
            .filter(F.col("reason").isNotNull()))


def rule_report(df: DataFrame, layout: TripLayout = YELLOW, bounds: Bounds = NEW_YORK) -> DataFrame:
    """Rows failing each rule, and rows kept by each flow, in one aggregation pass.

    A row counts for every rule it fails, whatever else it fails.
    """
    rules = rule_columns(df, layout, bounds)
    kept_fare = all_of(rules[k] for k in FARE_RULES)
    kept_duration = all_of(rules[k] for k in RULE_ORDER)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(~rules[name]).alias(name) for name in RULE_ORDER]
    aggs += [F.count_if(kept_duration).alias("kept_duration"),
             F.count_if(kept_fare).alias("kept_fare")]
    wide = df.agg(*aggs)
    names = list(RULE_ORDER) + ["kept_duration", "kept_fare"]
    stacked = wide.select(
        F.col("__rows"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("failing"))
                            for n in names])).alias("r"))
    return stacked.select(
        F.col("r.rule").alias("rule"),
        F.col("r.failing").cast("bigint").alias("failing"),
        F.try_divide(F.col("r.failing").cast("double"), F.col("__rows").cast("double")).alias("share"),
    )


def as_numbers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """The columns as doubles; text that isn't a number becomes null."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in columns})
