"""Delivered comma-separated files, cleaning bounds of other cities, and exact splits."""

from cabmeter.operators import cleaning
from cabmeter.sources.tables import read_trips_csv, read_yellow


def test_inferred_types_keep_the_same_trips(spark, small, tmp_path):
    trips = read_yellow(spark, small)
    path = str(tmp_path / "delivery")
    trips.write.csv(path, header=True, nullValue="\\N", ignoreLeadingWhiteSpace=False,
                    ignoreTrailingWhiteSpace=False)
    read = read_trips_csv(spark, path, infer_schema=True, null_value="\\N")
    assert dict(read.dtypes)["tpep_pickup_datetime"] == "string"
    kept = cleaning.clean_for_duration(read).select("trip_id")
    expected = cleaning.clean_for_duration(trips).select("trip_id")
    assert kept.exceptAll(expected).isEmpty() and expected.exceptAll(kept).isEmpty()


def test_other_bounds_keep_other_trips(spark, small):
    trips = read_yellow(spark, small)
    short = cleaning.Bounds(distance=(0.25, 2.0))
    kept = cleaning.clean_for_fare(trips, bounds=short)
    assert kept.count() == cleaning.clean_for_fare(trips).filter("trip_distance < 2").count() > 0
