"""The live counts take messages that come very late, across restarts."""

from geotide.streaming.volume import current_volume, start_cell_hour_volume

HOUR, DAY = 3600, 86400


def test_late_first_copies_count_and_repeated_ones_do_not(spark, tmp_path):
    def land(rows):
        spark.createDataFrame(rows, "post_id long, epoch_s long, lat double, lon double").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")

    def run():
        schema = spark.read.parquet(f"{tmp_path}/in").schema
        start_cell_hour_volume(spark, f"{tmp_path}/in", schema, f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
        return {(r.hour.timestamp() // HOUR): r.n for r in current_volume(spark, f"{tmp_path}/out").collect()}

    place = (40.7, -74.0)
    land([(1, 0, *place), (2, 100 * DAY, *place), (None, 0, *place)])
    land([(3, 10, *place), (2, 100 * DAY, *place)])  # the first copy of 3 comes 100 days after its time
    assert run() == {0: 2, 2400: 1}
    land([(1, 0, *place), (4, 20, *place), (5, 200 * DAY, *place)])
    assert run() == {0: 3, 2400: 1, 4800: 1}
