import pytest

from baobab.plans import weather as jobs
from baobab.plans import weather_sql as sql
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    ("clean_weather", sql.CLEAN_WEATHER_SQL, ["station_id", "obs_date"]),
    ("weather_calendar_gaps", sql.WEATHER_CALENDAR_GAPS_SQL, ["station_id", "missing_date"]),
    ("weather_forward_fill", sql.WEATHER_FORWARD_FILL_SQL, ["station_id", "obs_date"]),
    ("weather_rolling_means", sql.WEATHER_ROLLING_MEANS_SQL, ["station_id", "obs_date"]),
    ("weather_seasonal_profile", sql.WEATHER_SEASONAL_PROFILE_SQL, ["station_id", "month"]),
    ("weather_describe", sql.WEATHER_DESCRIBE_SQL, ["column_name"]),
    ("weather_anomalies", sql.WEATHER_ANOMALIES_SQL, ["station_id", "obs_date"]),
    ("weather_station_quality", sql.WEATHER_STATION_QUALITY_SQL, ["station_id"]),
    ("station_sensor_audit", sql.STATION_SENSOR_AUDIT_SQL, ["station_id", "instrument"]),
    ("station_flatten", sql.STATION_FLATTEN_SQL, ["station_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, query, keys):
    data_dir = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, data_dir)
    expected = duckdb_frame(query, data_dir)
    assert_same_rows(got, expected, keys, rel=1e-9, abs_=1e-9)


def test_interpolation_small_case(spark):
    """Gap rules on a hand-made series: limit 5, leading gap empty, trailing gap repeats the last value."""
    import datetime

    from pyspark.sql import functions as F

    base = datetime.date(2024, 1, 1)
    temps = [None, 0.0, None, None, None, None, None, None, 8.0, 9.0, None, None, None, None, None, None, None]
    rows = [(1, (base + datetime.timedelta(days=i)).isoformat(), t, 50.0, 0.0, 1.0) for i, t in enumerate(temps)]
    df = spark.createDataFrame(rows, "station_id long, obs_date string, temp_c double, humidity_pct double, precip_mm double, wind_ms double")
    out = jobs.clean_series(df.withColumn("obs_date", F.to_date("obs_date"))).orderBy("obs_date").toPandas()
    got = [None if v != v else v for v in out["temp_c"].tolist()]
    ramp = [8.0 * k / 7 for k in range(1, 6)]
    expected = [None, 0.0, *ramp, None, 8.0, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0, None, None]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert (g is None and e is None) or abs(g - e) < 1e-12
    assert out["temp_missing"].sum() == 14


def test_clean_series_is_stored_once_unless_asked(spark, data_root, tmp_path):
    publish = lambda **how: jobs.publish_clean_weather(spark, f"{data_root}/odd", str(tmp_path / "clean"), **how)
    first, again, new = publish(), publish(), publish(overwrite=True)
    assert first.inputFiles() == again.inputFiles() and not set(first.inputFiles()) & set(new.inputFiles())
    assert first.count() == new.count() > 0
    assert publish().inputFiles() == new.inputFiles()


def test_instruments_are_counted_exactly(spark):
    from pyspark.sql import functions as F

    from baobab.functions.arrays import count_in

    rows = [(["barometre", "pluviometre", "pluviometre", None],), (["Pluviometre"],), ([],), (None,)]
    data = spark.createDataFrame(rows, "sensors array<string>")
    assert [r["n"] for r in data.select(count_in("sensors", "pluviometre").alias("n")).collect()] == [2, 0, 0, 0]
    assert data.select(count_in("sensors", F.lit("barometre")).alias("n")).first()["n"] == 1


def test_days_are_dealt_to_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(jobs, "TASK_DAYS", 100)
    days = spark.range(20).selectExpr("id AS station_id", "explode(sequence(DATE'2024-01-01', DATE'2024-01-30')) AS obs_date")
    days = days.selectExpr("*", "20D AS temp_c", "50D AS humidity_pct", "0D AS precip_mm", "1D AS wind_ms")
    cleaned = jobs.clean_series(days.where("day(obs_date) != 10"))
    assert cleaned.rdd.getNumPartitions() == 6
    assert cleaned.where("temp_missing AND temp_c = 20 AND day(obs_date) = 10").count() == 20 and cleaned.count() == 600


def test_copies_of_readings_are_looked_for_in_bounded_tasks(spark, monkeypatch, tmp_path):
    from pyspark.sql import functions as F

    from baobab import session
    from baobab.sources.tables import weather_daily

    monkeypatch.setattr(session, "TASK_ROWS", 100)
    days = spark.range(600).selectExpr("id % 20 AS station_id", "string(date_add(DATE'2024-01-01', int(id / 20))) AS obs_date", "20D AS temp_c")
    days.union(days.where("station_id = 3")).coalesce(1).write.parquet(f"{tmp_path}/weather_daily.parquet")
    found = weather_daily(spark, str(tmp_path))
    tasks = found.groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 600 and len(tasks) == 7
