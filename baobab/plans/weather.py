"""Weather station jobs: the daily series cleaned, gaps found, smoothed and summarised.

Every window is partitioned by station and ordered by day.  A station's series
is bounded by the calendar (a few thousand days), so each window task holds
one station's days however many stations the network grows to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baobab.functions.arrays import count_in
from baobab.functions.structs import flatten_columns
from baobab.session import input_fingerprint, work_dir
from baobab.sources.files import code_digest, publish_parquet
from baobab.sources.tables import read_table, table_path, weather_daily

VALUE_COLUMNS = ("temp_c", "humidity_pct", "precip_mm", "wind_ms")
# Plausible air temperatures (degrees C); readings outside are sensor errors or the -99 code.
TEMP_RANGE = (0.0, 50.0)
# Longest run of missing days that interpolation fills.
FILL_LIMIT = 5
# Days that one task should hold.
TASK_DAYS = 100_000


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_daily(spark, data_dir).where(F.col("obs_date").isNotNull() & F.col("station_id").isNotNull())


def deal_days(df: DataFrame, days: int, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` to as many tasks as ``days`` rows need.

    Readings compress so well that Spark, going by their size, would give them all to a few tasks.
    """
    return df.repartition(max(1, -(-days // TASK_DAYS)), *keys)


def calendar_spine(df: DataFrame, key: str, day: str) -> DataFrame:
    """One row per key and calendar day between the key's first and last day."""
    span = df.groupBy(key).agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    return span.select(key, F.explode(F.sequence("_lo", "_hi")).alias(day))


def interpolate_in_days(value: str, key: str, day: str, limit: int) -> Column:
    """Straight-line fill in elapsed days between the nearest known values, first ``limit`` days of a gap only.

    Leading gaps stay empty; a trailing gap repeats the last value for its
    first ``limit`` days.  Requires one row per calendar day.
    """
    # Both anchors use running frames (one ascending, one descending), which
    # Spark updates incrementally; a frame reaching to the end of the
    # partition would be recomputed for every row.
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(key).orderBy(F.col(day).desc()).rowsBetween(Window.unboundedPreceding, 0)
    v = F.col(value)
    known_day = F.when(v.isNotNull(), F.col(day))
    prev_v, prev_d = F.last(v, True).over(before), F.last(known_day, True).over(before)
    next_v, next_d = F.last(v, True).over(after), F.last(known_day, True).over(after)
    gap_pos = F.datediff(F.col(day), prev_d)
    span = F.datediff(next_d, prev_d)
    interp = prev_v + (next_v - prev_v) * gap_pos / span
    filled = F.when(next_v.isNotNull(), interp).otherwise(prev_v)
    return F.when(v.isNotNull(), v).when(prev_v.isNotNull() & (gap_pos <= limit), filled)


def clean_series(df: DataFrame) -> DataFrame:
    """Blank impossible temperatures, fill the calendar, flag gaps and interpolate short gaps."""
    lo, hi = TEMP_RANGE
    valid = df.withColumn("temp_c", F.when(F.col("temp_c").between(lo, hi), F.col("temp_c")))
    spine = calendar_spine(valid, "station_id", "obs_date")
    days, keys = spine.count(), ["station_id", "obs_date"]
    full = deal_days(spine, days, *keys).join(deal_days(valid, days, *keys), keys, "left")
    full = deal_days(full, days, "station_id").withColumn("temp_missing", F.col("temp_c").isNull())
    return full.select(
        "station_id",
        "obs_date",
        interpolate_in_days("temp_c", "station_id", "obs_date", FILL_LIMIT).alias("temp_c"),
        interpolate_in_days("humidity_pct", "station_id", "obs_date", FILL_LIMIT).alias("humidity_pct"),
        "precip_mm",
        "wind_ms",
        "temp_missing",
    )


def publish_clean_weather(spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Store the cleaned series as Parquet, once for each state of the readings, and return the stored copy."""
    key = f"{input_fingerprint(spark, table_path(data_dir, 'weather_daily'))}-{code_digest(clean_series, interpolate_in_days, deal_days)}"
    return publish_parquet(clean_series(_daily(spark, data_dir)), out_dir or f"{work_dir(spark)}/clean_weather/{key}", overwrite)


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned daily series per station (full calendar, gaps flagged, short gaps interpolated)."""
    return publish_clean_weather(spark, data_dir)


def weather_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days absent from each station's file between its first and last day."""
    d = _daily(spark, data_dir).select("station_id", "obs_date")
    spine = calendar_spine(d, "station_id", "obs_date")
    return spine.join(d, ["station_id", "obs_date"], "left_anti").select("station_id", F.col("obs_date").alias("missing_date"))


def weather_forward_fill(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Wind speed carried forward from the latest of the previous ``limit`` rows."""
    d = _daily(spark, data_dir)
    w = Window.partitionBy("station_id").orderBy("obs_date").rowsBetween(-limit, 0)
    return d.select("station_id", "obs_date", F.last("wind_ms", True).over(w).alias("wind_ms_filled"))


def weather_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7-day and centred 30-day mean temperature of the cleaned series (complete windows only)."""
    c = clean_weather(spark, data_dir)
    c = deal_days(c.select("station_id", "obs_date", "temp_c"), c.count(), "station_id")
    base = Window.partitionBy("station_id").orderBy("obs_date")
    trailing, centred = base.rowsBetween(-6, 0), base.rowsBetween(-15, 14)
    t = F.col("temp_c")
    return c.select(
        "station_id",
        "obs_date",
        F.when(F.count(t).over(trailing) == 7, F.avg(t).over(trailing)).alias("temp_trailing_7"),
        F.when(F.count(t).over(centred) == 30, F.avg(t).over(centred)).alias("temp_centred_30"),
    )


def weather_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid temperature and average yearly rainfall per station and calendar month."""
    d = _daily(spark, data_dir)
    lo, hi = TEMP_RANGE
    years = d.groupBy("station_id").agg(F.count_distinct(F.year("obs_date")).alias("n_years"))
    monthly = d.groupBy("station_id", F.month("obs_date").alias("month")).agg(
        F.avg(F.when(F.col("temp_c").between(lo, hi), F.col("temp_c"))).alias("mean_temp"),
        F.sum("precip_mm").alias("rain"),
    )
    return monthly.join(years, "station_id").select(
        "station_id", F.col("month").cast("int"), "mean_temp", (F.col("rain") / F.col("n_years")).alias("rain_per_year")
    )


def weather_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each reading, all rows as stored."""
    raw = read_table(spark, data_dir, "weather_daily")
    long = raw.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("x")) for c in VALUE_COLUMNS])))
    x = F.col("x")
    return long.groupBy("column_name").agg(
        F.count(x).cast("bigint").alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.percentile(x, F.lit(0.25)).alias("q1"),
        F.median(x).alias("median"),
        F.percentile(x, F.lit(0.75)).alias("q3"),
        F.max(x).alias("max"),
    )


def station_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station register with nested records flattened to one column per leaf field."""
    st = read_table(spark, data_dir, "weather_stations")
    flat = st.select(*flatten_columns(st.schema))
    return flat.select(
        "station_id", "station_name", "station_region", "station_coord_lat", "station_coord_lon", "elevation_m", "sensors"
    )


def weather_anomalies(spark: SparkSession, data_dir: str, deviations: float = 3.0) -> DataFrame:
    """Days whose cleaned temperature is far from the station's usual one for that month, by robust standard deviations."""
    month, station = Window.partitionBy("station_id", F.month("obs_date")), Window.partitionBy("station_id")
    days = clean_weather(spark, data_dir).select("station_id", "obs_date", "temp_c", "temp_missing")
    days = deal_days(days, days.count(), "station_id")
    days = days.withColumn("profile_temp", F.avg(F.when(~F.col("temp_missing"), F.col("temp_c"))).over(month))
    days = days.withColumn("departure", F.col("temp_c") - F.col("profile_temp"))
    days = days.withColumn("_middle", F.median("departure").over(station))
    spread = 1.4826 * F.median(F.abs(F.col("departure") - F.col("_middle"))).over(station)
    days = days.withColumn("robust_sd", spread).drop("_middle")
    return days.where((F.abs("departure") > deviations * F.col("robust_sd")) & (F.col("departure") != 0))


# What each instrument measures.
INSTRUMENTS = {"thermometre": "temp_c", "hygrometre": "humidity_pct", "pluviometre": "precip_mm", "anemometre": "wind_ms"}


def station_sensor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments in each station's register against the readings that it sends.

    One row per station in either table and known instrument.  An instrument is
    consistent if it is listed and has readings, or neither.
    """
    register = read_table(spark, data_dir, "weather_stations")
    listed = register.select("station_id", *(count_in("sensors", name).alias(f"listed_{name}") for name in INSTRUMENTS))
    valid = weather_daily(spark, data_dir).withColumn("temp_c", F.when(F.col("temp_c").between(*TEMP_RANGE), F.col("temp_c")))
    sent = valid.groupBy("station_id").agg(*(F.count(column).alias(f"sent_{name}") for name, column in INSTRUMENTS.items()))
    both = listed.join(sent, "station_id", "full").fillna(0)
    each = [F.struct(F.lit(n).alias("instrument"), F.col(f"listed_{n}").alias("times_listed"), F.col(f"sent_{n}").alias("n_readings")) for n in INSTRUMENTS]
    return both.select("station_id", F.inline(F.array(*each))).withColumns(
        {"repeated": F.col("times_listed") > 1, "consistent": (F.col("times_listed") > 0) == (F.col("n_readings") > 0)}
    )


def weather_station_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is absent, missing or impossible in each station's series, its longest outage, and what cleaning can't repair."""
    readings = weather_daily(spark, data_dir)
    known = readings.where(F.col("obs_date").isNotNull())
    sent = readings.groupBy("station_id").agg(F.count_distinct("obs_date").alias("present"))
    counted = known.groupBy("station_id").agg(
        F.count_if(~F.col("temp_c").between(*TEMP_RANGE)).alias("n_impossible"), F.count("humidity_pct").alias("humidity"), F.count("wind_ms").alias("wind")
    )
    days = clean_weather(spark, data_dir)
    cleaned = days.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if("temp_missing").alias("n_no_temp"), F.count_if(F.col("temp_c").isNull()).alias("n_unrepaired")
    )
    # Days of one outage are as far from the calendar's start as from the number of missing days before them.
    order = Window.partitionBy("station_id").orderBy("obs_date")
    missing = days.where("temp_missing").withColumn("run", F.date_sub("obs_date", F.row_number().over(order)))
    runs = missing.groupBy("station_id", "run").agg(F.count(F.lit(1)).alias("length"), F.min("obs_date").alias("start"))
    longest = runs.groupBy("station_id").agg(F.min(F.struct((-F.col("length")).alias("less"), "start")).alias("worst"))
    every = sent.join(counted, "station_id", "left").join(cleaned, "station_id", "left").join(longest, "station_id", "left").fillna(0)
    return every.select(
        "station_id",
        "n_days",
        (F.col("n_days") - F.col("present")).alias("n_absent"),
        "n_impossible",
        "n_no_temp",
        (F.col("n_days") - F.col("humidity")).alias("n_no_humidity"),
        (F.col("n_days") - F.col("wind")).alias("n_no_wind"),
        "n_unrepaired",
        F.coalesce(-F.col("worst.less"), F.lit(0)).cast("bigint").alias("longest_outage"),
        F.col("worst.start").alias("outage_start"),
    )
