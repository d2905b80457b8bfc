"""Meter jobs over nested readings (``meter_readings``) and raw reading lines (``meter_lines``).

Each job is a function of ``(spark, data_dir)`` returning a DataFrame. SQL
constants beside a job state the same result in DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlog.functions import epoch_to_timestamp, floor_epoch, minute_energy_kwh, unmetered_wh, utc_date, utc_hour
from gridlog.functions import utc_date_text, utc_time_text
from gridlog.operators import flatten
from gridlog.operators import meter as ops
from gridlog.operators.merge import merge_deliveries, merge_latest, reading_versions, upsert_rows
from gridlog.operators import validation as checks
from gridlog.session import checkpoint_dir, read_table, work_path
from gridlog.sources import files
from gridlog.sources.meter_json import split_meter_lines


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def _settled(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.settled(_readings(spark, data_dir))


# DuckDB: the settled readings (one per meter and minute, greatest by the ranking order).
_SETTLED = """
SELECT meter_id, time, Voltage AS voltage, "global".active_power AS ap, "global".intensity AS intensity,
       "global".reactive_power AS rp, submetering.submeter_1 AS s1, submetering.submeter_2 AS s2,
       submetering.submeter_3 AS s3
FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, time ORDER BY
        "global".active_power DESC NULLS LAST, "global".intensity DESC NULLS LAST,
        "global".reactive_power DESC NULLS LAST, Voltage DESC NULLS LAST, submetering.submeter_1 DESC NULLS LAST,
        submetering.submeter_2 DESC NULLS LAST, submetering.submeter_3 DESC NULLS LAST) AS rn
      FROM meter_readings) WHERE rn = 1
"""
_DATE = "(DATE '1970-01-01' + CAST(floor({e} / 86400) AS INTEGER))"
_TS = "make_timestamp(CAST({e} AS BIGINT) * 1000000)"


# --------------------------------------------------------- reshaping jobs ---

def split_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's epoch split into UTC date text and time-of-day text."""
    r = _readings(spark, data_dir)
    return r.select("meter_id", F.col("time").alias("epoch"), utc_date_text("time").alias("date"),
                    utc_time_text("time").alias("time"))


SPLIT_DATE_TIME_SQL = f"""
SELECT meter_id, time AS epoch, strftime({_TS.format(e='time')}, '%Y-%m-%d') AS date,
       strftime({_TS.format(e='time')}, '%H:%M:%S') AS time FROM meter_readings
"""


def unmetered_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's active energy in Wh that no sub-meter sees."""
    r = _readings(spark, data_dir)
    return r.select("meter_id", "time", unmetered_wh("global.active_power", "submetering.submeter_1",
                                                      "submetering.submeter_2", "submetering.submeter_3")
                    .alias("unmetered_wh"))


UNMETERED_ENERGY_SQL = """
SELECT meter_id, time, "global".active_power * 1000 / 60 - submetering.submeter_1 - submetering.submeter_2
       - submetering.submeter_3 AS unmetered_wh FROM meter_readings
"""

_FLAT_SQL = f"""
SELECT meter_id, Voltage, strftime({_TS.format(e='time')}, '%H:%M:%S') AS time,
       strftime({_TS.format(e='time')}, '%Y-%m-%d') AS date,
       "global".active_power AS global_active_power, "global".intensity AS global_intensity,
       "global".reactive_power AS global_reactive_power, submetering.submeter_1 AS submetering_1,
       submetering.submeter_2 AS submetering_2, submetering.submeter_3 AS submetering_3
FROM meter_readings
"""


def meter_flatten(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Nested readings to the flat ten-column table, written as Parquet and read back."""
    out = out or work_path(spark, "meter-flat")
    flat = flatten.flatten_meter(_readings(spark, data_dir))
    files.write_parquet(flat, out)
    return flatten.assert_columns(files.read_parquet(spark, out), flatten.FLAT_METER_COLUMNS)


METER_FLATTEN_SQL = _FLAT_SQL


def meter_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings in the described target schema: renamed, typed and ordered columns."""
    return flatten.conform_meter(flatten.flatten_meter(_readings(spark, data_dir)))


METER_CONFORM_SQL = f"""
SELECT meter_id, date, time, global_active_power, global_reactive_power, Voltage AS voltage, global_intensity,
       submetering_1 AS sub_metering_1, submetering_2 AS sub_metering_2, submetering_3 AS sub_metering_3
FROM ({_FLAT_SQL})
"""


def object_store_export(spark: SparkSession, data_dir: str, uri: str | None = None, fmt: str = "parquet",
                        partition_by: tuple[str, ...] = ("date",)) -> DataFrame:
    """Exports the conformed table as a part-file dataset to ``uri`` and reads it back.

    The copy must hold the same rows as a multiset; a rerun replaces earlier output.
    """
    uri = uri or work_path(spark, "meter-export")
    table = flatten.conform_meter(flatten.flatten_meter(_readings(spark, data_dir)))
    files.export_dataset(table, uri, fmt=fmt, partition_by=list(partition_by))
    copy = files.read_dataset(spark, uri, table, fmt=fmt)
    checks.assert_same_rows(table, copy, f"export to {uri}")
    return copy


def jdbc_load(spark: SparkSession, data_dir: str, url: str, table: str = "meter_readings_flat",
              properties: dict | None = None) -> DataFrame:
    """Loads the conformed table into a database table (replacing its rows) and checks it read back."""
    conformed = flatten.conform_meter(flatten.flatten_meter(_readings(spark, data_dir)))
    files.write_jdbc(conformed, url, table, properties, mode="overwrite")
    copy = files.read_jdbc(spark, url, table, properties).select(*conformed.columns)
    checks.assert_same_rows(conformed, copy, f"database table {table}")
    return copy


# --------------------------------------------------------------- checks ---

def check_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings breaking each named value rule, over the whole table."""
    return checks.check_values(_readings(spark, data_dir), checks.meter_rules())


CHECK_VALUES_SQL = """
WITH r AS (SELECT Voltage AS v, time, "global".active_power AS ap, submetering.submeter_1 AS s1,
                  submetering.submeter_2 AS s2, submetering.submeter_3 AS s3 FROM meter_readings)
SELECT 'voltage_positive' AS rule, count(*) FILTER (WHERE NOT coalesce(v > 0, false)) AS broken, count(*) AS rows FROM r
UNION ALL SELECT 'time_on_minute', count(*) FILTER (WHERE NOT coalesce(((time % 60) + 60) % 60 = 0, false)), count(*) FROM r
UNION ALL SELECT 'power_nonnegative', count(*) FILTER (WHERE NOT coalesce(ap >= 0, false)), count(*) FROM r
UNION ALL SELECT 'submeters_nonnegative', count(*) FILTER (WHERE NOT coalesce(s1 >= 0 AND s2 >= 0 AND s3 >= 0, false)),
  count(*) FROM r
UNION ALL SELECT 'submeters_within_total', count(*) FILTER (WHERE NOT coalesce(s1 + s2 + s3 <= ap * 1000 / 60, false)),
  count(*) FROM r
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaf column of the log and meter tables: dotted path, position, type and non-NULL count."""
    return checks.profile_columns({"access_log": read_table(spark, data_dir, "access_log"),
                                   "meter_readings": _readings(spark, data_dir)})


PROFILE_COLUMNS_SQL = """
WITH a AS (SELECT count(*) AS n, count(source_file) AS c1, count(host) AS c2, count(logname) AS c3,
                  count(time) AS c4, count(method) AS c5, count(url) AS c6, count(response) AS c7,
                  count(bytes) AS c8 FROM access_log),
     m AS (SELECT count(*) AS n, count(meter_id) AS c1, count(Voltage) AS c2, count("global".active_power) AS c3,
                  count("global".intensity) AS c4, count("global".reactive_power) AS c5,
                  count(submetering.submeter_1) AS c6, count(submetering.submeter_2) AS c7,
                  count(submetering.submeter_3) AS c8, count(time) AS c9 FROM meter_readings)
SELECT * FROM (VALUES
 ('access_log', 'source_file', 1, 'string', (SELECT n FROM a), (SELECT c1 FROM a)),
 ('access_log', 'host', 2, 'string', (SELECT n FROM a), (SELECT c2 FROM a)),
 ('access_log', 'logname', 3, 'string', (SELECT n FROM a), (SELECT c3 FROM a)),
 ('access_log', 'time', 4, 'string', (SELECT n FROM a), (SELECT c4 FROM a)),
 ('access_log', 'method', 5, 'string', (SELECT n FROM a), (SELECT c5 FROM a)),
 ('access_log', 'url', 6, 'string', (SELECT n FROM a), (SELECT c6 FROM a)),
 ('access_log', 'response', 7, 'string', (SELECT n FROM a), (SELECT c7 FROM a)),
 ('access_log', 'bytes', 8, 'string', (SELECT n FROM a), (SELECT c8 FROM a)),
 ('meter_readings', 'meter_id', 1, 'bigint', (SELECT n FROM m), (SELECT c1 FROM m)),
 ('meter_readings', 'Voltage', 2, 'double', (SELECT n FROM m), (SELECT c2 FROM m)),
 ('meter_readings', 'global.active_power', 3, 'double', (SELECT n FROM m), (SELECT c3 FROM m)),
 ('meter_readings', 'global.intensity', 4, 'double', (SELECT n FROM m), (SELECT c4 FROM m)),
 ('meter_readings', 'global.reactive_power', 5, 'double', (SELECT n FROM m), (SELECT c5 FROM m)),
 ('meter_readings', 'submetering.submeter_1', 6, 'double', (SELECT n FROM m), (SELECT c6 FROM m)),
 ('meter_readings', 'submetering.submeter_2', 7, 'double', (SELECT n FROM m), (SELECT c7 FROM m)),
 ('meter_readings', 'submetering.submeter_3', 8, 'double', (SELECT n FROM m), (SELECT c8 FROM m)),
 ('meter_readings', 'time', 9, 'bigint', (SELECT n FROM m), (SELECT c9 FROM m))
) AS t(table_name, column_path, position, data_type, rows, non_null)
"""


def missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and UTC date: readings, readings lacking measurements, and absent minutes."""
    return ops.missing_readings(_readings(spark, data_dir))


MISSING_READINGS_SQL = """
WITH r AS (SELECT meter_id, floor(time / 60)::BIGINT AS minute,
                  (Voltage IS NULL OR "global".active_power IS NULL OR "global".intensity IS NULL
                   OR "global".reactive_power IS NULL OR submetering.submeter_1 IS NULL
                   OR submetering.submeter_2 IS NULL OR submetering.submeter_3 IS NULL) AS has_null
           FROM meter_readings),
     s AS (SELECT meter_id, min(minute) AS m0, max(minute) AS m1 FROM r GROUP BY meter_id),
     d AS (SELECT meter_id, m0, m1, unnest(range(floor(m0 / 1440)::BIGINT, floor(m1 / 1440)::BIGINT + 1)) AS day FROM s),
     p AS (SELECT meter_id, floor(minute / 1440)::BIGINT AS day, count(*) AS rows, count(*) FILTER (WHERE has_null) AS null_rows,
                  count(DISTINCT minute) AS present FROM r GROUP BY 1, 2)
SELECT d.meter_id, DATE '1970-01-01' + CAST(d.day AS INTEGER) AS date, coalesce(p.rows, 0) AS rows,
       coalesce(p.null_rows, 0) AS null_rows,
       (least(m1, d.day * 1440 + 1439) - greatest(m0, d.day * 1440) + 1 - coalesce(p.present, 0))::BIGINT AS absent_minutes
FROM d LEFT JOIN p USING (meter_id, day)
"""


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter minutes reported more than once with different values."""
    return ops.conflicting_readings(_readings(spark, data_dir))


CONFLICTING_READINGS_SQL = """
WITH d AS (SELECT meter_id, time, Voltage, "global", submetering, count(*) AS n FROM meter_readings GROUP BY ALL)
SELECT meter_id, time, sum(n)::BIGINT AS rows, count(*) AS versions, min("global".active_power) AS min_active_power,
       max("global".active_power) AS max_active_power
FROM d GROUP BY meter_id, time HAVING count(*) >= 2
"""


# ------------------------------------------------------ settled readings ---

def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per meter and minute, re-sent copies removed and corrections settled."""
    return ops.one_reading_per_minute(_readings(spark, data_dir))


DEDUPE_READINGS_SQL = """
SELECT meter_id, Voltage, "global", submetering, time, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY meter_id, time) AS copies,
         row_number() OVER (PARTITION BY meter_id, time ORDER BY
           "global".active_power DESC NULLS LAST, "global".intensity DESC NULLS LAST,
           "global".reactive_power DESC NULLS LAST, Voltage DESC NULLS LAST, submetering.submeter_1 DESC NULLS LAST,
           submetering.submeter_2 DESC NULLS LAST, submetering.submeter_3 DESC NULLS LAST,
           "global" DESC NULLS LAST, submetering DESC NULLS LAST) AS rn
  FROM meter_readings) WHERE rn = 1
"""


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily household, sub-meter and unmetered energy per meter, in Wh."""
    return ops.daily_energy(_settled(spark, data_dir))


DAILY_ENERGY_SQL = f"""
SELECT meter_id, {_DATE.format(e='time')} AS date, count(*) AS readings, count(ap) AS valid,
       coalesce(sum(ap * 1000 / 60), 0) AS active_wh, coalesce(sum(s1), 0) AS sub1_wh,
       coalesce(sum(s2), 0) AS sub2_wh, coalesce(sum(s3), 0) AS sub3_wh,
       coalesce(sum(ap * 1000 / 60 - s1 - s2 - s3), 0) AS unmetered_wh
FROM ({_SETTLED}) GROUP BY 1, 2
"""


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and peak active power per meter and UTC hour of day over its whole window."""
    return ops.hourly_profile(_settled(spark, data_dir))


HOURLY_PROFILE_SQL = f"""
SELECT meter_id, CAST(((time % 86400) + 86400) % 86400 // 3600 AS INTEGER) AS hour, avg(ap) AS avg_kw,
       max(ap) AS max_kw, count(*) AS readings
FROM ({_SETTLED}) WHERE ap IS NOT NULL GROUP BY 1, 2
"""


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy, mean voltage and minute coverage per meter."""
    return ops.monthly_summary(_settled(spark, data_dir))


MONTHLY_SUMMARY_SQL = f"""
SELECT meter_id, month, count(*) AS readings, count(ap) AS valid, coalesce(sum(ap / 60), 0) AS active_kwh,
       avg(voltage) AS avg_voltage, count(ap) / (day(last_day(month)) * 1440) AS coverage
FROM (SELECT *, date_trunc('month', {_DATE.format(e='time')})::DATE AS month FROM ({_SETTLED})) GROUP BY 1, 2
"""


def submeter_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each meter's active energy seen by each sub-meter and by none."""
    return ops.submeter_shares(_settled(spark, data_dir))


SUBMETER_SHARES_SQL = f"""
SELECT meter_id, readings, total_wh,
       CASE WHEN total_wh <> 0 THEN w1 / total_wh END AS share_1, CASE WHEN total_wh <> 0 THEN w2 / total_wh END AS share_2,
       CASE WHEN total_wh <> 0 THEN w3 / total_wh END AS share_3,
       1 - CASE WHEN total_wh <> 0 THEN w1 / total_wh END - CASE WHEN total_wh <> 0 THEN w2 / total_wh END
         - CASE WHEN total_wh <> 0 THEN w3 / total_wh END AS share_unmetered
FROM (SELECT meter_id, count(*) AS readings, sum(ap * 1000 / 60) AS total_wh, sum(s1) AS w1, sum(s2) AS w2, sum(s3) AS w3
      FROM ({_SETTLED}) WHERE ap IS NOT NULL AND s1 IS NOT NULL AND s2 IS NOT NULL AND s3 IS NOT NULL GROUP BY 1)
"""


def power_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean and minimum power factor per meter."""
    return ops.power_factor(_settled(spark, data_dir))


POWER_FACTOR_SQL = f"""
SELECT meter_id, {_DATE.format(e='time')} AS date, avg(pf) AS mean_pf, min(pf) AS min_pf, count(*) AS readings
FROM (SELECT meter_id, time, CASE WHEN ap * ap + rp * rp > 0 THEN ap / sqrt(ap * ap + rp * rp) END AS pf
      FROM ({_SETTLED})) WHERE pf IS NOT NULL GROUP BY 1, 2
"""


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's daily peak fifteen-minute demand and when it started."""
    return ops.peak_demand(_settled(spark, data_dir))


PEAK_DEMAND_SQL = f"""
WITH q AS (SELECT meter_id, time - (((time % 900) + 900) % 900) AS q, avg(ap) AS kw, count(*) AS n
           FROM ({_SETTLED}) WHERE ap IS NOT NULL GROUP BY 1, 2)
SELECT meter_id, date, {_TS.format(e='q')} AS peak_start, kw AS peak_kw, n AS "values" FROM (
  SELECT *, {_DATE.format(e='q')} AS date,
         row_number() OVER (PARTITION BY meter_id, {_DATE.format(e='q')} ORDER BY kw DESC, q) AS rn FROM q)
WHERE rn = 1
"""


def rolling_hour_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing sixty-minute mean of active power at every reading."""
    return ops.rolling_hour_mean(_settled(spark, data_dir))


ROLLING_HOUR_MEAN_SQL = f"""
SELECT meter_id, time, avg(ap) OVER w AS mean_kw, count(ap) OVER w AS "values"
FROM ({_SETTLED}) WINDOW w AS (PARTITION BY meter_id ORDER BY time RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW)
"""


def voltage_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods where a meter's voltage stayed outside 216-253 V."""
    return ops.voltage_excursions(_settled(spark, data_dir))


VOLTAGE_EXCURSIONS_SQL = f"""
WITH m AS (SELECT meter_id, time, voltage, coalesce(voltage < 216 OR voltage > 253, false) AS out FROM ({_SETTLED})),
     l AS (SELECT *, lag(out) OVER w AS prev_out, time - lag(time) OVER w AS step FROM m
           WINDOW w AS (PARTITION BY meter_id ORDER BY time)),
     g AS (SELECT *, sum(CASE WHEN out AND NOT coalesce(prev_out AND step = 60, false) THEN 1 ELSE 0 END)
                     OVER (PARTITION BY meter_id ORDER BY time) AS run FROM l)
SELECT meter_id, min(time) AS start_time, max(time) AS end_time, count(*) AS minutes, min(voltage) AS min_voltage,
       max(voltage) AS max_voltage
FROM g WHERE out GROUP BY meter_id, run
"""


def voltage_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily voltage quality per meter: readings below, within and above 216-253 V."""
    return ops.voltage_quality(_settled(spark, data_dir))


VOLTAGE_QUALITY_SQL = f"""
SELECT meter_id, {_DATE.format(e='time')} AS date, count(*) AS measured,
       count(*) FILTER (WHERE voltage < 216) AS below,
       count(*) FILTER (WHERE voltage >= 216 AND voltage <= 253) AS within,
       count(*) FILTER (WHERE voltage > 253) AS above,
       min(voltage) AS min_voltage, max(voltage) AS max_voltage,
       count(*) FILTER (WHERE voltage >= 216 AND voltage <= 253) / count(*) AS within_share
FROM ({_SETTLED}) WHERE voltage IS NOT NULL GROUP BY 1, 2
"""


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """A complete minute series per meter with active power interpolated across gaps."""
    return ops.gap_fill(_settled(spark, data_dir))


GAP_FILL_SQL = f"""
WITH s AS (SELECT meter_id, time, ap FROM ({_SETTLED}) WHERE ((time % 60) + 60) % 60 = 0),
     spans AS (SELECT meter_id, min(time) AS t0, max(time) AS t1 FROM s GROUP BY 1),
     minutes AS (SELECT meter_id, unnest(range(t0, t1 + 60, 60)) AS time FROM spans),
     j AS (SELECT m.meter_id, m.time, s.ap, s.time IS NOT NULL AS present
           FROM minutes m LEFT JOIN s ON m.meter_id = s.meter_id AND m.time = s.time),
     w AS (SELECT *,
             last_value(CASE WHEN ap IS NOT NULL THEN time END IGNORE NULLS) OVER before AS prev_t,
             last_value(ap IGNORE NULLS) OVER before AS prev_v,
             first_value(CASE WHEN ap IS NOT NULL THEN time END IGNORE NULLS) OVER after AS next_t,
             first_value(ap IGNORE NULLS) OVER after AS next_v
           FROM j
           WINDOW before AS (PARTITION BY meter_id ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  after AS (PARTITION BY meter_id ORDER BY time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT meter_id, time, coalesce(ap, prev_v + (next_v - prev_v) * (time - prev_t) / (next_t - prev_t)) AS active_power,
       (NOT present) OR (ap IS NULL AND prev_v + (next_v - prev_v) * (time - prev_t) / (next_t - prev_t) IS NOT NULL) AS filled
FROM w
"""


def top_consumers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten meters with the highest average daily active energy."""
    return ops.top_consumers(_settled(spark, data_dir), k)


TOP_CONSUMERS_SQL = f"""
SELECT meter_id, energy_kwh, days, energy_kwh / days AS avg_daily_kwh FROM (
  SELECT meter_id, coalesce(sum(ap / 60), 0) AS energy_kwh, count(DISTINCT {_DATE.format(e='time')}) AS days
  FROM ({_SETTLED}) GROUP BY meter_id)
ORDER BY avg_daily_kwh DESC, meter_id LIMIT 10
"""


def power_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p95 active power per meter."""
    return ops.power_quantiles_approx(_readings(spark, data_dir))


# ------------------------------------------------------- learned reports ---

def daily_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Groups meter-days by the shape of their 24-hour load curve (k-means on normalised hourly power).

    Each meter-day with readings becomes a vector of its 24 hourly mean
    powers divided by their sum, so clusters reflect when energy is used,
    not how much. An hour without readings takes the mean of the day's other
    hours, and a day without any use is flat; ``hours`` tells how many hours
    were read. If there are no more different curves than clusters, each curve is a
    cluster. Output: meter_id, date, cluster, day_kwh, peak_hour, hours.
    """
    flat = _settled(spark, data_dir).where(F.col("ap").isNotNull())
    hourly = flat.groupBy("meter_id", utc_date("time").alias("date"), utc_hour("time").alias("hour")).agg(
        F.avg("ap").alias("kw"), F.sum(minute_energy_kwh("ap")).alias("kwh"))
    days = hourly.groupBy("meter_id", "date").agg(
        F.count(F.lit(1)).cast("int").alias("hours"), F.sum("kwh").alias("day_kwh"), F.avg("kw").alias("mean_kw"),
        F.map_from_entries(F.collect_list(F.struct("hour", "kw"))).alias("by_hour"))
    curve = F.array(*[F.coalesce(F.col("by_hour")[h], F.col("mean_kw")) for h in range(24)])
    shape = F.transform(curve, lambda kw: F.when(F.col("mean_kw") > 0, kw / (24 * F.col("mean_kw"))).otherwise(F.lit(1 / 24)))
    # KMeans passes over its input many times; the vectors (one per meter-day) are written once.
    checkpoint_dir(spark)
    vectors = days.select("meter_id", "date", "day_kwh", "hours", array_to_vector(shape).alias("features")).checkpoint()
    vectors = vectors.withColumn("shape", vector_to_array("features"))
    shapes = vectors.select("shape").distinct().limit(k + 1).collect()
    if len(shapes) > k:
        scored = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors).transform(vectors)
    else:  # each curve is a cluster of its own
        own = spark.createDataFrame([(r["shape"], i) for i, r in enumerate(sorted(shapes))], "shape array<double>, cluster int")
        scored = vectors.join(F.broadcast(own), "shape")
    peak = F.array_position(F.col("shape"), F.array_max(F.col("shape"))) - 1
    return scored.select("meter_id", "date", F.col("cluster").cast("int").alias("cluster"), "day_kwh",
                         peak.cast("int").alias("peak_hour"), "hours")


def load_forecast(spark: SparkSession, data_dir: str, test_hours: int = 48) -> DataFrame:
    """Hourly energy forecast for each meter's last two days from its earlier readings.

    The forecast for an hour is the meter's mean energy for that hour of day
    over its training days (hours before the test window), the seasonal
    baseline; hours of day never seen in training fall back to the meter's
    overall hourly mean.
    """
    flat = _settled(spark, data_dir)
    # One pass over the readings: hourly energy plus each hour's last reading time; the meter's
    # last reading (and so its test window) comes from a window over its hours.
    hourly = flat.groupBy("meter_id", floor_epoch("time", 3600).alias("h")).agg(
        F.sum(F.when(F.col("ap").isNotNull(), minute_energy_kwh("ap"))).alias("kwh"),
        F.max("time").alias("last_in_hour"))
    checkpoint_dir(spark)
    meter_w = Window.partitionBy("meter_id")
    hours = hourly.withColumn("end", floor_epoch(F.max("last_in_hour").over(meter_w), 3600)).withColumn(
        "start", F.col("end") - test_hours * 3600).checkpoint(eager=True)
    train = hours.where((F.col("h") < F.col("start")) & F.col("kwh").isNotNull())
    by_hour = train.groupBy("meter_id", utc_hour("h").alias("hod")).agg(F.avg("kwh").alias("pred"))
    overall = train.groupBy("meter_id").agg(F.avg("kwh").alias("fallback"))
    cut = hours.select("meter_id", "start", "end").distinct()
    tests = cut.select("meter_id", F.explode(F.sequence("start", F.col("end") - 3600, F.lit(3600).cast("bigint")))
                       .alias("h"))
    actual = hours.where((F.col("h") >= F.col("start")) & F.col("kwh").isNotNull()).select("meter_id", "h", "kwh")
    return (
        tests.withColumn("hod", utc_hour("h"))
        .join(actual, ["meter_id", "h"], "left")
        .join(by_hour, ["meter_id", "hod"], "left")
        .join(overall, "meter_id", "left")
        .select("meter_id", epoch_to_timestamp("h").alias("hour_start"),
                F.coalesce("pred", "fallback").alias("predicted_kwh"),
                F.coalesce("kwh", F.lit(0.0)).alias("actual_kwh"))
    )


def reading_anomalies(spark: SparkSession, data_dir: str, z: float = 6.0) -> DataFrame:
    """Readings unusual for their meter and hour of day.

    Each meter's history per UTC hour of day gives the median and the median
    absolute deviation of active power and of voltage. A reading is flagged
    when it lies more than ``z`` spreads from the median, or when it reads
    exactly zero power in an hour where the meter nearly always draws some.
    A least spread (50 W, 0.2 V) is added, so a spike on a meter that always
    reads the same stands out and a flicker of its last digit does not.
    """
    flat = _settled(spark, data_dir).where(F.col("ap").isNotNull()).withColumn("hod", utc_hour("time"))
    # Medians and deviations as window aggregates over (meter, hour of day): one chain, no joins back.
    group = Window.partitionBy("meter_id", "hod")
    middle = lambda c: F.percentile_approx(c, 0.5, 1000).over(group)
    scored = (
        flat.withColumns({"med": middle("ap"), "volts": middle("voltage"), "low": F.percentile_approx("ap", 0.05, 1000).over(group)})
        .withColumns({"off": F.abs(F.col("ap") - F.col("med")), "volts_off": F.abs(F.col("voltage") - F.col("volts"))})
        .withColumns({"mad": middle("off"), "volts_mad": middle("volts_off")})
        .withColumns({"score": F.col("off") / (1.4826 * F.col("mad") + 0.05),
                      "voltage_score": F.col("volts_off") / (1.4826 * F.col("volts_mad") + 0.2)})
    )
    reason = (
        F.when((F.col("ap") == 0) & (F.col("low") > 0), F.lit("zero_reading"))
        .when(F.col("score") > z, F.lit("unusual_power"))
        .when(F.col("voltage_score") > z, F.lit("unusual_voltage"))
    )
    return (
        scored.withColumn("reason", reason).where(F.col("reason").isNotNull())
        .select("meter_id", "time", epoch_to_timestamp("time").alias("at"), F.col("hod").alias("hour"),
                F.col("ap").alias("active_power"), "voltage", "med", "mad", "score", "voltage_score", "reason")
    )


# --------------------------------------------------------- reading lines ---

# DuckDB: line classes and reading fields of meter reading lines.
_BLANK = r"regexp_full_match(line, '\s*')"
_OBJECT = "(json_valid(line) AND starts_with(trim(line), '{'))"
_NUM = (r"CASE WHEN regexp_full_match(json_extract_string(line, '{p}'), "
        r"'\s*-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*') "
        "THEN TRY_CAST(trim(json_extract_string(line, '{p}')) AS DOUBLE) END")
_INT = (r"CASE WHEN regexp_full_match(json_extract_string(line, '{p}'), '\s*-?[0-9]+\s*') "
        "THEN TRY_CAST(trim(json_extract_string(line, '{p}')) AS BIGINT) END")


def _struct(parent: str, fields) -> str:
    inner = ", ".join(f"{f} := {_NUM.format(p=f'$.{parent}.{f}')}" for f in fields)
    return f"CASE WHEN json_type(line, '$.{parent}') = 'OBJECT' THEN struct_pack({inner}) END"


METER_LINES_GOOD_SQL = f"""
SELECT source_file, line_no, {_INT.format(p='$.meter_id')} AS meter_id, {_NUM.format(p='$.Voltage')} AS Voltage,
       {_struct('global', ('active_power', 'intensity', 'reactive_power'))} AS "global",
       {_struct('submetering', ('submeter_1', 'submeter_2', 'submeter_3'))} AS submetering,
       {_INT.format(p='$.time')} AS time
FROM meter_lines WHERE NOT {_BLANK} AND {_OBJECT}
"""
QUARANTINE_LINES_SQL = f"SELECT source_file, line_no, line FROM meter_lines WHERE NOT {_BLANK} AND NOT {_OBJECT}"
READINGS_UPSERT_SQL = f"""
SELECT meter_id, time, Voltage AS voltage, "global".active_power AS global_active_power,
       "global".intensity AS global_intensity, "global".reactive_power AS global_reactive_power,
       submetering.submeter_1 AS sub_metering_1, submetering.submeter_2 AS sub_metering_2,
       submetering.submeter_3 AS sub_metering_3, source_file, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, time ORDER BY source_file DESC, line_no DESC) AS rn
      FROM ({METER_LINES_GOOD_SQL}) WHERE meter_id IS NOT NULL AND time IS NOT NULL)
WHERE rn = 1
"""


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter reading lines that are not one complete JSON object, with their raw text."""
    _, bad = split_meter_lines(read_table(spark, data_dir, "meter_lines"))
    return bad


def readings_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Curated one-reading-per-minute table from reading lines; later batch files win.

    Lines are merged batch by batch into a day-partitioned table under the
    work folder (only the days a batch touches are rewritten); each merge keeps, per (meter_id, time), the line with the
    greatest (source_file, line_no), so batch order and repeats do not
    matter. Lines are parsed once into a staging table; the newest file is merged first, then all earlier files
    (which must not override it), then the newest file again (which must
    change nothing); the curated table after the last merge is returned.
    """
    target = target or work_path(spark, "meter-upsert")
    good, _ = split_meter_lines(read_table(spark, data_dir, "meter_lines"))
    files.write_parquet(upsert_rows(good), f"{target}/parsed")
    rows = files.read_parquet(spark, f"{target}/parsed")
    newest = rows.agg(F.max("source_file")).scalar()
    latest_file = rows.where(F.col("source_file") == newest)
    others = rows.where(F.col("source_file") < newest)
    current = None
    for batch in (latest_file, others, latest_file):
        current = merge_latest(spark, f"{target}/curated", batch)
    return current


def reading_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every version of each reading, with the batch files that brought and replaced it.

    All deliveries are kept in a table by day. Every second file is merged first and the
    others after it, so that most of these arrive late.
    """
    table = table or work_path(spark, "reading-history")
    good, _ = split_meter_lines(read_table(spark, data_dir, "meter_lines"))
    files.write_parquet(upsert_rows(good), f"{table}/parsed")
    rows = files.read_parquet(spark, f"{table}/parsed")
    late = F.crc32("source_file") % 2 == 1
    merge_deliveries(spark, f"{table}/deliveries", rows.where(~late))
    return reading_versions(merge_deliveries(spark, f"{table}/deliveries", rows.where(late)))


_MEASURED = ("voltage", "global_active_power", "global_intensity", "global_reactive_power", "sub_metering_1", "sub_metering_2", "sub_metering_3")
READING_HISTORY_SQL = f"""
WITH d AS ({READINGS_UPSERT_SQL.replace('PARTITION BY meter_id, time ORDER BY source_file DESC, line_no DESC', 'PARTITION BY meter_id, time, source_file ORDER BY line_no DESC')}),
     c AS (SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _MEASURED)} AS begins
           FROM d WINDOW w AS (PARTITION BY meter_id, time ORDER BY source_file))
SELECT meter_id, time, CAST(row_number() OVER w AS INTEGER) AS version, source_file AS valid_from, lead(source_file) OVER w AS valid_to, {", ".join(_MEASURED)}
FROM c WHERE begins WINDOW w AS (PARTITION BY meter_id, time ORDER BY source_file)
"""
