"""Meter-reading operators: settling repeats and corrections, energy and load reports.

Raw readings are ``meter_id, Voltage, global{active_power, intensity,
reactive_power}, submetering{submeter_1, submeter_2, submeter_3}, time``.
Most reports first reduce them to one reading per (meter, minute) with
``one_reading_per_minute``; after that a meter has at most one row per second
of its reporting window, so per-meter windows are bounded by the window's
length however much data arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlog.functions import (
    epoch_to_timestamp,
    floor_epoch,
    minute_energy_kwh,
    minute_energy_wh,
    unmetered_wh,
    utc_date,
    utc_hour,
)

# The seven measurements, by their path in the nested reading.
MEASUREMENT_PATHS = (
    "Voltage",
    "global.active_power",
    "global.intensity",
    "global.reactive_power",
    "submetering.submeter_1",
    "submetering.submeter_2",
    "submetering.submeter_3",
)

# Order in which differing rows for one (meter, minute) are ranked; the greatest wins.
SETTLE_ORDER = (
    "global.active_power",
    "global.intensity",
    "global.reactive_power",
    "Voltage",
    "submetering.submeter_1",
    "submetering.submeter_2",
    "submetering.submeter_3",
)


def settle(readings: DataFrame, keys=("meter_id", "time")) -> DataFrame:
    """Keeps one row per key: the greatest by the settling order, whole structs breaking ties.

    One shuffle on the key and one sort after it; Spark adds a map-side
    top-1 per key, so even a reading re-sent a million times leaves the map
    side as one row.
    """
    order = [F.col(p).desc_nulls_last() for p in SETTLE_ORDER]
    order += [F.col("global").desc_nulls_last(), F.col("submetering").desc_nulls_last()]
    w = Window.partitionBy(*keys).orderBy(*order)
    return readings.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def one_reading_per_minute(readings: DataFrame) -> DataFrame:
    """One row per (meter_id, time), with ``copies`` = input rows for that key.

    Differing rows are settled by the greatest (active_power, intensity,
    reactive_power, Voltage, submeter_1, submeter_2, submeter_3), each
    descending with NULL lowest; the whole ``global`` and ``submetering``
    structs break remaining ties, so the choice is deterministic and exact
    repeats collapse. Planned as one shuffle on (meter_id, time) and one sort
    after it: repeats are rare, so a map-side combine would sort every row to
    save almost nothing, which is what a max over a struct would do.
    """
    order = [F.col(p).desc_nulls_last() for p in SETTLE_ORDER]
    order += [F.col("global").desc_nulls_last(), F.col("submetering").desc_nulls_last()]
    w = Window.partitionBy("meter_id", "time").orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        readings.select("meter_id", "Voltage", "global", "submetering", "time",
                        F.row_number().over(w).alias("_rank"), F.count(F.lit(1)).over(whole).alias("copies"))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def flat_readings(readings: DataFrame) -> DataFrame:
    """Short flat names for analytics: ap, intensity, rp, voltage, s1, s2, s3."""
    return readings.select(
        "meter_id", "time",
        F.col("Voltage").alias("voltage"),
        F.col("global.active_power").alias("ap"),
        F.col("global.intensity").alias("intensity"),
        F.col("global.reactive_power").alias("rp"),
        F.col("submetering.submeter_1").alias("s1"),
        F.col("submetering.submeter_2").alias("s2"),
        F.col("submetering.submeter_3").alias("s3"),
    )


def settled(readings: DataFrame) -> DataFrame:
    """Flat readings after settling repeats and corrections."""
    return flat_readings(one_reading_per_minute(readings))


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def daily_energy(flat: DataFrame) -> DataFrame:
    """Per meter and UTC date: readings, valid readings, active, sub-meter and unmetered Wh."""
    return flat.groupBy("meter_id", utc_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("ap").alias("valid"),
        _sum0(minute_energy_wh("ap")).alias("active_wh"),
        _sum0(F.col("s1")).alias("sub1_wh"),
        _sum0(F.col("s2")).alias("sub2_wh"),
        _sum0(F.col("s3")).alias("sub3_wh"),
        _sum0(unmetered_wh("ap", "s1", "s2", "s3")).alias("unmetered_wh"),
    )


def hourly_profile(flat: DataFrame) -> DataFrame:
    """Per meter and UTC hour of day: mean and max active power over its whole window."""
    return (
        flat.where(F.col("ap").isNotNull())
        .groupBy("meter_id", utc_hour("time").alias("hour"))
        .agg(F.avg("ap").alias("avg_kw"), F.max("ap").alias("max_kw"), F.count(F.lit(1)).alias("readings"))
    )


def monthly_summary(flat: DataFrame) -> DataFrame:
    """Per meter and month: readings, valid, kWh, mean voltage and coverage of the month's minutes."""
    month = F.trunc(utc_date("time"), "month")
    return (
        flat.groupBy("meter_id", month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count("ap").alias("valid"),
            _sum0(minute_energy_kwh("ap")).alias("active_kwh"),
            F.avg("voltage").alias("avg_voltage"),
        )
        .withColumn("coverage", F.col("valid") / (F.dayofmonth(F.last_day("month")) * 1440))
    )


def submeter_shares(flat: DataFrame) -> DataFrame:
    """Per meter: share of total active energy seen by each sub-meter and by none."""
    complete = flat.where(F.col("ap").isNotNull() & F.col("s1").isNotNull()
                          & F.col("s2").isNotNull() & F.col("s3").isNotNull())
    sums = complete.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(minute_energy_wh("ap")).alias("total_wh"),
        F.sum("s1").alias("w1"), F.sum("s2").alias("w2"), F.sum("s3").alias("w3"),
    )
    def share(c: str) -> Column:
        return F.when(F.col("total_wh") != 0, F.col(c) / F.col("total_wh"))

    return sums.select(
        "meter_id", "readings", "total_wh",
        share("w1").alias("share_1"), share("w2").alias("share_2"), share("w3").alias("share_3"),
    ).withColumn("share_unmetered", 1 - F.col("share_1") - F.col("share_2") - F.col("share_3"))


def power_factor(flat: DataFrame) -> DataFrame:
    """Per meter and UTC date: mean and minimum power factor P / sqrt(P^2 + Q^2)."""
    s = F.col("ap") * F.col("ap") + F.col("rp") * F.col("rp")
    pf = F.when(s > 0, F.col("ap") / F.sqrt(s))
    return (
        flat.select("meter_id", "time", pf.alias("pf"))
        .where(F.col("pf").isNotNull())
        .groupBy("meter_id", utc_date("time").alias("date"))
        .agg(F.avg("pf").alias("mean_pf"), F.min("pf").alias("min_pf"), F.count(F.lit(1)).alias("readings"))
    )


def peak_demand(flat: DataFrame) -> DataFrame:
    """Per meter and UTC date: the fixed quarter hour with the highest mean active power."""
    quarters = (
        flat.where(F.col("ap").isNotNull())
        .groupBy("meter_id", floor_epoch("time", 900).alias("q"))
        .agg(F.avg("ap").alias("kw"), F.count(F.lit(1)).alias("n"))
    )
    best = quarters.groupBy("meter_id", utc_date("q").alias("date")).agg(
        F.max(F.struct("kw", (-F.col("q")).alias("neg_q"), "n")).alias("b"))
    return best.select(
        "meter_id", "date",
        epoch_to_timestamp(-F.col("b.neg_q")).alias("peak_start"),
        F.col("b.kw").alias("peak_kw"),
        F.col("b.n").alias("values"),
    )


def rolling_hour_mean(flat: DataFrame, seconds: int = 3600) -> DataFrame:
    """Trailing mean of active power over (t - seconds, t] at every reading, by time."""
    w = Window.partitionBy("meter_id").orderBy("time").rangeBetween(-(seconds - 1), 0)
    return flat.select("meter_id", "time", F.avg("ap").over(w).alias("mean_kw"),
                       F.count("ap").over(w).alias("values"))


def voltage_excursions(flat: DataFrame, low: float = 216.0, high: float = 253.0) -> DataFrame:
    """Maximal runs of consecutive minutes with voltage outside [low, high]."""
    out = F.coalesce((F.col("voltage") < low) | (F.col("voltage") > high), F.lit(False))
    w = Window.partitionBy("meter_id").orderBy("time")
    marked = flat.select("meter_id", "time", "voltage", out.alias("out"))
    cont = F.lag("out").over(w) & (F.col("time") - F.lag("time").over(w) == 60)
    runs = (
        marked.withColumn("new_run", F.col("out") & ~F.coalesce(cont, F.lit(False)))
        .withColumn("run", F.sum(F.col("new_run").cast("int")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where("out")
    )
    return runs.groupBy("meter_id", "run").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"),
        F.count(F.lit(1)).alias("minutes"),
        F.min("voltage").alias("min_voltage"), F.max("voltage").alias("max_voltage"),
    ).drop("run")


def voltage_quality(flat: DataFrame, low: float = 216.0, high: float = 253.0) -> DataFrame:
    """Per meter and UTC date: readings with a voltage, how many fell below, inside and above
    [low, high], the share inside, and the extremes."""
    v = F.col("voltage")
    return (
        flat.where(v.isNotNull())
        .groupBy("meter_id", utc_date("time").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("measured"),
            F.count_if(v < low).alias("below"),
            F.count_if((v >= low) & (v <= high)).alias("within"),
            F.count_if(v > high).alias("above"),
            F.min(v).alias("min_voltage"),
            F.max(v).alias("max_voltage"),
        )
        .withColumn("within_share", F.col("within") / F.col("measured"))
    )


def gap_fill(flat: DataFrame) -> DataFrame:
    """Complete minute series per meter with active power interpolated linearly.

    Only on-the-minute readings are used. Every minute from a meter's first
    to its last reading gets a row; a missing value is interpolated in time
    between the nearest earlier and later non-NULL values (NULL if either side
    has none). ``filled`` marks minutes with no reading or an interpolated value.
    """
    on_minute = flat.where(F.pmod("time", F.lit(60)) == 0).select("meter_id", "time", "ap")
    # Each reading expands into itself and the absent minutes before its meter's next reading, so
    # the complete series comes from one pass: no per-meter span aggregate and no join back.
    by_time = Window.partitionBy("meter_id").orderBy("time")
    with_next = on_minute.withColumn("next_time", F.lead("time").over(by_time))
    minutes = F.concat(
        F.array(F.col("time")),
        F.when(F.col("next_time") - F.col("time") > 60,
               F.sequence(F.col("time") + 60, F.col("next_time") - 60, F.lit(60).cast("bigint")))
        .otherwise(F.array().cast("array<bigint>")),
    )
    expanded = with_next.select("meter_id", "ap", F.col("time").alias("reading_time"),
                                F.explode(minutes).alias("time"))
    series = expanded.select(
        "meter_id", "time",
        F.when(F.col("time") == F.col("reading_time"), F.col("ap")).alias("ap"),
        F.when(F.col("time") == F.col("reading_time"), F.lit(True)).alias("present"),
    )
    # Both neighbours come from running frames (one ascending, one descending in time): a frame
    # reaching to the partition's end would be re-evaluated per row.
    running = (Window.unboundedPreceding, Window.currentRow)
    forward = Window.partitionBy("meter_id").orderBy("time").rowsBetween(*running)
    backward = Window.partitionBy("meter_id").orderBy(F.col("time").desc()).rowsBetween(*running)
    known = F.when(F.col("ap").isNotNull(), F.struct(F.col("time").alias("t"), F.col("ap").alias("v")))
    before = F.last(known, ignorenulls=True).over(forward)
    after = F.last(known, ignorenulls=True).over(backward)
    filled = series.select("meter_id", "time", "ap", "present", before.alias("b"), after.alias("a"))
    interp = F.col("b.v") + (F.col("a.v") - F.col("b.v")) * (F.col("time") - F.col("b.t")) / (F.col("a.t") - F.col("b.t"))
    value = F.when(F.col("ap").isNotNull(), F.col("ap")).otherwise(interp)
    return filled.select(
        "meter_id", "time", value.alias("active_power"),
        (F.col("present").isNull() | (F.col("ap").isNull() & value.isNotNull())).alias("filled"),
    )


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """(meter, time) keys reported with at least two distinct rows, with active-power extremes."""
    whole = F.struct(*[F.col(c) for c in readings.columns])
    distinct_rows = readings.groupBy(whole.alias("row"), "meter_id", "time").agg(F.count(F.lit(1)).alias("n"))
    return (
        distinct_rows.groupBy("meter_id", "time")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"),
             F.min("row.global.active_power").alias("min_active_power"),
             F.max("row.global.active_power").alias("max_active_power"))
        .where(F.col("versions") >= 2)
    )


def top_consumers(flat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` meters with the highest average daily active energy (kWh per day with readings)."""
    per_meter = flat.groupBy("meter_id").agg(
        _sum0(minute_energy_kwh("ap")).alias("energy_kwh"),
        F.count_distinct(utc_date("time")).alias("days"),
    )
    return (
        per_meter.withColumn("avg_daily_kwh", F.col("energy_kwh") / F.col("days"))
        .orderBy(F.col("avg_daily_kwh").desc(), F.col("meter_id").asc())
        .limit(k)
    )


def power_quantiles_approx(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per meter: exact count and approximate median and p95 of active power, repeats included."""
    ap = F.col("global.active_power")
    q = F.percentile_approx(ap, [0.5, 0.95], accuracy)
    return (
        readings.where(ap.isNotNull())
        .groupBy("meter_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("meter_id", "n", F.col("q")[0].alias("p50_kw"), F.col("q")[1].alias("p95_kw"))
    )


def missing_readings(readings: DataFrame) -> DataFrame:
    """Per meter and UTC date in its span: rows, rows missing a measurement, absent minutes.

    A meter's expected minutes run from its first to its last minute; dates
    with no rows inside that span are reported too.
    """
    any_null = F.lit(False)
    for p in MEASUREMENT_PATHS:
        any_null = any_null | F.col(p).isNull()
    rows = readings.select("meter_id", F.floor(F.col("time") / 60).alias("minute"), any_null.alias("has_null"))
    per_day = rows.groupBy("meter_id", F.floor(F.col("minute") / 1440).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("has_null").alias("null_rows"),
        F.count_distinct("minute").alias("present"),
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
    )
    # The raw table is read once: the meter's span and its empty days come from the per-day rows
    # (at most one per day), each of which expands into itself and the empty days after it.
    meter = Window.partitionBy("meter_id")
    days = per_day.select(
        "meter_id", "day", "rows", "null_rows", "present",
        F.min("first_minute").over(meter).alias("m0"),
        F.max("last_minute").over(meter).alias("m1"),
        F.lead("day").over(meter.orderBy("day")).alias("next_day"),
    )
    following = F.when(F.col("next_day") - F.col("day") > 1,
                       F.sequence(F.col("day") + 1, F.col("next_day") - 1)).otherwise(F.array().cast("array<bigint>"))
    expanded = days.select("*", F.explode(F.concat(F.array(F.col("day")), following)).alias("d"))
    own = F.col("d") == F.col("day")
    expected = F.least(F.col("m1"), F.col("d") * 1440 + 1439) - F.greatest(F.col("m0"), F.col("d") * 1440) + 1
    return expanded.select(
        "meter_id",
        F.date_from_unix_date(F.col("d").cast("int")).alias("date"),
        F.when(own, F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        F.when(own, F.col("null_rows")).otherwise(F.lit(0)).cast("bigint").alias("null_rows"),
        (expected - F.when(own, F.col("present")).otherwise(F.lit(0))).cast("bigint").alias("absent_minutes"),
    )
