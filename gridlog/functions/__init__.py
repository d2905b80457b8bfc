"""Column functions: typing of text fields, UTC calendar fields, energy arithmetic."""

from gridlog.functions.columns import (
    INTEGER_TEXT,
    epoch_to_ntz,
    epoch_to_timestamp,
    floor_epoch,
    in_timestamp_range,
    int_text,
    is_success,
    local_wall_time,
    lower_ascii,
    minute_energy_kwh,
    minute_energy_wh,
    ntz_to_epoch,
    status_class,
    text_to_epoch,
    unmetered_wh,
    utc_date,
    utc_date_text,
    utc_datetime_text,
    utc_hour,
    utc_time_text,
)

__all__ = [
    "INTEGER_TEXT",
    "epoch_to_ntz",
    "epoch_to_timestamp",
    "floor_epoch",
    "in_timestamp_range",
    "int_text",
    "is_success",
    "local_wall_time",
    "lower_ascii",
    "minute_energy_kwh",
    "minute_energy_wh",
    "ntz_to_epoch",
    "status_class",
    "text_to_epoch",
    "unmetered_wh",
    "utc_date",
    "utc_date_text",
    "utc_datetime_text",
    "utc_hour",
    "utc_time_text",
]
