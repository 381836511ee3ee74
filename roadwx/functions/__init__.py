"""Column -> Column helpers built only from native Spark expressions."""

from roadwx.functions.cleaning import (
    comma_number,
    flag,
    null_if,
    safe_int,
    split_multivalue,
    strip_field,
    to_double,
)
from roadwx.functions.coordinates import (
    float_text,
    grid_key,
    request_coordinate,
    response_coordinate,
)
from roadwx.functions.labels import day_phase, day_phase_from_flag, wmo_label
from roadwx.functions.timecols import (
    hour_of,
    local_to_epoch,
    strict_date,
    strict_local_timestamp,
    time_of_day,
)

__all__ = [
    "comma_number", "day_phase", "day_phase_from_flag", "flag", "float_text", "grid_key",
    "hour_of", "local_to_epoch", "null_if", "request_coordinate",
    "response_coordinate", "safe_int", "split_multivalue", "strict_date",
    "strict_local_timestamp", "strip_field", "time_of_day", "to_double", "wmo_label",
]
