"""Column expressions: id lists, dirty text, calendar buckets and exact arithmetic."""

from tavola.functions.calendar import (as_instant, as_wall_time, hour_start, month_start,
                                       week_from_jan1, weekday_name, whole_minutes)
from tavola.functions.cleaning import (cancellation_reason, distance_km, duration_min,
                                       is_delivered, missing_to_null, pickup_time)
from tavola.functions.idlists import id_array, slot_digits

__all__ = ["as_instant", "as_wall_time", "cancellation_reason", "distance_km", "duration_min", "hour_start",
           "id_array", "is_delivered", "missing_to_null", "month_start",
           "pickup_time", "slot_digits", "week_from_jan1", "weekday_name",
           "whole_minutes"]
