select *, scheduled_departure_minute + departure_delay::bigint as start_minute, start_minute + elapsed_time as end_minute
from stored where departure_delay is not null and elapsed_time is not null
