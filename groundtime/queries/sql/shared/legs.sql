-- The flights of known aircraft in `stored`, in minutes since 1970.
select *, (flight_date - date '1970-01-01') * 1440 + start_minute as starts, starts + elapsed_time as ends
from (${spans}) where elapsed_time > 0 and tail_number != 'UNKNOWN'
