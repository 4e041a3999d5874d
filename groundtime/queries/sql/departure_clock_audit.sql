select ${business_key}, floor(left_at / 1440)::int as day_shift, flight_date + day_shift as departure_date,
       (left_at - 1440::bigint * day_shift)::int as expected_minute, departure_minute as recorded_minute,
       expected_minute = recorded_minute as clock_matches
from (select *, scheduled_departure_minute + departure_delay::bigint as left_at from (${silver}))
where departure_delay is not null and departure_time is not null and (day_shift != 0 or not clock_matches)
