select run_date, count(distinct flight_date) as day_count, min(flight_date) as first_day, max(flight_date) as last_day,
       10 - count(distinct flight_date) filter (flight_date between run_date - 10 and run_date - 1) as missing_days,
       count(distinct flight_date) filter (flight_date not between run_date - 10 and run_date - 1) as extra_days,
       count(*) - count(flight_date) as undated_rows, missing_days = 0 and extra_days = 0 as passed
from (${prepared_feed}) group by run_date
