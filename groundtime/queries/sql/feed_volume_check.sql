with usual as (select count(*) / nullif(count(distinct flight_date), 0) as volume from (${prepared_history}))
select run_date, flight_date, count(*) as row_count, 0.5 * volume as low_limit, 1.25 * volume as high_limit,
       coalesce(count(*) between 0.5 * volume and 1.25 * volume, false) as passed
from (${prepared_feed}), usual where flight_date is not null group by run_date, flight_date, volume
