with stored as (${silver})
select night_date, tail_number, count(*) as night_flight_minutes, count(distinct (${business_key})) as flight_count
from (${flown_minutes}) where night_date is not null group by all
