with stored as (${silver})
select flight_date, airline, count(distinct (${business_key})) as flight_count, count(*) as elapsed_minutes,
       count(*) filter (within) as counted_minutes, count(*) filter (not within) as edge_minutes,
       count(*) filter (within is null) as beyond_minutes
from (select *, charged_date between ${stored_range} as within from (${flown_minutes}))
group by all
