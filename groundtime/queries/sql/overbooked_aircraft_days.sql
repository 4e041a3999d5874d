with stored as (${silver})
select charged_date as flight_date, tail_number, count(*) as flight_minutes, count(*) - 1440 as excess_minutes,
       count(distinct (${business_key})) as flight_count
from (${flown_minutes}) where charged_date between ${stored_range}
group by 1, 2 having count(*) > 1440
