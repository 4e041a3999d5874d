with stored as (${silver})
select on_date as flight_date, airline, count(distinct tail_number) as peak_aircraft, (minute % 1440)::int as peak_minute
from (${leg_minutes}) where on_date between ${stored_range}
group by on_date, airline, minute
qualify row_number() over (partition by on_date, airline order by peak_aircraft desc, minute) = 1
