with stored as (${silver}),
months as (
    select date_trunc('month', flight_date)::date as month_start, airline, tail_number, count(*) as aircraft_days,
           sum(availability)::bigint as availability, sum(night_availability)::bigint as night_availability
    from (${aircraft_days}) where tail_number != 'UNKNOWN' group by 1, 2, 3
)
select month_start, airline, row_number() over (partition by month_start, airline order by availability desc, tail_number)::int as place,
       tail_number, aircraft_days, availability, night_availability
from months qualify place <= 10
