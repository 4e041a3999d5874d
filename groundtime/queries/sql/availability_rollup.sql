with stored as (${silver}),
days as (select *, date_trunc('month', flight_date)::date as month_start from (${aircraft_days})),
grains as (select unnest(['month_airline', 'month', 'airline', 'total']) as grain),
totals as (
    select grain, if(grain like 'month%', month_start, null) as month_start, if(grain like '%airline', airline, null) as airline,
           count(*) as aircraft_days, count(distinct tail_number) as aircraft_count, sum(availability)::bigint as availability,
           sum(night_availability)::bigint as night_availability, avg(availability) / 1440 as ground_share
    from days, grains group by 1, 2, 3
)
select grain, month_start, airline, airline_name, aircraft_days, aircraft_count, availability, night_availability, ground_share
from totals left join airlines on airline = airline_code
