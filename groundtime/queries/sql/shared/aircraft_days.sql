with minutes as not materialized (${flown_minutes}),
by_airline as (
    select charged_date, tail_number, airline, count(*) as flown from minutes
    where charged_date between ${stored_range} group by all
),
by_day as (
    select charged_date as flight_date, tail_number, first(airline order by flown desc, airline) as airline,
           sum(flown)::bigint as flight_minutes
    from by_airline group by all
),
by_night as (select night_date as flight_date, tail_number, count(*) as at_night from minutes group by 1, 2)
select by_day.*, coalesce(at_night, 0) as night_flight_minutes,
       greatest(1440 - flight_minutes, 0) as availability, greatest(480 - night_flight_minutes, 0) as night_availability
from by_day left join by_night using (flight_date, tail_number)
