with stored as (${silver}),
by_airline as (
    select charged_date as flight_date, tail_number, airline, count(*) as flight_minutes
    from (${flown_minutes}) where charged_date between ${stored_range} group by 1, 2, 3
)
select *, count(*) over (partition by flight_date, tail_number) as airline_count,
       row_number() over (partition by flight_date, tail_number order by flight_minutes desc, airline) = 1 as credited
from by_airline qualify airline_count > 1
