with stored as (${silver}),
days as (
    select *, row_number() over (partition by tail_number order by flight_date)
              - row_number() over (partition by tail_number, airline order by flight_date) as days_with_others
    from (${aircraft_days}) where tail_number != 'UNKNOWN'
)
select tail_number, row_number() over (partition by tail_number order by min(flight_date))::int as period_no, airline,
       min(flight_date) as first_day, max(flight_date) as last_day, count(*) as aircraft_days, sum(availability)::bigint as availability
from days group by tail_number, airline, days_with_others
