with records as (${prepared_history})
select column_name, code, count(*) as row_count, min(flight_date) as first_day, max(flight_date) as last_day
from (
    select 'airline' as column_name, airline as code, flight_date from records anti join airlines on airline = airline_code
    union all
    select 'origin_airport', origin_airport, flight_date from records anti join airports on origin_airport = airport_code
    union all
    select 'destination_airport', destination_airport, flight_date from records anti join airports on destination_airport = airport_code
)
where code is not null group by all
