with stored as (${silver}), legs as (${legs})
select tail_number,
       a.flight_date as first_flight_date, a.airline as first_airline, a.flight_number as first_flight_number,
       a.scheduled_departure as first_scheduled_departure,
       b.flight_date as second_flight_date, b.airline as second_airline, b.flight_number as second_flight_number,
       b.scheduled_departure as second_scheduled_departure,
       least(a.ends, b.ends) - greatest(a.starts, b.starts) as overlap_minutes
from legs a join legs b using (tail_number)
where overlap_minutes > 0
  and (a.starts, a.flight_date, a.airline, a.flight_number, a.scheduled_departure)
    < (b.starts, b.flight_date, b.airline, b.flight_number, b.scheduled_departure)
