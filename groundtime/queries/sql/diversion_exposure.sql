with stored as (${silver})
select flight_date, airline, count(*) as diverted_flights,
       count(distinct tail_number) filter (availability is not null) as overstated_aircraft,
       count(distinct tail_number) filter (availability is null) as absent_aircraft
from stored left join (select flight_date, tail_number, availability from (${aircraft_days})) using (flight_date, tail_number)
where diverted = 1 and (departure_delay is null or elapsed_time is null)
group by all
