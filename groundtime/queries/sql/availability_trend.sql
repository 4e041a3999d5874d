with stored as (${silver}), gold as (${gold})
select today.flight_date, airline, today.availability, count(*) filter (week.flight_date > today.flight_date - 7) as days_present,
       avg(week.availability) filter (week.flight_date > today.flight_date - 7) as mean_availability,
       avg(week.night_availability) filter (week.flight_date > today.flight_date - 7) as mean_night_availability,
       today.availability - max(week.availability) filter (week.flight_date = today.flight_date - 7) as week_change
from gold today join gold week using (airline)
where week.flight_date between today.flight_date - 7 and today.flight_date
group by 1, 2, 3
