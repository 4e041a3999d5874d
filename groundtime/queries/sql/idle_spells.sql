with stored as (${silver}), days as (select * from (${aircraft_days}) where tail_number != 'UNKNOWN')
select earlier.tail_number, earlier.flight_date + 1 as first_idle_day, min(later.flight_date) - 1 as last_idle_day,
       (min(later.flight_date) - earlier.flight_date - 1)::int as idle_days,
       earlier.airline as airline_before, arg_min(later.airline, later.flight_date) as airline_after
from days earlier join days later on later.tail_number = earlier.tail_number and later.flight_date > earlier.flight_date
group by earlier.tail_number, earlier.flight_date, earlier.airline
having idle_days > 0
