with legs as (${legs}),
departures as (select tail_number, starts, min(origin_airport) as airport from legs group by all)
select departures.tail_number,
       timestamp '1970-01-01' + to_minutes(max(earlier.ends)) as ground_start,
       timestamp '1970-01-01' + to_minutes(departures.starts) as ground_end,
       departures.starts - max(earlier.ends) as ground_minutes, airport
from departures join legs earlier on earlier.tail_number = departures.tail_number and earlier.starts < departures.starts
group by departures.tail_number, departures.starts, airport
having ground_minutes > 0
