select * exclude (delays), delays[ceil(len(delays) / 2)::int] as median_delay, delays[ceil(95 * len(delays) / 100)::int] as p95_delay
from (
    select date_trunc('month', flight_date)::date as month_start, origin_airport, airport_name, count(*) as flight_count,
           count(*) filter (cancelled = 1) as cancelled_flights, count(*) filter (diverted = 1) as diverted_flights,
           count(*) filter (departure_delay >= 15) as late_flights, avg(departure_delay) as mean_delay,
           list(departure_delay order by departure_delay) filter (departure_delay is not null) as delays
    from (${silver}) left join airports on origin_airport = airport_code
    where origin_airport is not null group by 1, 2, 3
)
