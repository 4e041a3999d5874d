with stored as (${silver}),
landings as (
    select tail_number, timestamp '1970-01-01' + to_minutes(ends) as ground_start, max(destination_airport) as landed_at
    from (${legs}) group by all
)
select tail_number, ground_start, ground_end, ground_minutes, landed_at, airport as leaves_from
from (${stays}) join landings using (tail_number, ground_start)
where landed_at != leaves_from
