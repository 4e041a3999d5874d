with recursive flown as (select * from (${silver}) where elapsed_time > 0 and origin_airport != destination_airport),
routes as (
    select airline, origin_airport, destination_airport, list(elapsed_time order by elapsed_time)[(count(*) + 1) // 2] as cost
    from flown group by 1, 2, 3
),
served as (select distinct airline, unnest([origin_airport, destination_airport]) as airport from routes),
bases as (
    select airline, origin_airport as base_airport from flown group by 1, 2
    qualify row_number() over (partition by airline order by count(*) desc, origin_airport) = 1
),
-- The cheapest way to the base with each exact number of legs.
ways(airline, airport, legs, minutes) as (
    select airline, base_airport, 0, 0::bigint from bases
    union all
    select ways.airline, origin_airport, legs + 1, min(minutes + cost)
    from ways join routes on routes.airline = ways.airline and destination_airport = airport
    where legs < (select count(distinct airport) from served) group by 1, 2, 3
)
select airline, airport, base_airport, minutes as return_minutes, legs
from served join bases using (airline) left join ways using (airline, airport)
qualify row_number() over (partition by airline, airport order by minutes, legs) = 1
