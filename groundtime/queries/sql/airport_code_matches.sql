with flown as (select * from flights where distance > 0 and origin_airport != destination_airport),
routes as (
    select *, code in (select airport_code from airports) as listed,
           far_code in (select airport_code from airports) as far_listed
    from (select airline, distance, origin_airport as code, destination_airport as far_code from flown
          union select airline, distance, destination_airport, origin_airport from flown)
),
fits as (
    select distinct airline, odd.code, odd.far_code, odd.far_listed, known.code as airport_code,
           known.far_code as far_airport
    from routes odd join routes known using (airline, distance)
    where not odd.listed and known.listed and known.far_listed
),
scored as (
    select airline, code, airport_code, count(*) as matched_routes, sum(greatest(far_routes, 1)) as support
    from (select *, (select count(*) from fits far
                     where (far.airline, far.code, far.airport_code) = (fits.airline, fits.far_code, fits.far_airport)
                    ) as far_routes
          from fits where not far_listed or far_code = far_airport)
    group by all
),
winners as (
    select * from scored
    where not exists (from scored other where (other.airline, other.code) = (scored.airline, scored.code)
                      and other.airport_code != scored.airport_code and other.support >= scored.support)
)
select airline, code, airport_code, route_count, matched_routes
from (select airline, code, count(distinct far_code) as route_count from routes where not listed group by all)
left join winners using (airline, code)
