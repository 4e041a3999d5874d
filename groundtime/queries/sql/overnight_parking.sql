with stored as (${silver}),
nights as (select *, unnest(generate_series(ground_start::date, ground_end::date, interval 1 day)) as midnight from (${stays}))
select midnight::date as night_date, airport, airport_name, count(*) as aircraft_count,
       count(*) filter (ground_start > midnight - interval 1 hour) as first_night_aircraft
from nights left join airports on airport = airport_code
where airport is not null and ground_start <= midnight + interval 23 hours and ground_end >= midnight + interval 31 hours
group by 1, 2, 3
