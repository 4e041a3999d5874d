with stored as (${silver}),
flown as (
    select charged_date as flight_date, tail_number, (minute + 1440) % 1440 // 60 as hour_of_day, count(*) as minutes
    from (${flown_minutes}) group by 1, 2, 3
)
select flight_date, airline, hour_of_day::int as hour_of_day, count(*) as aircraft_count,
       sum(coalesce(minutes, 0))::bigint as flight_minutes, sum(greatest(60 - coalesce(minutes, 0), 0))::bigint as ground_minutes,
       count(*) filter (minutes is null) as idle_aircraft
from (select flight_date, tail_number, airline, unnest(range(24)) as hour_of_day from (${aircraft_days}))
left join flown using (flight_date, tail_number, hour_of_day)
group by 1, 2, 3
