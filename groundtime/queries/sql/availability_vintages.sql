with run_rows as (${accepted_run_rows}),
carried as (select distinct run_date, flight_date from run_rows),
written as (select * rename (run_date as written_by) from run_rows union all by name select * from (${silver})),
stored as (
    select * from (select distinct run_date from carried) runs
    join written on coalesce(written_by, date '0001-01-01') <= run_date
    where exists (from carried where carried.run_date = runs.run_date and abs(carried.flight_date - written.flight_date) <= 2)
    qualify row_number() over (partition by run_date, ${business_key} order by written_by desc nulls last) = 1
),
minutes as (
    select *, case when minute between -1440 and 2879 then flight_date + floor(minute / 1440)::int end as charged_date,
           case when minute between -60 and 419 then flight_date - 1
                when minute between 1380 and 1859 then flight_date end as night_date
    from (select run_date, flight_date, tail_number, airline, unnest(range(start_minute, end_minute)) as minute from (${spans}))
),
by_day as (
    select run_date, charged_date as flight_date, tail_number, first(airline order by flown desc, airline) as airline,
           sum(flown) as by_day
    from (select run_date, charged_date, tail_number, airline, count(*) as flown from minutes group by all) group by all
),
by_night as (select run_date, night_date as flight_date, tail_number, count(*) as by_night from minutes group by 1, 2, 3),
published as (
    select run_date, flight_date, airline, sum(greatest(1440 - by_day, 0))::bigint as availability,
           sum(greatest(480 - coalesce(by_night, 0), 0))::bigint as night_availability
    from by_day semi join carried using (run_date, flight_date) left join by_night using (run_date, flight_date, tail_number)
    group by all
)
select *, availability - lag(availability) over (partition by flight_date, airline order by run_date) as revision
from published
