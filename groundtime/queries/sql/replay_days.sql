with calendar as (
    select unnest(generate_series(min(run_date) - 10, max(run_date) - 1, interval 1 day))::date as flight_date,
           max(run_date) as latest_run
    from flight_feed
)
select flight_date, count(distinct run_date) as run_count, max(run_date) as last_run_date,
       case when max(run_date) >= flight_date + 7 then 'final' when flight_date >= latest_run - 9 then 'open' else 'replay' end as status
from calendar left join (${prepared_feed}) using (flight_date) group by flight_date, latest_run
