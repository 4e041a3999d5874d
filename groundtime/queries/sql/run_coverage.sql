with runs as (
    select run_date, count(distinct flight_date) as days, min(flight_date) as first_day, max(flight_date) as last_day
    from (${prepared_feed}) group by 1
),
calendar as (select unnest(generate_series(min(run_date), max(run_date), interval 1 day))::date as run_date from runs),
streaks as (
    select calendar.run_date, (calendar.run_date - max(runs.run_date))::int as missed_streak
    from calendar join runs on runs.run_date <= calendar.run_date group by 1
)
select run_date, days is null as missed, coalesce(days, 0) as day_count, first_day, last_day, missed_streak,
       missed_streak > 3 as beyond_buffer
from streaks left join runs using (run_date)
