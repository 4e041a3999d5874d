with history as (${prepared_history}), feed as (${prepared_feed}),
carriers as (select distinct airline from history),
calendar as (select unnest(generate_series(min(flight_date), max(flight_date), interval 1 day))::date as flight_date from history),
days as (
    select airline, flight_date, count(source) as n
    from (select * from carriers, calendar) left join history using (airline, flight_date) group by all
),
usual as (
    select airline, isodow(flight_date) as weekday, avg(n) as expected_rows, stddev_samp(n) as spread
    from days group by all having count(*) > 1
),
delivered as (
    select run_date, flight_date, airline, isodow(flight_date) as weekday, count(source) as row_count
    from (select * from (select distinct run_date, flight_date from feed where flight_date is not null), carriers)
    left join feed using (run_date, flight_date, airline) group by all
)
select run_date, flight_date, airline, row_count, expected_rows, spread,
       (row_count - expected_rows) / greatest(spread, 1) as score, coalesce(abs(score) > 3, false) as anomalous
from delivered left join usual using (airline, weekday)
