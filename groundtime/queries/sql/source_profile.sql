with days as (select flight_date, count(*) as n from (${prepared_history}) group by 1), repeats as (${repeated_records})
select (select count(*) from flights) as row_count, count(*) as day_count, min(flight_date) as first_day,
       max(flight_date) as last_day, min(n) as min_rows, avg(n) as avg_rows, max(n) as max_rows,
       (select count(*) from flights where coalesce(trim(tail_number, ' '), '') = '') as blank_tail_rows,
       (select count(*) from flights where coalesce(trim(tail_number, ' '), '') = '' or trim(airline, ' ') = '') as blank_key_rows,
       (select count(*) from (select distinct ${business_key} from repeats)) as duplicate_keys,
       (select count(*) from repeats) as duplicate_rows,
       (select count(*) from (select distinct * from repeats)) as distinct_duplicate_rows
from days
