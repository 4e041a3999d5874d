with feed as (${prepared_feed}), run_rows as (${run_rows}),
after_runs as (
    select run_date, ${business_key} from (${before_runs}) anti join run_rows using (run_date, ${business_key})
    union all
    select run_date, ${business_key} from run_rows
),
merged_keys as (select run_date, count(*) as n from after_runs group by run_date, ${business_key}),
feed_keys as (select run_date, count(*) as n from feed where usable group by run_date, ${business_key})
select *, unusable_rows = 0 and merged_repeated_keys = 0 as passed
from (
    select runs.*,
           (select count(*) from feed_keys where run_date = runs.run_date and n > 1) as feed_repeated_keys,
           (select count(*) from after_runs where run_date = runs.run_date) as merged_rows,
           (select count(*) from merged_keys where run_date = runs.run_date and n > 1) as merged_repeated_keys
    from (select run_date, count(*) as feed_rows, count(*) filter (not usable) as unusable_rows from feed group by 1) runs
)
