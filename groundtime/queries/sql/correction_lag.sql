select *, sum(changed_rows) over (order by age_days) / nullif(sum(changed_rows) over (), 0) as cumulative_share
from (
    select (run_date - flight_date)::int as age_days, count(*) filter (not compared) as inserted_rows,
           count(*) filter (compared) as compared_rows, count(*) filter (changed) as changed_rows
    from (${run_changes}) group by 1
)
