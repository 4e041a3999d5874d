-- The whole table as it stands just before each run.
with written as (
    select * rename (run_date as written_by) from (${run_rows})
    union all by name
    select * from (${silver})
)
select written.*, runs.run_date
from (select distinct run_date from flight_feed) runs
join written on coalesce(written_by, date '0001-01-01') < runs.run_date
qualify row_number() over (partition by runs.run_date, ${business_key} order by written_by desc nulls last) = 1
