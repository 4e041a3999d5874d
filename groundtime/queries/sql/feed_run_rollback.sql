with written as (select * from (${silver}) union all by name ${accepted_run_rows}),
firsts as (
    select run_date, min(coalesce(run_date, date '0001-01-01')) over (partition by ${business_key}) as key_since,
           min(coalesce(run_date, date '0001-01-01')) over (partition by flight_date) as date_since
    from written
),
withdrawn as (
    select run_date from firsts where run_date is not null group by run_date
    order by count(*) filter (key_since = run_date and date_since < run_date) desc, run_date limit 1
),
before as (from written qualify row_number() over (partition by ${business_key} order by run_date desc nulls last) = 1),
stored as (
    from written anti join withdrawn using (run_date)
    qualify row_number() over (partition by ${business_key} order by run_date desc nulls last) = 1
),
counts as (
    select flight_date, airline, count(*) filter (stays is null) as removed_rows,
           count(stays) filter (run_date = (from withdrawn)) as restored_rows, count(stays) as stored_rows
    from before left join (select ${business_key}, true as stays from stored) using (${business_key}) group by all
)
select flight_date, airline, (from withdrawn) as withdrawn_run, coalesce(removed_rows, 0) as removed_rows,
       coalesce(restored_rows, 0) as restored_rows, coalesce(stored_rows, 0) as stored_rows,
       availability, night_availability
from counts full join (${gold}) using (flight_date, airline)
