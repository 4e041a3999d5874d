with run_rows as (${run_rows})
select run_date, ${business_key}, source as stored_source
from (${before_runs})
semi join run_rows same_date using (run_date, flight_date)
anti join run_rows same_key using (run_date, ${business_key})
