select run_date, flight_date, rows_before, rows_before + added as rows_after, added / rows_before as growth,
       added * 100 <= rows_before as passed
from (select run_date, flight_date, count(*) as rows_before from (${before_runs}) group by all)
join (select run_date, flight_date, count(*) filter (not compared) as added from (${run_changes}) group by all) using (run_date, flight_date)
