select run_date, count(*) filter (compared) as compared_rows, count(*) filter (changed) as changed_rows,
       changed_rows / nullif(compared_rows, 0) as change_rate, changed_rows > 0 and changed_rows < compared_rows as passed
from (select distinct run_date from flight_feed)
left join (select * from (${run_changes}) where flight_date between run_date - 7 and run_date - 1) using (run_date)
group by run_date
