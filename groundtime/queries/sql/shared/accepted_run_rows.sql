select * from (${run_rows}) where run_date in (select run_date from (${verdicts}) where accepted)
