-- The mastered rows of each run.
select * exclude (usable) from (${prepared_feed}) where usable
qualify row_number() over (partition by run_date, ${business_key} order by ${mastering_order}) = 1
