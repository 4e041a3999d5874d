with stored as (${silver}),
events as (
    select flight_date, 'bronze' as stage from (${prepared_history})
    union all select flight_date, 'silver' from stored
    union all select flight_date, 'rejected' from (${prepared_history}) qualify row_number() over (partition by ${business_key}) > 1
    union all select flight_date, 'operated' from (${spans})
    union all select flight_date, 'gold' from (${gold})
)
select flight_date, count(*) filter (stage = 'bronze') as bronze_rows, count(*) filter (stage = 'silver') as silver_rows,
       count(*) filter (stage = 'rejected') as rejected_rows, count(*) filter (stage = 'operated') as operated_rows,
       count(*) filter (stage = 'gold') as gold_rows
from events group by 1
