with winners as (
    select * exclude (run_date, usable) from (${prepared_feed}) where usable
    qualify row_number() over (partition by ${business_key} order by ${mastering_order}) = 1
)
select * from (${silver}) anti join winners using (${business_key})
union all by name
select * from winners
