with stored as (${silver})
select ${business_key}, flight_date, start_minute::int as start_minute, end_minute::int as end_minute from (${spans})
