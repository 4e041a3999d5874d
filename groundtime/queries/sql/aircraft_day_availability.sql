with stored as (${silver})
select * from (${aircraft_days})
