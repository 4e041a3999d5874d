with stored as (${silver}), minutes as (${leg_minutes}),
nights as (
    select if(minute % 1440 < 420, on_date - 1, on_date) as on_date, tail_number, count(distinct minute) as busy_at_night
    from minutes where minute % 1440 not between 420 and 1379 group by 1, 2
)
select on_date as flight_date, tail_number, 1440 - count(distinct minute) as availability,
       480 - coalesce(max(busy_at_night), 0) as night_availability, count(*) - count(distinct minute) as double_counted_minutes
from minutes left join nights using (on_date, tail_number)
where on_date between ${stored_range} group by 1, 2
