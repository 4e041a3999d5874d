with winners as (
    select * exclude (line_no, usable) from (${loaded_lines}) where usable
    qualify row_number() over (partition by ${business_key} order by ${mastering_order}) = 1
),
merged as (
    select * from (${silver}) anti join winners using (${business_key}) union all by name select * from winners
)
select new.*,
       case when old.airline is null then 'added'
            when (old.availability, old.night_availability) = (new.availability, new.night_availability) then 'same'
            else 'changed' end as change_type
from (with stored as (from merged) ${gold}) new
left join (with stored as (${silver}) ${gold}) old on old.flight_date = new.flight_date and old.airline = new.airline
