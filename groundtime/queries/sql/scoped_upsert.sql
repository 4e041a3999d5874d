with old as (select flight_date, ${business_key}, 1 as was_stored, struct_pack(${payload}) as old_values from (${silver})),
new as (select flight_date, ${business_key}, struct_pack(${payload}) as new_values from (${merged})),
fed as (select distinct flight_date, ${business_key}, 1 as was_fed from (${prepared_feed}) where usable)
select flight_date, count(was_stored) as rows_before, count(was_stored + was_fed) as replaced_rows,
       count(was_stored) filter (old_values is distinct from new_values) as changed_rows,
       count(*) filter (was_stored is null) as inserted_rows, count(*) as rows_after, count(was_fed) > 0 as rewritten
from new left join old using (flight_date, ${business_key}) left join fed using (flight_date, ${business_key})
group by flight_date
