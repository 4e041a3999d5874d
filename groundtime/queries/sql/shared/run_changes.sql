-- Each mastered row of a run, with its values and those that it replaces.
select run_date, flight_date, ${business_key}, old_values, new_values,
       was_stored is not null as compared, was_stored is not null and old_values is distinct from new_values as changed
from (select *, struct_pack(${payload}) as new_values from (${run_rows}))
left join (select run_date, ${business_key}, true as was_stored, struct_pack(${payload}) as old_values from (${before_runs}))
    using (run_date, ${business_key})
