select run_date, ${business_key}, column_name,
       (to_json(old_values) ->> column_name) as old_value, (to_json(new_values) ->> column_name) as new_value
from (select * from (${run_changes}) where changed), (${declared_types})
where old_value is distinct from new_value
