with versions as (
    select ${business_key}, null::date as valid_from, struct_pack(${payload}) as version_values from (${silver})
    union all
    select ${business_key}, run_date, new_values from (${run_changes}) where changed or not compared
)
select ${business_key}, (row_number() over in_order)::int as version_no, valid_from,
       lead(valid_from) over in_order as valid_to, version_values.*
from versions window in_order as (partition by ${business_key} order by valid_from nulls first)
