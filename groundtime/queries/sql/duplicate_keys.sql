with repeats as (${repeated_records}),
columns_in_order as (select column_name, row_number() over () as position from (${declared_types})),
conflicts as (
    select business_key, column_name
    from (select struct_pack(${business_key}) as business_key, columns(* exclude (${business_key}))::varchar from repeats)
    unpivot include nulls (cell for column_name in (${payload}))
    group by all having count(distinct [cell]) > 1
)
select unnest(business_key), row_count, distinct_rows, coalesce(differing, '') as differing_columns
from (
    select struct_pack(${business_key}) as business_key, count(*) as row_count, count(distinct (${payload})) as distinct_rows
    from repeats group by 1
) counts
left join (
    select business_key as conflict_key, string_agg(column_name, ',' order by position) as differing
    from conflicts join columns_in_order using (column_name) group by 1
) on business_key is not distinct from conflict_key
