with records as (
    select 'flights' as table_name, ${source_columns} from flights
    union all
    select 'flight_feed', ${source_columns} from flight_feed
),
cells as (
    select *, 1 as present from (select columns(*)::varchar from records)
    unpivot include nulls (cell for column_name in (${source_columns}))
)
select table_name, column_name, count(present) as row_count, count(present) - count(cell) as null_count,
       count(present) filter (coalesce(trim(cell, ' '), '') = '') as blank_count
from (select unnest(['flights', 'flight_feed']) as table_name, column_name from (${declared_types}))
left join cells using (table_name, column_name)
group by all
