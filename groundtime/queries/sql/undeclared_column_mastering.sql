with declared as (select column_name, row_number() over () as position from (${declared_types})),
headers as (select source, names from (${csv_headers}) where absent = []),
undeclared as (select unnest(names) as name from headers except select upper(column_name) from declared),
records as (select *, struct_pack(${business_key}) as business_key from (${loaded_lines}) where usable),
extra_cells as (
    select source, line_no, name, 99 as position, nullif(fields[list_position(names, name)], '') as cell
    from (${csv_fields}) join headers using (source), undeclared
),
declared_cells as (
    select source, line_no, column_name as name, position, cell
    from (
        from (select source, line_no, columns(* exclude (source, line_no))::varchar from records)
        unpivot include nulls (cell for column_name in (${payload}))
    ) join declared using (column_name)
),
cells as (select business_key, all_cells.* from records join (from extra_cells union all from declared_cells) all_cells using (source, line_no)),
lines as (
    select source, line_no, list(cell order by position, name) as all_values,
           coalesce(string_agg(name || '=' || cell, ',' order by name) filter (position = 99), '') as extras
    from cells group by all
),
conflicts as (
    select business_key, string_agg(name, ',' order by position, name) as differing
    from (select business_key, name, position from cells group by all having count(distinct [cell]) > 1) group by all
),
counts as (
    select business_key, count(*) as row_count, count(distinct all_values) as distinct_rows
    from records join lines using (source, line_no) group by all
)
select ${source_columns}, source, line_no, extras, row_count, distinct_rows, coalesce(differing, '') as differing_columns
from records join lines using (source, line_no) join counts using (business_key) left join conflicts using (business_key)
qualify row_number() over (partition by business_key order by ${mastering_order}, line_no) = 1
