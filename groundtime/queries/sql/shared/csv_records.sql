with cells as (
    select source, line_no, line_text, header, len(fields) = len(names) as well_shaped, column_name, declared_type,
           nullif(fields[list_position(names, upper(column_name))], '') as cell
    from (${csv_fields}) join (${csv_headers}) using (source), (${declared_types})
    where line_no > 1 and absent = []
)
select source, line_no, line_text, map(list(column_name), list(cell)) as cells,
       case when line_text = '' then 'EMPTY_LINE'
            when line_text = header then 'REPEATED_HEADER'
            when well_shaped is not true then 'BAD_SHAPE'
            when bool_or(declared_type != 'string' and cell is not null and (
                     not regexp_full_match(cell, '[+-]?[0-9]+')
                     or if(declared_type = 'int', try_cast(cell as int), try_cast(cell as bigint)) is null))
                then 'BAD_NUMBER'
       end as reject_reason
from cells group by source, line_no, line_text, header, well_shaped
