with headers as (${csv_headers}),
cells as (
    select source, unnest(range(1, len(fields) + 1)) as column_no, nullif(unnest(fields), '') as cell
    from (${csv_fields}) join headers using (source)
    where line_no > 1 and line_text != header and len(fields) = len(names)
),
inferred as (
    select source, column_no::int as column_no, column_name, count(cell) as value_count,
           case when bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) and count(try_cast(cell as int)) = count(cell) then 'int'
                when bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) and count(try_cast(cell as bigint)) = count(cell) then 'bigint'
                when bool_and(regexp_full_match(cell, '[+-]?[0-9]*\.?[0-9]*') and regexp_matches(cell, '[0-9]')) then 'double'
                else 'string' end as inferred_type
    from (select source, unnest(range(1, len(names) + 1)) as column_no, unnest(names) as column_name from headers)
    left join cells using (source, column_no)
    group by 1, 2, 3
)
select inferred.*, declared_type, inferred_type is distinct from declared_type as drifted
from inferred left join (${declared_types}) declared on upper(declared.column_name) = inferred.column_name
