select * exclude (run_date)
from (
    select * from (${silver})
    union all by name
    ${accepted_run_rows}
)
qualify row_number() over (partition by ${business_key} order by run_date desc nulls last) = 1
