select *, row_number() over (partition by ${business_key} order by ${mastering_order})::int as row_rank,
       'DUPLICATE_BUSINESS_KEY' as reject_reason
from (${prepared_history})
qualify row_rank > 1
