select * exclude (usable),
       case when usable then row_number() over (partition by ${business_key} order by ${mastering_order}, run_date) end as row_rank,
       case when usable then 'DUPLICATE_BUSINESS_KEY' when flight_date is null then 'NO_REAL_DATE' else 'BLANK_BUSINESS_KEY' end
           as reject_reason
from (${prepared_feed})
qualify row_rank is distinct from 1
