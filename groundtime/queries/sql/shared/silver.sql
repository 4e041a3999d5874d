select * from (${prepared_history})
qualify row_number() over (partition by ${business_key} order by ${mastering_order}) = 1
