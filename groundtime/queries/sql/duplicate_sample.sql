select row_number() over ()::int as sample_no, ${source_columns}
from (select ${business_key}, ${payload} from (${repeated_records}) order by all nulls first limit 50)
