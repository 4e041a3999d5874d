select source, len(names)::int as column_count, coalesce(array_to_string(absent, ','), '') as missing_columns, absent = [] as passed
from (${csv_headers})
