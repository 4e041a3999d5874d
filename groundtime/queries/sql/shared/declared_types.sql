select column_name, case column_type when 'INTEGER' then 'int' when 'BIGINT' then 'bigint' else 'string' end as declared_type
from (describe select ${source_columns} from flights)
