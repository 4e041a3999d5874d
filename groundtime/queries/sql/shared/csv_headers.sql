select source, header, coalesce(fields, []) as names,
       [name for name in ['YEAR', 'MONTH', 'DAY', 'AIRLINE', 'FLIGHT_NUMBER', 'TAIL_NUMBER', 'SCHEDULED_DEPARTURE']
        if not list_contains(coalesce(fields, []), name)] as absent
from (select distinct source from flight_csv)
left join (select source, line_text as header, fields from (${csv_fields}) where line_no = 1 and line_text != '') using (source)
