select source, line_no, cells['year']::int as year, cells['month']::int as month, cells['day']::int as day,
       cells['airline'] as airline, cells['flight_number']::bigint as flight_number, cells['tail_number'] as tail_number,
       cells['origin_airport'] as origin_airport, cells['destination_airport'] as destination_airport,
       cells['scheduled_departure']::int as scheduled_departure, cells['departure_time']::int as departure_time,
       cells['departure_delay']::int as departure_delay, cells['scheduled_time']::int as scheduled_time,
       cells['elapsed_time']::int as elapsed_time, cells['distance']::int as distance,
       cells['arrival_time']::int as arrival_time, cells['arrival_delay']::int as arrival_delay,
       cells['diverted']::int as diverted, cells['cancelled']::int as cancelled,
       cells['cancellation_reason'] as cancellation_reason, cells['remarks'] as remarks
from (${csv_records}) where reject_reason is null
