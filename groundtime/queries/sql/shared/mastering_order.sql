ingested_at desc, cancelled nulls first, origin_airport nulls first, destination_airport nulls first,
departure_time nulls first, departure_delay nulls first, scheduled_time nulls first, elapsed_time nulls first,
distance nulls first, arrival_time nulls first, arrival_delay nulls first, diverted nulls first,
cancellation_reason nulls first, remarks nulls first, source
