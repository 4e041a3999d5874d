origin_airport, destination_airport, departure_time, departure_delay, scheduled_time, elapsed_time, distance,
arrival_time, arrival_delay, diverted, cancelled, cancellation_reason, remarks
