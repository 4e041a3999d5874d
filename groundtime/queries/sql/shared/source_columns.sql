year, month, day, airline, flight_number, tail_number, origin_airport, destination_airport, scheduled_departure,
departure_time, departure_delay, scheduled_time, elapsed_time, distance, arrival_time, arrival_delay, diverted,
cancelled, cancellation_reason, remarks
