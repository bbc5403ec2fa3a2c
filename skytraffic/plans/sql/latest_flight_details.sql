SELECT flight_id, fetched_at, aircraft_code, aircraft_model, airline_name, origin_iata, destination_iata,
       status_text, scheduled_departure, scheduled_arrival, real_departure, real_arrival,
       estimated_arrival, registration, trail
FROM latest_d
