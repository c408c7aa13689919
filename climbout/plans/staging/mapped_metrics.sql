-- The published labels of each source and the fact columns they feed.
SELECT * FROM (VALUES
    ('annual', 'Domestic sector', 'domestic_pax'),
    ('annual', 'Transborder sector', 'transborder_pax'),
    ('annual', 'Other International sector', 'intl_pax'),
    ('annual', 'Total, passenger sector', 'total_pax'),
    ('annual', 'Passenger flights', 'passenger_flights'),
    ('monthly', 'Total screened traffic', 'total_screened'),
    ('monthly', 'Total passengers', 'total_pax'),
    ('monthly', 'Domestic sector passengers', 'domestic_pax'),
    ('monthly', 'Transborder sector passengers', 'transborder_pax'),
    ('monthly', 'Other International sector passengers', 'intl_pax'),
    ('monthly', 'Non-passengers', 'non_pax'),
    ('airline', 'Passengers', 'passengers'),
    ('airline', 'Load factor', 'load_factor'),
    ('airline', 'Available seat-kilometres', 'available_seat_km'),
    ('airline', 'Passenger-kilometres', 'passenger_km'),
    ('airline', 'Hours flown', 'hours_flown'),
    ('airline', 'Turbo fuel consumed', 'fuel_consumed'),
    ('airline', 'Total operating revenues', 'total_revenue'),
    ('airline', 'Total operating expenses', 'total_expenses')
) AS mapped(source_name, metric, measure)
