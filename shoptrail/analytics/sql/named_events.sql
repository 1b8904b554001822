-- Every logged event with its name, which is null for an unknown type.
SELECT * FROM site_events LEFT JOIN event_identifier USING (event_type)
