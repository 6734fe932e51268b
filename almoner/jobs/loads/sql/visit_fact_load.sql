-- The visits to people who live in the province.
SELECT visit_id, beneficiary_id, locality_id, visited_on, members, rooms, income,
       dwelling.flooring, dwelling.piped_water, dwelling.electricity, needs
FROM home_visits JOIN people USING (beneficiary_id) JOIN gazetteer USING (locality_id)
WHERE in_scope
