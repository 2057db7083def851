-- Rider registrations with '' and 'None' text nulled.
SELECT id, CASE WHEN name IN ('', 'None') THEN NULL ELSE name END AS name,
       CASE WHEN email IN ('', 'None') THEN NULL ELSE email END AS email,
       CASE WHEN blood_group IN ('', 'None') THEN NULL ELSE blood_group END AS blood_group,
       CASE WHEN rider_key IN ('', 'None') THEN NULL ELSE rider_key END AS rider_key,
       CASE WHEN address IN ('', 'None') THEN NULL ELSE address END AS address
FROM rider_riderregistration
