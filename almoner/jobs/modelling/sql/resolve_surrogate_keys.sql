-- Each record's three keys.
SELECT aid_id,
       coalesce((SELECT min(person_sk) FROM mart_people m
                 WHERE m.beneficiary_id = r.beneficiary_id), -1) AS person_sk,
       coalesce((SELECT min(place_sk) FROM mart_places m
                 WHERE m.locality_id = r.locality_id), -1) AS place_sk,
       coalesce(CAST(strftime(granted_on, '%Y%m%d') AS INTEGER), -1) AS date_sk
FROM routed r
