SELECT feed_id, arg_min(place, place_id) AS matched_place,
       coalesce(arg_min(place_names.country, place_id), 'Tavrenia') AS inferred_country
FROM (SELECT feed_id, lower(location) AS location FROM posting_feed) LEFT JOIN place_names ON contains(location, place)
GROUP BY feed_id
