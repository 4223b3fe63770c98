SELECT result_id, series_id, season, round_no, event_name, driver, team,
       nullif(finish_pos, 'NaN'::DOUBLE) AS finish_pos,
       nullif(grid_pos, 'NaN'::DOUBLE) AS grid_pos,
       status,
       -- The words that put a status into a category.
       CASE WHEN regexp_matches(lower(status), 'finished|lap') THEN 'Finished'
            WHEN regexp_matches(lower(status), 'accident|collision|damage|front wing|spun off') THEN 'Crash'
            WHEN regexp_matches(lower(status),
                 'battery|brakes|cooling|differential|driveshaft|electrical|electronics|engine|exhaust|fuel|'
                 || 'gearbox|hydraulics|leak|mechanical|oil|overheating|power|puncture|radiator|rear wing|'
                 || 'steering|suspension|throttle|transmission|turbo|tyre|undertray|vibrations|water|wheel')
                 THEN 'Mechanical'
            ELSE 'Other DNF' END AS status_category,
       nullif(points, 'NaN'::DOUBLE) AS points
FROM race_results
WHERE driver <> '' AND team <> ''
QUALIFY row_number() OVER (PARTITION BY season, event_name, driver, team ORDER BY result_id DESC) = 1
