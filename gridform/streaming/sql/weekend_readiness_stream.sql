SELECT season, event_name,
       count(DISTINCT snapshot_id) AS n_snapshots,
       count(DISTINCT snapshot_id) FILTER (NOT filled) AS n_empty,
       min(landed) FILTER (filled AND session_type = 'Q') AS quali_landed_at,
       min(landed) FILTER (filled AND session_type = 'S') AS sprint_landed_at,
       min(landed) FILTER (filled AND session_type = 'R') AS race_landed_at,
       CASE WHEN race_landed_at IS NOT NULL THEN 'raced'
            WHEN quali_landed_at IS NOT NULL THEN 'ready' ELSE 'waiting' END AS readiness
FROM (SELECT *, (len(entries) > 0) IS TRUE AS filled, make_timestamp(epoch_us(landed_at)) AS landed FROM live_sessions)
GROUP BY season, event_name
