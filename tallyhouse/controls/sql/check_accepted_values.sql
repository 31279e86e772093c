SELECT event_type, count(*) AS events
FROM {dedup_event_replays}
WHERE event_type NOT IN ('signup', 'cancel')
GROUP BY ALL
