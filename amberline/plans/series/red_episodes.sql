SELECT entity_id, started_at, ended_at, api_name, red_minutes, mean_ms, peak_ms FROM episodes
