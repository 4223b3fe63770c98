SELECT DISTINCT series_id, season FROM event_schedule WHERE season BETWEEN 2018 AND 2025
