WITH -- @slots
SELECT fetch_id, race_id, fetched_at, slot_pos, slot_time, pop, temp_c FROM slots
