WITH -- @history_map
SELECT * FROM history_map
