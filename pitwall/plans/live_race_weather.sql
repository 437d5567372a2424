WITH -- @slots
SELECT * FROM weather
