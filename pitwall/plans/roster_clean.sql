WITH -- @roster
SELECT * FROM roster
