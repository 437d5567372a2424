WITH -- @position
SELECT * FROM pos_change
