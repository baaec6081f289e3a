-- requires: panel_table
SELECT * FROM panel_table WHERE time = TIMESTAMP '2023-07-14 12:00:00'
