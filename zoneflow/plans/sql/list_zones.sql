-- requires: zone_centre_table
SELECT * FROM zone_centre_table
