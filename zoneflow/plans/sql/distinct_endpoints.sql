-- requires: endpoint_records
SELECT DISTINCT station_id, station_name, station_lat, station_lng FROM endpoint_records
