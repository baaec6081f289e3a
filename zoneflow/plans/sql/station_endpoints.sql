-- requires: endpoint_records
SELECT * FROM endpoint_records
