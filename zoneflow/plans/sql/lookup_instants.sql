-- requires: request_instants
SELECT * FROM request_instants
