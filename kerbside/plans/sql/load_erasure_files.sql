SELECT file_name, taxi_id FROM erasure_requests
