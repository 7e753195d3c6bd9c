-- uses: checked_requests
SELECT request_id, bad_fields = '' AS valid, bad_fields FROM checked_requests
