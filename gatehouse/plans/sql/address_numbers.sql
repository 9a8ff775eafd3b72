SELECT row_index, ip_version, ip_number, ip_address FROM checked_log
