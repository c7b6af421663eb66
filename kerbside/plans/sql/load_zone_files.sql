SELECT file_name, zone, borough, lower(hex(h3_index)) AS h3_index_hex FROM zone_lines
