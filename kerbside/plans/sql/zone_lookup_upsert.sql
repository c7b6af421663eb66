SELECT h3_index, zone, borough, status FROM revised_cells
