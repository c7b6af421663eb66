SELECT zone, borough, cell AS h3_index_hex FROM listings
