SELECT row_key, cell_family, cell_qualifier, cell_value FROM put_cells
