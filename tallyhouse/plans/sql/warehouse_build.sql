SELECT relation, status, row_count FROM {build_outcome}
