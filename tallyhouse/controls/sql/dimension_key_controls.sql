FROM {dimension_report}
