SELECT DISTINCT month_start FROM {calendar_days}
