SELECT e.*, month_start FROM {staged_events} e JOIN {calendar_days} ON event_date = date_day
