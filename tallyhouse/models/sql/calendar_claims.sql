SELECT c.*, month_start FROM {staged_claims} c JOIN {calendar_days} ON claim_date = date_day
