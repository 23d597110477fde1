SELECT * FROM archived_months
