-- same as: alert_csv_export
