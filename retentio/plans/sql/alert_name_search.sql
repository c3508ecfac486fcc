-- same as: alert_list
