SELECT * EXCLUDE (reason) FROM {{screen_subscribers}} WHERE reason IS NULL
