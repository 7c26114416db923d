-- The raw subscribers, with NaN read as null.
SELECT * REPLACE (
    if(isnan(monthly_fee), NULL, monthly_fee) AS monthly_fee,
    if(isnan(avg_watch_time_minutes), NULL, avg_watch_time_minutes) AS avg_watch_time_minutes,
    if(isnan(completion_rate), NULL, completion_rate) AS completion_rate,
    if(isnan(rating_given), NULL, rating_given) AS rating_given,
    if(isnan(recommendation_click_rate), NULL, recommendation_click_rate) AS recommendation_click_rate)
FROM subscribers
