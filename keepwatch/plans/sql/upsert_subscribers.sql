WITH valid AS {{valid_subscribers}},
latest AS {{stream_upsert_subscribers}}
SELECT *, if(user_id IN (SELECT user_id FROM valid), 'updated', 'inserted') AS action FROM latest
UNION ALL
SELECT *, NULL, NULL, 'kept' FROM valid ANTI JOIN latest USING (user_id)
